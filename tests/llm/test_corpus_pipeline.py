"""The whole pipeline on rows made up for the tests, with ids that are
missing or repeated."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from bibliospark.llm import tokens
from bibliospark.llm.packing import default_ranks

DOCS = "doc_id bigint, text string, lang string, n_chars bigint"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def n_tokens(text):
    return len(tokens.encode(text, default_ranks())) + 1  # and the id that ends a document


def packed_documents(spark, folder, rows):
    """(doc_id, number of tokens) of all that is packed, with counts."""
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    return Counter((r["doc_id"], r["doc_tokens"])
                   for r in corpus_pipeline.run(spark, str(folder)).where("start = 0").collect())


def test_one_row_of_each_group_is_packed(spark, tmp_path):
    rng = random.Random(8)
    same, other, near, lone, nulls, once = (sentence(rng, 80) for _ in range(6))
    rows = [(1, same, "x"), (1, same, "x"), (1, same, "y"), (1, other, "x"), (3, near + " end", "y"),
            (2, near, "x"), (None, near, "x"), (None, lone, "x"), (None, nulls, "y"), (None, nulls, "y"),
            (9, once, None), (10, None, "x"), (None, "", "x"), (11, " 12 ", None)]
    assert packed_documents(spark, tmp_path, rows) == Counter((i, n_tokens(text)) for i, text in [
        (1, same), (1, other), (2, near), (None, lone), (None, nulls), (9, once)])


def test_documents_without_any_language_label_are_kept(spark, tmp_path):
    rows = [(1, "Ein Satz", None), (2, "слово", None), (3, "12 + 3", None), (4, None, None), (5, "", None)]
    assert packed_documents(spark, tmp_path, rows) == Counter((i, n_tokens(t)) for i, t, _ in rows[:2])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_long_texts_go_to_python_in_small_batches(spark, stage):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, 10_000)
        stage(spark, spark.createDataFrame([(1, "a b c d", "x", 7)], DOCS), "")
        sizes = spark.range(0, 5_000, 1, 1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n bigint")
        assert max(r["n"] for r in sizes.collect()) <= 1_000
    finally:
        spark.conf.set(name, before)
