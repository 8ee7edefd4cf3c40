"""Language identification by blended-spectrum string kernels.

Two texts are as alike as the character n-grams (one to ``MAX_N`` long) that
occur in both. A kernel ridge regression per language, on the Nystroem
features of a few landmark texts, turns that likeness into a decision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bibliospark.llm.tables import documents, small_batches

MAX_N = 3
#: Expected number of labelled documents per language among which landmarks are
#: sought, and what all documents of a language together weigh in the regression.
SAMPLE_PER_LANGUAGE = 400
#: Texts that serve as landmarks.
LANDMARKS = 96
RIDGE = 1e-2
#: What is predicted for a text without a letter.
UNDETERMINED = "und"
#: Texts whose kernel rows are one matrix product.
BATCH = 64
#: N-grams are told apart by so many bits of a hash.
HASH_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, near 2 ** 64 / golden ratio

#: For each UTF-16 code unit, whether it is a letter or part of a rarer character.
_LETTERS = np.array([chr(c).isalpha() or 0xD800 <= c < 0xE000 for c in range(1 << 16)])


def grams(text: str | None) -> np.ndarray | None:
    """Which of the ``2 ** HASH_BITS`` hashed character n-grams occur in a
    whole text, lower case, every run of non-letters as one space. None for a
    text without a letter."""
    if not any(map(str.isalpha, text or "")):
        return None
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-16-le"), "<u2")
    letter = _LETTERS[chars]
    kept = letter | np.append(True, letter[:-1])
    chars = np.where(letter, chars, ord(" "))[kept].astype(np.uint64)
    present = np.zeros(1 << HASH_BITS, bool)
    code = chars
    for n in range(1, MAX_N + 1):
        if n > 1:
            code = (code[:-1] << np.uint64(16)) | chars[n - 1:]
        present[(code * _MIX) >> np.uint64(64 - HASH_BITS)] = True
    return present


@dataclass
class LanguageModel:
    """Landmark n-grams and the regression on the landmarks' kernel values."""
    languages: list[str]
    vocabulary: np.ndarray  # hashed n-grams that any landmark has
    presence: np.ndarray    # vocabulary x landmarks, 0 or 1
    sizes: np.ndarray       # distinct n-grams of each landmark
    projection: np.ndarray  # landmarks x features
    weights: np.ndarray     # features x languages

    def features(self, texts: list[np.ndarray | None]) -> np.ndarray:
        """Nystroem features of length one, a row for each set of n-grams."""
        rows = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        own = np.ones(len(texts), np.float32)
        for i, present in enumerate(texts):
            if present is not None:
                rows[i] = present[self.vocabulary]
                own[i] = np.count_nonzero(present)
        kernel = rows @ self.presence / np.sqrt(np.outer(own, self.sizes))
        found = kernel @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score between 0 and 1."""
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            sets = [grams(text) for text in texts[start:start + BATCH]]
            if not self.languages:
                names += [UNDETERMINED] * len(sets)
                scores += [0.0] * len(sets)
                continue
            margin = self.features(sets) @ self.weights
            best = margin.argmax(axis=1)
            value = np.clip((margin.max(axis=1) + 1) / 2, 0, 1)
            names += [self.languages[b] if s is not None else UNDETERMINED for b, s in zip(best, sets)]
            scores += [float(v) if s is not None else 0.0 for v, s in zip(value, sets)]
        return names, np.array(scores, float)


def with_landmarks(texts: list[str], labels: list[str]) -> LanguageModel:
    """A model with landmarks from labelled texts, whose regression is still
    to be fitted. Texts without a letter are left out."""
    # the texts are kept as n-gram numbers, which take far less memory than the sets
    found = [(np.flatnonzero(present).astype(np.int32), label) for present, label in
             ((grams(text), label) for text, label in zip(texts, labels)) if present is not None]
    languages = sorted({label for _, label in found})
    if not found:
        empty = np.zeros((0, 0), np.float32)
        return LanguageModel([], np.empty(0, int), empty, np.empty(0), empty, empty)
    # the longest texts of each language in turn: they know the most n-grams
    by_language = [sorted((codes for codes, label in found if label == language),
                          key=len, reverse=True)
                   for language in languages]
    marks = [own[i] for i in range(max(map(len, by_language))) for own in by_language
             if i < len(own)][:max(LANDMARKS, len(languages))]
    vocabulary = np.unique(np.concatenate(marks))
    presence = np.stack([np.isin(vocabulary, m) for m in marks], 1).astype(np.float32)
    sizes = presence.sum(0)
    values, vectors = np.linalg.eigh((presence.T @ presence / np.sqrt(np.outer(sizes, sizes))
                                      ).astype(float))
    kept = values > 1e-6 * values.max()
    projection = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    return LanguageModel(languages, vocabulary, presence, sizes, projection,
                         np.empty((0, 0), np.float32))


def regression_sums(model: LanguageModel, texts: list[str], labels: list[str], weights: dict[str, float]) -> np.ndarray:
    """What labelled texts add to the normal equations of the regression: a row
    for each feature, its products with all features and then with the languages
    (1 or -1). Each text counts with the weight of its language."""
    total = np.zeros((model.projection.shape[1], model.projection.shape[1] + len(model.languages)))
    for start in range(0, len(texts), BATCH):
        found = [(present, label) for present, label in
                 ((grams(text), label) for text, label in zip(texts[start:start + BATCH], labels[start:start + BATCH]))
                 if present is not None and label in model.languages]
        if found:
            x = model.features([present for present, _ in found]).astype(float)
            y = np.array([[1.0 if label == language else -1.0 for language in model.languages] for _, label in found])
            total += (x * np.array([[weights[label]] for _, label in found])).T @ np.column_stack([x, y])
    return total


def solved(model: LanguageModel, sums: np.ndarray) -> LanguageModel:
    """``model`` with the regression that the sums over all texts give."""
    n = len(sums)
    model.weights = np.linalg.solve(sums[:, :n] + RIDGE * np.eye(n), sums[:, n:]).astype(np.float32)
    return model


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the model on labelled texts; those without a letter are left out."""
    model = with_landmarks(texts, labels)
    return solved(model, regression_sums(model, texts, labels, dict.fromkeys(labels, 1.0))) if model.languages else model


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on all rows of ``labelled`` (doc_id, text, lang) that have a text and a
    language; every language weighs the same, however many rows it has.

    Only the landmarks, with which all texts are compared, come from about
    ``per_language`` rows of each language, chosen by a hash of the id, or of
    the text where there is none. These rows and sums are all that reaches the driver."""
    labelled = labelled.where("lang is not null and text is not null")
    share = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return fit([], [])
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1_000_000)) / 1e6
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    rows = (labelled.where(part < shares[F.col("lang")]).select("doc_id", "text", "lang")
            .collect())
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"], r["lang"]))
    model = with_landmarks([r["text"] for r in rows], [r["lang"] for r in rows])
    if not model.languages:
        return model
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    names = [f"s{i}" for i in range(model.projection.shape[1] + len(model.languages))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in small_batches(batches):
            total = total + regression_sums(shared.value, batch["text"].to_pylist(), batch["lang"].to_pylist(), share)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)],
                                             ["feature", *names])

    sums = (labelled.select("text", "lang").mapInArrow(run, "feature int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).orderBy("feature").collect())
    return solved(model, np.array([r[1:] for r in sums], float))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score`` added, from the whole
    text alone. A text that is null, empty or without a letter is ``und`` with
    score 0; equal texts get equal results. Columns of ``docs`` with the new
    names are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.schema.fields
    schema = StructType(list(fields)).add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*(f.name for f in fields), "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, by a
    checksum of the id, is held out from learning, so that comparing their
    labels with the predictions gives an honest accuracy."""
    docs = documents(spark, root, "lang").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1)
    model = learn(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
