"""Text operators against brute force on small rows made up for the tests,
odd ones included: nulls, empty texts, ties, repeated rows, extra columns."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bibliospark.llm import (
    chats, fingerprints, language, packing, pages, repeats, sharding, similar, tokens, vectors,
)

DOCS = "doc_id bigint, text string, lang string, source string, found string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies and shared passages; ``found``
    is an extra column whose name the operators use themselves."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts = [base, base, base + " end", base.replace(" ", "  ", 3), sentence(rng, 90) + " " + passage,
             passage + sentence(rng, 40), "z" * 500, " " * 300, None, "", "one", "One", "one two",
             "é" * 150 + "x" + "é" * 150, *(sentence(rng, rng.randint(1, 200)) for _ in range(25))]
    return [(i * 7, t, "xy"[i % 2] if i % 5 else None, f"s{i % 3}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_similar_classes_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in similar.similar_classes(docs, 3, 90).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_sets_are_compared_pair_by_pair(spark):
    """No batch of pairs, each with two whole sets, goes to Python."""
    words = [f"w{i}" for i in range(12)]
    texts = [words[:10], words[:9], words[:8], []]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    a, b, c = (similar._node(similar.shingles(" ".join(t), 1)) for t in texts[:3])
    sets = spark.createDataFrame([(0, a), (1, b), (2, c)], "doc_id bigint, node bigint")
    pairs = spark.createDataFrame([(a, b), (a, c), (b, c)], "a bigint, b bigint")
    found = similar._verified(made, sets, pairs, 1, 88)
    assert {tuple(r) for r in found.collect()} == {(a, b), (b, c)}  # 90 %, 80 % and 88.9 %
    assert "MapInArrow" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("common", [repeats.COMMON, 2, 1])
def test_repeats_equal_brute_force(docs, rows, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    counts = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text = texts[r["doc_id"]]
        gone = {j for i in range(len(text) - 199) if counts[text[i:i + 200]] > 1
                for j in range(i, i + 200)}
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s["end"] - s["start"] for s in r["spans"]) == len(gone)
        assert r["found"] == "x" and r["n_bytes"] == len(text)


def test_no_task_gathers_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 20)
    rng = random.Random(5)
    passage = sentence(rng, 80)
    texts = [(i, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}") for i in range(60)]
    docs = spark.createDataFrame(texts, "text_key bigint, text string")
    repeated, common = repeats.repeated_anchors(docs)
    corpus = repeats.Corpus(pa.array([t for _, t in texts]))
    runs = repeats._runs(corpus, np.arange(60), repeated, common)
    assert len(common) and max(Counter(runs["core"].tolist()).values(), default=0) <= 20


def test_tokens_round_trip_like_the_plain_encoder(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tokens._encodings(ranks)[0]
    texts = {i: t or "" for i, t, *_ in rows}
    for r in tokens.encode_and_decode(docs, ranks).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
    for text in (("word, " * 40_000), " " * 20_000 + "a  b" + "\n" * 9_000, "x" * 100_000):
        assert tokens.encode(text, ranks) == plain.encode_ordinary(text)
    assert plain.decode(tokens.encode(" " * 2_000_000 + "a", ranks)) == " " * 2_000_000 + "a"


def test_every_token_is_packed_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(docs.coalesce(1), packing.default_ranks(), capacity=64).collect()
    found, sequences = {}, {}
    for r in sorted(packed, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(found.setdefault(r["doc_id"], []))
        found[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
                     for i, t, *_ in rows}
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [0, *ends[:-1]] == [o for o, _ in sorted(pieces)] and ends[-1] <= 64
    assert 64 * len(sequences) - sum(map(len, found.values())) < 64


def test_language_of_held_out_texts():
    rng = random.Random(1)
    words = {"north": ["the", "thing", "with", "shore"], "south": ["los", "niño", "para", "calle"]}
    made = [(" ".join(rng.choices(words[k], k=rng.randint(3, 40))), k) for k in words for _ in range(60)]
    rng.shuffle(made)
    model = language.fit(*map(list, zip(*made[:60])))
    names, scores = model.predict([t for t, _ in made[60:]] + [None, "", "12 %"])
    assert names == [k for _, k in made[60:]] + ["und"] * 3
    assert scores.min() == 0 and scores.max() <= 1


def test_language_regression_is_fitted_to_every_text(spark):
    rng = random.Random(2)
    words = {"north": ["the", "thing", "with", "shore"], "south": ["los", "niño", "para", "calle"]}
    made = [(i, " ".join(rng.choices(words[k], k=9)), k, "s", "x") for i, k in enumerate(["north"] * 150 + ["south"] * 50)]
    model = language.learn(spark.createDataFrame(made, DOCS).repartition(3), per_language=20)
    assert model.presence.shape[1] < 100  # few of the texts are landmarks
    weights = model.weights.copy()
    sums = language.regression_sums(model, [r[1] for r in made], [r[2] for r in made], {"north": 20 / 150, "south": 20 / 50})
    assert np.allclose(language.solved(model, sums).weights, weights, atol=1e-3)


def test_language_without_labels(docs):
    empty = language.learn(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify(docs, empty).collect()} == {"und"}


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(5)
    made = [(i, "copy " * 20 if i % 3 == 0 else sentence(rng, rng.randint(1, 30)),
             rng.choice(["a", "b", None]), f"s{rng.randint(0, 4)}", "x") for i in range(1500)]
    found = sharding.assign_shards(spark.createDataFrame(made, DOCS), 5).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1500))
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 5 and max(sizes.values()) < 1.05 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert not sharding.assign_shards(spark.createDataFrame([], DOCS), 5).collect()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    made = {i: rng.normal(size=6).round(1).tolist() for i in range(60)}
    made |= {60: made[1], 61: None, 62: [1.0, None], 63: [float("nan")] * 6}
    frame = spark.createDataFrame(list(made.items()), "vec_id bigint, vector array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in made.items() if i < 61}
    wanted = {(q, rank + 1, i, -s) for q in whole if q % 10 == 0 for rank, (s, i) in enumerate(sorted(
        (-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5])}
    got = vectors.top_k(frame, frame["vec_id"] % 10 == 0).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == wanted
    assert not vectors.top_k(frame.where("false"), frame["vec_id"] % 10 == 0).collect()


def test_only_maximal_conversations_are_rendered(spark):
    # chat turns made up for the test: 2 and 3 are snapshots of 1, 4 is its copy
    turns = ["hi", "hello", "how?", None]
    made = [(c, i, "user" if i % 2 == 0 else None, turns[i])
            for c, n in ((1, 4), (2, 1), (3, 3), (4, 4)) for i in range(n)] + [(5, 0, "user", "bye")] * 2
    frame = spark.createDataFrame(made, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in chats.render(frame).collect()}
    assert got == {1: (4, 2), 5: (1, 1)}


def test_fingerprints_count_shared_paragraphs(spark, docs, rows):
    pairs = fingerprints.with_next_text(docs).select(
        "doc_id", "text", "next_text", fingerprints.likeness(
            fingerprints.digests(F.col("text")),
            fingerprints.digests(F.col("next_text"))).alias("near")).collect()
    ordered = sorted(rows, key=lambda r: -r[0])
    following = {a[0]: b[1] or "" for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    for r in pairs:
        assert r["next_text"] == following[r["doc_id"]]
        one, two = (set(re.split(fingerprints.PARAGRAPH_END, r[c])) for c in ("text", "next_text"))
        assert r["near"] == pytest.approx(len(one & two) / max(len(one), len(two)))


def test_article_of_a_page():
    # a page made up for the test
    story = "It was the best of times and it was the worst of times, as they say in the old book."
    page = f"""<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">{story}</div>
      <article><h1>Old &amp; new</h1><p>{story}<br>{story}<p>Short end.</article>
      <section class=comments><p>{story}</p></section><footer>{story}</footer>"""
    assert pages.main_text(page) == f"Old & new {story} {story} Short end."
    assert pages.main_text("") == "" == pages.main_text("<nav>x")


def test_end_tags_may_be_left_out():
    story = "This is the story of a man who went to the sea and was never seen again by those he knew."
    menu = "<li><a href=/>Menu entry</a>" * 200
    assert pages.main_text(f"<nav><ul>{menu}</ul></nav><p>{story}") == story
    assert pages.main_text(f"<p class=ad>{story}<p>{story}<div>{story}</div>") == f"{story} {story}"
    assert pages.main_text(f"<ul><li class=ad><ul><li>{story}</ul>{story}<li>{story}</ul>") == story
    cells = f"<tr><td class=ad>{story}<td>{story}<tr class=ad><td>{story}<tr><td>{story}"
    assert pages.main_text(f"<table>{cells}</table>") == f"{story} {story}"
    assert pages.main_text(f"<dl><dt class=ad>{story}<dd>{story}</dl>") == story


def test_names_of_layouts_do_not_hide_an_article():
    story = "This is the story of a man who went to the sea and was never seen again by those he knew."
    for name in ("content with-sidebar", "no-sidebar", "page has_left_sidebar"):
        assert pages.main_text(f'<div class="{name}"><p>{story}</div>') == story
    side = f"<div class=related><p>{story}</div>"
    for tag in ("article", "main"):
        page = f'<div class="sidebar-layout">{side}<{tag}><p>{story}</{tag}><p>{story}</div>'
        assert pages.main_text(page) == story
    assert pages.main_text(f'<main class="search-page"><p>{story}</main>') == story
    comment = f"<section class=comments><article><p>{story}</article></section>"
    assert pages.main_text(f"<article><p>{story}{comment}</article>") == story
    assert pages.main_text(f"<aside><article><p>{story}</article></aside>") == ""


def test_edited_text_digest(spark, tmp_path):
    frame = spark.createDataFrame([(1, "abcd"), (5, "wxyz1")], "doc_id bigint, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["edited_sha256"]
           for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert got == {5: hashlib.sha256(b"wxyab").hexdigest(), 1: hashlib.sha256(b"abwx").hexdigest()}


def test_long_texts_are_searched_in_windows(spark, docs):
    """Windows shorter than the texts find the same repeated passages."""
    rng = random.Random(14)
    texts = [sentence(rng, 300), sentence(rng, 80)]
    texts = [texts[0] + texts[1] + texts[0][150:900], "é" * 700, None, "", texts[0][::-1], texts[1] + "x"]
    whole = [pa.RecordBatch.from_pydict({"text": texts, "text_key": range(len(texts))})]
    for size in (64, 500, 1 << 20):
        strings = [(key, base + i, bytes(text[i:i + repeats.LENGTH]))
                   for part in repeats.windows(iter(whole), size)
                   for key, base, text in zip(*(part[c].to_pylist() for c in ("text_key", "base", "text")))
                   for i in range(len(text) - repeats.LENGTH + 1)]
        assert sorted(strings) == sorted(
            (key, i, data[i:i + repeats.LENGTH]) for key, data in enumerate((t or "").encode() for t in texts)
            for i in range(len(data) - repeats.LENGTH + 1))


def test_frequent_shingles_are_compared_block_by_block(spark, monkeypatch):
    """Many different near copies share every shingle of their prefixes."""
    monkeypatch.setattr(similar, "BLOCK", 4)
    monkeypatch.setattr(similar, "PAIRS", 7)
    rng = random.Random(15)
    words = sentence(rng, 150).split()
    texts = [" ".join(w if i != n * 6 else "changed" for i, w in enumerate(words)) for n in range(25)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts + [sentence(rng, 150) for _ in range(5)])]
    found = {r["doc_id"]: r["component_id"] for r in similar.similar_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: 0 if i < 25 else i for i in range(30)}


def test_tags_that_never_end_are_text():
    """Also very many of them, in a page made up for the test."""
    story = "This is the story of a man who went to the sea and was never seen again by those he knew."
    assert pages.main_text(f"<p>{story}</p>" + "<a" * 100_000).startswith(story)
    assert pages.main_text(f"<p>{story}</p><!-- never closed <a") == story
    assert pages.main_text(f"<p>{story}</p><script>if (a <b) c") == story
    assert pages.main_text(f"<p title='a > b'>{story}</p>" + "<a " * 100_000 + ">").startswith(story)


def test_articles_in_unusual_pages():
    """Pages made up for the test: one form around everything, a layout named
    like furniture, a headline in the article's header, and a language whose
    function words are not listed."""
    story = "This is the story of a man who went to the sea and was never seen again by those he knew."
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    assert pages.main_text(f"<form id=f><nav>{menu}</nav><p>{story}</p></form>") == story
    assert pages.main_text(f"<p>{story}</p><form><p>{story}</p></form>") == story
    assert pages.main_text("<form><p>Your name</p></form><nav>x</nav>") == ""
    assert pages.main_text(f'<div class="social page"><p>{story}</div>') == story
    assert pages.main_text(f'<article><header class="entry-header"><h1>Sea</h1></header><p>{story}</article>'
                           ) == f"Sea {story}"
    russian = "Это рассказ о человеке, который ушёл к морю и которого больше никогда не видели его друзья. " * 2
    assert pages.main_text(f"{menu}<div>{russian}</div>{menu}") == russian.strip()


def test_sketches_never_overstate_differences():
    """Of sets of all sizes, also where one sketch is folded to the other's length."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 9_000, dtype=np.uint64)
    sets = [np.unique(base[start:end]) for start, end in (
        (0, 1), (0, 2), (0, 3), (0, 130), (5, 140), (0, 4_100), (0, 4_090), (100, 9_000), (0, 9_000))]
    sketches = [similar.parity_sketch(s) for s in sets]
    x, y = map(np.ravel, np.indices((len(sets), len(sets))))
    apart = similar.differing_bits(sketches, x, y)
    exact = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(x, y)])
    assert (apart <= exact).all() and (apart[x == y] == 0).all()
    assert apart[(x == 5) & (y == 6)] == 10


def test_shingles_of_every_row_are_counted(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'one two three' AS text")
    levels = similar.shingle_frequencies(docs, 3)
    counted = similar.LEVELS[levels[similar._counter(similar.shingles("one two three", 3))]]
    assert abs(counted[0] / 40_000 - 1) < 0.05
