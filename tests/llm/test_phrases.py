"""Phrases against counting them one by one, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from bibliospark.llm import phrases

DOCS = "text string, lang string, words string, n string"


def counted(rows, depth):
    """lang -> phrase -> occurrences, and lang -> number of words."""
    found, total = {}, Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, depth + 1):
                for i in range(len(words) - size + 1):
                    found.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    return found, total


def expected(rows, depth, least, covered):
    out = set()
    found, total = counted(rows, depth)
    for lang, counts in found.items():
        for words, a in counts.items():
            if len(words) < 2 or a < least:
                continue
            longer = [f for other, f in counts.items() if len(other) > len(words) and f >= least and any(
                other[i:i + len(words)] == words for i in range(len(other)))]
            if any(100 * f >= covered * a for f in longer):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (counts[words[:k]] * counts[words[k:]]), k, counts[words[:k]],
                 counts[words[k:]]) for k in range(1, len(words)))
            out.add((lang, " ".join(words), a, left, right, total[lang], score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "B", "cé", "d ", "\t", ". ", "\r\n", "the end", " ", "\x1c"]) + " " * rng.randint(0, 2)
                     for _ in range(rng.randint(1, 300))) for _ in range(40)]
    texts += [None, "", " ", "...", "the end the end the end", "A" * 5000] + texts[:3] * 3
    return [(t, rng.choice(["x", "y", "und", None]), "own", "own") for t in texts]


@pytest.mark.parametrize("depth, least, covered", [(3, 10, 50), (2, 1, 50), (4, 3, 90)])
def test_collocations_equal_counting(spark, rows, depth, least, covered):
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), depth, least, covered).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, depth, least, covered)


def test_long_texts_are_sliced_without_losing_phrases(rows):
    """The slices of a text hold each of its phrases exactly once."""
    for text, *_ in rows:
        raw = (text or "").encode()
        parts = list(phrases.slices(raw, 3, size=7))
        assert b"".join(x for x, _ in parts) == raw
        ids, counts, words = phrases.word_ids(parts or [(b"", b"")])
        names = words.to_pylist()
        found = {tuple(names[i - 1] for i in p): int(n)
                 for part, sums in phrases.shard_phrases(ids, counts, 3) for p, n in zip(part, sums) if n}
        assert found == counted([(text, "x")], 3)[0].get("x", {})


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_products_beyond_64_bits(spark, monkeypatch):
    """Scores are exact where the products of counts need more digits."""
    big = 3 * 10**12
    table = spark.createDataFrame([("x", [], 4 * big), ("x", ["a"], 2 * big), ("x", ["b"], 3 * big - 1),
                                   ("x", ["a", "b"], big)], "lang string, words array<string>, n bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: table)
    found = phrases.collocations(spark.createDataFrame([], DOCS)).collect()
    assert [r["score"] for r in found] == [10**6 * big * big // (2 * big * (3 * big - 1))]
