"""Phrases whose words occur together more often than apart, per language.

Texts are indexed shard by shard. A shard's index holds its word positions
sorted by the words that follow, and for each the word before it: a
Burrows-Wheeler transform over word ids, sorted only as deep as phrases get.
An interval of positions is a phrase and its length is its count. All
intervals are extended to the left by one word at once; the result is again
sorted by its first words, so right extensions of a phrase lie side by side.
The counts of all shards are then summed by phrase.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bibliospark.llm.tables import documents, stored

UNDETERMINED = "und"
#: Bytes of text in a shard, and of the text whose phrases are summed together.
SHARD_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

SPACE, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_NEXT_BREAK = re.compile(b"[" + SPACE + STOPS + b"]")
_CODES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_IS_STOP = np.isin(_CODES, list(STOPS))
_IS_WORD = ~(_IS_STOP | np.isin(_CODES, list(SPACE)))

PACKED = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), *(
    (c, pa.binary()) for c in ("words", "phrases", "counts"))])


def slices(text: bytes, depth: int, size: int = SHARD_BYTES) -> Iterator[tuple[bytes, bytes]]:
    """``text`` in slices of about ``size`` bytes that end between words, each
    with the next ``depth - 1`` words of its piece, which phrases that start
    in the slice may need."""
    following = re.compile(b"(?:[%b]+[^%b%b]+){0,%d}" % (SPACE, SPACE, STOPS, depth - 1))
    at = 0
    while at < len(text):
        found = _NEXT_BREAK.search(text, at + size) if at + size < len(text) else None
        end = found.start() if found else len(text)
        yield text[at:end], following.match(text, end).group()
        at = end


def word_ids(parts: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ids of the words of all slices, from 1, with a 0 before each piece;
    whether a phrase that starts there counts; and the words by id - 1."""
    raw = np.frombuffer(b"\n" + b"".join(x + y + b"\n" for x, y in parts), np.uint8)
    sizes = np.array([[len(x), len(y) + 1] for x, y in parts]).ravel()
    own = np.repeat(np.tile([True, False], len(parts)), sizes)
    inside = _IS_WORD[raw]
    edge = np.diff(inside.view(np.int8), append=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside]])).dictionary_encode()
    stops = np.cumsum(_IS_STOP[raw], dtype=np.int32)[starts] if len(starts) else np.zeros(0, np.int32)
    first = np.diff(stops, prepend=0) > 0
    place = np.arange(len(starts)) + np.cumsum(first)  # a gap before the first word of a piece
    ids = np.zeros(len(starts) + int(first.sum()) + 1, np.int32)
    counts = np.zeros(len(ids), bool)
    ids[place] = words.indices.to_numpy(zero_copy_only=False) + 1
    counts[place] = own[starts - 1]
    return ids, counts, words.dictionary


def sorted_stably(keys: np.ndarray) -> np.ndarray:
    """Positions that sort the non-negative 32-bit ``keys``, ties in order."""
    packed = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def shard_phrases(ids: np.ndarray, counts: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``depth``, the distinct phrases as rows of word
    ids, with how often they occur. A phrase never spans a 0."""
    order = np.flatnonzero(ids)
    suffix = np.zeros(len(order), np.int64)  # the phrase that each interval had before
    phrases = np.zeros((1, 0), np.int32)
    for _ in range(depth):
        if not len(order):
            return
        before = ids[order]
        place = sorted_stably(before)
        order, suffix, before = order[place], suffix[place], before[place]
        new = np.ones(len(order), bool)
        new[1:] = (before[1:] != before[:-1]) | (suffix[1:] != suffix[:-1])
        starts = np.flatnonzero(new)
        phrases = np.concatenate([before[starts, None], phrases[suffix[starts]]], 1)
        yield phrases, np.add.reduceat(counts[order].astype(np.int64), starts)
        suffix = np.cumsum(new) - 1
        more = ids[order - 1] > 0
        order, suffix = order[more] - 1, suffix[more]


def _shard_rows(lang: str, parts: list[tuple[bytes, bytes]], depth: int,
                buckets: int) -> Iterator[pa.RecordBatch]:
    """The phrases of a shard, one packed row per bucket: its words, and for
    each phrase the numbers of its words, -1 after the last one."""
    ids, counts, words = word_ids(parts)
    words = words.cast(pa.string())
    hashes = np.fromiter((zlib.crc32(w.as_buffer()) for w in words), np.uint64, len(words))
    hashes = np.append(hashes, np.uint64(0))
    rows, sums = [np.full((1, depth), -1, np.int32)], [np.array([counts.sum()])]
    for phrases, n in shard_phrases(ids, counts, depth):
        keep = n > 0
        row = np.full((int(keep.sum()), depth), -1, np.int32)
        row[:, :phrases.shape[1]] = phrases[keep] - 1
        rows.append(row)
        sums.append(n[keep])
    table, sums = np.concatenate(rows), np.concatenate(sums)
    mixed = np.zeros(len(table), np.uint64)
    for column in table.T:
        mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    bucket = (mixed % np.uint64(buckets)).astype(np.int32)
    place = sorted_stably(bucket)
    table, sums, bucket = table[place], sums[place], bucket[place]
    bounds = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    seen = np.full(len(words) + 1, -1, np.int32)
    for start, end in zip(bounds, bounds[1:]):
        part = table[start:end]
        used = np.unique(part)
        used = used[used >= 0]
        seen[used] = np.arange(len(used))
        names = pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), words.take(pa.array(used)))
        packed = (pc.binary_join(names, "\n")[0].as_buffer(), seen[part].T.tobytes(), sums[start:end].tobytes())  # column by column packs best
        yield pa.RecordBatch.from_pylist([dict(zip(
            ("lang", "bucket", "words", "phrases", "counts"),
            (lang, int(bucket[start]), *(zlib.compress(x, 1) for x in packed))))], PACKED)


def phrase_counts(docs: DataFrame, depth: int = 3, least: int = 10) -> DataFrame:
    """(lang, words, n): the phrases of up to ``depth`` words that occur at
    least ``least`` times in the texts of a language; the phrase without
    words counts all words.

    A-Z are lower-cased. A phrase lies within a piece between two of the
    characters ``.,;:!?`` or line ends, its words are apart by blanks and
    tabs. Null texts have no words, a null lang is 'und'. Texts of any length
    are indexed slice by slice.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        held: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for part in slices(text.as_buffer().to_pybytes(), depth):
                    waiting.setdefault(lang, []).append(part)
                    held[lang] = held.get(lang, 0) + len(part[0])
                    if held[lang] >= SHARD_BYTES:
                        yield from _shard_rows(lang, waiting.pop(lang), depth, buckets)
                        del held[lang]
        for lang, parts in waiting.items():
            yield from _shard_rows(lang, parts, depth, buckets)

    def summed(table: pa.Table) -> pa.Table:
        rows = [[zlib.decompress(row[c]) for c in ("words", "phrases", "counts")] for row in table.to_pylist()]
        names = pc.split_pattern(pa.array([x for x, *_ in rows], pa.large_string()), "\n")
        words = names.flatten().dictionary_encode()
        first = np.cumsum([0, *names.value_lengths().to_numpy()])
        local = [np.frombuffer(x, np.int32).reshape(depth, -1).T for _, x, _ in rows]
        numbers = np.append(words.indices.to_numpy(), -1)
        ids = np.concatenate([numbers[np.where(x < 0, -1, x + start)] for x, start in zip(local, first)])
        place = np.lexsort(ids.T)
        ids, n = ids[place], np.concatenate([np.frombuffer(x, np.int64) for *_, x in rows])[place]
        starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(1)))
        n = np.add.reduceat(n, starts)
        ids, n = ids[starts][n >= least], n[n >= least]
        ends = np.concatenate([[0], np.cumsum((ids >= 0).sum(1))]).astype(np.int32)
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(n), pa.string()),
            "words": pa.ListArray.from_arrays(
                pa.array(ends), words.dictionary.take(pa.array(ids[ids >= 0])).cast(pa.string())),
            "n": pa.array(n, pa.int64())})

    texts = docs.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    return (texts.mapInArrow(index, from_arrow_schema(PACKED)).groupBy("lang", "bucket")
            .applyInArrow(summed, "lang string, words array<string>, n bigint"))


def _wide(count: str) -> Column:
    """A count as a decimal that leaves room for products."""
    return F.col(count).cast("decimal(15,0)")


def collocations(docs: DataFrame, depth: int = 3, least: int = 10, covered: int = 50) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of 2 to ``depth``
    words that occur ``a >= least`` times in ``docs`` (text, lang; other columns
    are ignored), unless a longer one around them has ``covered`` percent of
    their occurrences.

    A phrase is cut in two where that scores lowest, ties at the first such
    place: its parts occur l and r times, and the score is
    floor(1,000,000 a a / (l r)). n is the number of words of the language.
    """
    counts = stored(phrase_counts(docs, depth, least))
    size = F.size("words")
    found = counts.where(size >= 2).withColumnRenamed("n", "a")
    parts = counts.where(size >= 1).select("lang", F.col("words").alias("part"), F.col("n").alias("f"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    sides = cuts.select("lang", "words", "a", "k", F.posexplode(F.array(
        F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size - F.col("k"))))
        .alias("side", "part"))
    cut = (sides.join(parts, ["lang", "part"]).groupBy("lang", "words", "k").agg(
        F.first("a").alias("a"), F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"),
        F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
        .withColumn("top", F.lit(1_000_000).cast("decimal(7,0)") * (_wide("a") * _wide("a")))
        .withColumn("bottom", _wide("l") * _wide("r")).withColumn("score", F.expr("top div bottom")))
    scored = cut.groupBy("lang", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("best")).select("lang", "words", "best.*")
    # phrases inside longer ones, by their length and place
    inner = found.where(size > 2).withColumn("m", F.explode(F.sequence(F.lit(2), size - 1))).withColumn(
        "i", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)))
    inner = inner.groupBy("lang", F.slice("words", F.col("i"), F.col("m")).alias("words")).agg(
        F.max("a").alias("longer"))
    # a language may hold most phrases, so its number of words goes to several tasks
    part = F.pmod(F.xxhash64("words"), F.lit(32))
    total = counts.where(size == 0).select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("part"))
    return (scored.join(inner, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .withColumn("part", part).join(total, ["lang", "part"]).select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    found, order = collocations(documents(spark, root, "lang")), (F.desc("score"), F.desc("a"), "phrase")
    # the best of each part first, so that one task never ranks a whole language
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where("rank <= 2000")
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
