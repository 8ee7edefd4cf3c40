"""Removal of long passages that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is a suffix of its text cut to that length.
Sorting all of them is avoided: each string belongs to the rarest short
substring inside it, its anchor, and only strings of anchors that occur again
are compared. Strings around the same anchor share a core of bytes. The
parts that the input partitions contribute are merged as Burrows-Wheeler
transforms are: all start in one interval, which is refined by one more byte
at a time, to the right and to the left, until every string of ``LENGTH``
bytes has its interval. Intervals with two or more members are repeats.

The strings of very common anchors would be too many for one place. They are
counted by their hashes instead, which never gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bibliospark.llm.filters import hash_filter, may_hold, split_by
from bibliospark.llm.tables import documents, small_batches, stored

LENGTH = 200
#: Bytes of text that are searched at once; this takes 75 times as much memory.
WINDOW = 1 << 18
#: Bytes of an anchor.
ANCHOR = 48
#: Neighbouring strings that are compared together.
RUN = 32
#: An anchor or string is common when it occurs more often than this, and than
#: one in ``MOST_COMMON`` of all, so that the common ones always fit in memory.
COMMON = 10_000
MOST_COMMON = 100_000

_U = np.uint64
_CODES = np.random.default_rng(10).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {1: np.ones(1, _U), -1: np.ones(1, _U)}


def _powers(sign: int, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, modulo 2 ** 64."""
    if len(_POWERS[sign]) < n:
        steps = np.full(n + n // 4, pow(_BASE, sign, 1 << 64), _U)
        steps[0] = 1
        _POWERS[sign] = np.cumprod(steps, dtype=_U)
    return _POWERS[sign][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(32))


def windows(batches: Iterator[pa.RecordBatch], size: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """The texts of ``batches`` as bytes in windows of about ``size`` bytes with
    their place ``base`` in the text; other columns are repeated. Every string of
    ``LENGTH`` bytes starts in exactly one window and lies in it as a whole."""
    for batch in small_batches(batches, text_bytes=size):
        row, base, parts = [], [], []
        for i, text in enumerate(batch["text"]):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for start in range(0, max(1, len(data) - LENGTH + 1), size):
                row.append(i)
                base.append(start)
                parts.append(data[start:start + size + LENGTH - 1])
        others = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n].take(pa.array(row, pa.int32())) for n in others), pa.array(base, pa.int64()),
             pa.array(parts, pa.large_binary())], [*others, "base", "text"])


class Corpus:
    """Windows of texts in one byte array, with hashes of any substring."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8))[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        n = len(self.data)
        self.sums = np.zeros(n + 1, _U)
        np.cumsum(_CODES[self.data] * _powers(1, n), out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Hashes of the substrings of one length at ``starts``."""
        n = len(self.data) - length + 1
        ends = slice(length, None) if isinstance(starts, slice) else starts + length
        begins = slice(0, n) if isinstance(starts, slice) else starts
        return _mix((self.sums[ends] - self.sums[begins]) * _powers(-1, n)[begins])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all strings of ``LENGTH`` bytes within a text, and the
        start of each one's anchor: its substring of the smallest hash."""
        n = len(self.data) - LENGTH + 1
        if n <= 0:
            return np.empty(0, int), np.empty(0, int)
        least = self.hashes(slice(None), ANCHOR) >> _U(32) << _U(32)
        least |= np.arange(len(least), dtype=_U)  # the leftmost of equal ones
        width, goal = 1, LENGTH - ANCHOR + 1
        while width * 2 <= goal:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < goal:
            least = np.minimum(least[:len(least) - (goal - width)], least[goal - width:])
        inside = np.zeros(n + LENGTH, bool)
        lengths = np.diff(self.offsets)
        change = np.zeros(n + LENGTH, np.int64)
        long = lengths >= LENGTH
        np.add.at(change, self.offsets[:-1][long], 1)
        np.add.at(change, self.offsets[1:][long] - LENGTH + 1, -1)
        inside = np.cumsum(change)[:n] > 0
        starts = np.flatnonzero(inside)
        return starts, (least[starts] & _U(0xFFFFFFFF)).astype(np.int64)


def _common(counts: DataFrame) -> np.ndarray:
    """The common ones of the hashes in ``counts`` (hash, n), in order."""
    limit = max(COMMON, (counts.agg(F.sum("n")).first()[0] or 0) // MOST_COMMON)
    found = counts.where(F.col("n") > limit).select(counts.columns[0]).toArrow()
    return np.sort(found.column(0).to_numpy().view(_U))


def _is_in(ordered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(hashes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def repeated_anchors(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bit filter of fixed size of the anchors that occur more than once,
    and the hashes of the common ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            corpus = Corpus(batch["text"])
            at = np.unique(corpus.anchors()[1])
            found, n = np.unique(corpus.hashes(at, ANCHOR).view(np.int64), return_counts=True) \
                if len(at) else (at, at)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["anchor", "n"])

    anchors = docs.select("text").mapInArrow(find, "anchor bigint, n bigint")
    often = stored(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    return hash_filter(often.select("anchor")), _common(often)


def _runs(corpus: Corpus, keys: np.ndarray, repeated: np.ndarray, common: np.ndarray,
          base: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Runs of strings with a repeated anchor that is not common. The strings of a run start at
    most ``RUN - 1`` bytes before ``at`` and all hold the core that begins
    there; bit ``a`` of ``owned`` stands for the one that starts ``a`` earlier."""
    starts, anchors = corpus.anchors()
    named = corpus.hashes(anchors, ANCHOR) if len(anchors) else anchors.astype(_U)
    hit = may_hold(repeated, named) & ~_is_in(common, named)
    starts, anchors = starts[hit], anchors[hit]
    step = (anchors - starts) // RUN
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (step[1:] != step[:-1]))[:len(starts)]
    first = np.flatnonzero(new)
    at = anchors[first] - step[first] * RUN
    owned = np.zeros(len(first), np.int64)
    np.bitwise_or.at(owned, np.cumsum(new) - 1, 1 << (anchors - starts - step * RUN))
    core = LENGTH - RUN + 1
    around = np.concatenate([np.arange(-1, -RUN, -1), np.arange(core, core + RUN - 1)])
    edges = corpus.data[np.clip(at[:, None] + around, 0, max(0, len(corpus.data) - 1))]
    text = np.searchsorted(corpus.offsets, at, side="right") - 1
    named = corpus.hashes(at, core) + step[first].astype(_U) * _U(_BASE) if len(at) else at.astype(_U)
    # bytes beyond the owned strings must not tell copies apart
    left = np.array([int(o).bit_length() - 1 for o in owned], int)
    right = RUN - 1 - np.array([(int(o) & -int(o)).bit_length() - 1 for o in owned], int)
    place = np.arange(RUN - 1)
    edges[:, :RUN - 1][place >= left[:, None]] = 0
    edges[:, RUN - 1:][place >= right[:, None]] = 0
    return {"core": named.view(np.int64), "text_key": keys[text], "at": at - corpus.offsets[text] + (0 if base is None else base[text]),
            "owned": owned, "edges": edges}


def _refine(interval: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Intervals after one more byte of every member is known."""
    return np.unique(interval << 8 | symbol, return_inverse=True)[1]


def repeated_strings(core: np.ndarray, owned: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For runs with their core's name, the strings (bits of ``owned``) that
    another run has as well."""
    right = [np.unique(core, return_inverse=True)[1]]
    for i in range(RUN - 1):
        right.append(_refine(right[-1], edges[:, RUN - 1 + i]))
    left, out = right[0], np.zeros(len(core), np.int64)
    for a in range(RUN):
        if a:
            left = _refine(left, edges[:, a - 1])
        has = np.flatnonzero(owned >> a & 1)
        _, place, n = np.unique(left[has] << 32 | right[RUN - 1 - a][has],
                                return_inverse=True, return_counts=True)
        out[has[n[place] > 1]] |= 1 << a
    return out


def common_spans(docs: DataFrame, anchors: np.ndarray) -> DataFrame:
    """(text_key, start, end): byte ranges of the repeated strings whose
    anchors are among the common ones."""
    shared = docs.sparkSession.sparkContext.broadcast(anchors)

    def strings(corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
        starts, at = corpus.anchors()
        if len(starts):
            starts = starts[_is_in(shared.value, corpus.hashes(at, ANCHOR))]
        return starts, corpus.hashes(starts, LENGTH) if len(starts) else starts.astype(_U)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            found, n = np.unique(strings(Corpus(batch["text"]))[1].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["string", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "string bigint, n bigint")
                    .groupBy("string").agg(F.sum("n").alias("n")).where("n > 1"))
    common = docs.sparkSession.sparkContext.broadcast(_common(counts))
    repeated = docs.sparkSession.sparkContext.broadcast(hash_filter(counts.select("string")))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            corpus = Corpus(batch["text"])
            starts, names = strings(corpus)
            text = np.searchsorted(corpus.offsets, starts, side="right") - 1
            # common strings are known to be repeated; those that overlap are one range
            known = _is_in(common.value, names)
            at = np.flatnonzero(known)
            new = np.append(True, (np.diff(starts[at]) > LENGTH) | (np.diff(text[at]) > 0))[:len(at)]
            first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
            # the others look themselves up
            rest = np.flatnonzero(~known & may_hold(repeated.value, names))
            begin, end = np.concatenate([first, rest]), np.concatenate([last, rest])
            key = batch["text_key"].to_numpy()[text[begin]]
            base = batch["base"].to_numpy() - corpus.offsets[:-1]
            start = starts[begin] + base[text[begin]]
            spread = _mix((key + starts[begin])[:len(first)].view(_U))  # copies of a text differ, too
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([spread, names[rest]]).view(np.int64)),
                 pa.array(np.arange(len(begin)) < len(first)), pa.array(key), pa.array(start),
                 pa.array(starts[end] + base[text[end]] + LENGTH)],
                ["string", "known", "text_key", "start", "end"])

    rows = docs.mapInArrow(mark, "string bigint, known boolean, text_key bigint, start bigint, end bigint")
    return (rows.join(counts, "string", "left").where("known or n is not null")
            .select("text_key", "start", "end"))


RUN_SCHEMA = "core bigint, text_key bigint, at bigint, owned bigint, known boolean, edges binary"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, start, end): byte ranges of the repeated strings of
    ``docs`` (text_key, text). Ranges of a text may overlap."""
    anchors, common = repeated_anchors(docs)
    repeated = docs.sparkSession.sparkContext.broadcast((anchors, common))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            runs = _runs(Corpus(batch["text"]), batch["text_key"].to_numpy(), *repeated.value, batch["base"].to_numpy())
            rows = np.concatenate([runs["core"][:, None].view(np.uint8), runs["owned"][:, None].view(np.uint8),
                                   runs["edges"]], 1) if len(runs["core"]) else np.empty((0, 1), np.uint8)
            _, first, same, n = np.unique(
                np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel() if len(rows) else np.empty(0),
                return_index=True, return_inverse=True, return_counts=True)
            # runs that are equal within the batch are repeats; one of them goes on to meet the others
            known = n[same] > 1
            spread = np.flatnonzero(known)
            take = np.concatenate([spread, first])
            core = np.concatenate([_mix((runs["text_key"] + runs["at"])[spread].view(_U)).view(np.int64),
                                   runs["core"][first]])
            edges = [b""] * len(spread) + [e.tobytes() for e in runs["edges"][first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(core), *(pa.array(runs[c][take]) for c in ("text_key", "at", "owned")),
                 pa.array(np.arange(len(take)) < len(spread)), pa.array(edges, pa.binary())],
                ["core", "text_key", "at", "owned", "known", "edges"])

    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        core, key, at, owned = (rows[c].to_numpy() for c in ("core", "text_key", "at", "owned"))
        known = rows["known"].to_numpy(zero_copy_only=False)
        found = np.where(known, owned, 0)
        _, same, n = np.unique(core, return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(~known & (n[same] > 1))
        if len(open_):
            edges = np.frombuffer(b"".join(rows["edges"].take(pa.array(open_)).to_pylist()), np.uint8)
            found[open_] = repeated_strings(core[open_], owned[open_], edges.reshape(len(open_), -1).astype(np.int64))
        hit = np.flatnonzero(found)
        bits = found[hit]
        high = np.floor(np.log2(bits)).astype(np.int64)
        low = np.log2(bits & -bits).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[hit]), pa.array(at[hit] - high), pa.array(at[hit] - low + LENGTH)],
            ["text_key", "start", "end"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            core = batch["core"].to_numpy()
            cut_at = int(np.searchsorted(core, core[-1]))  # the last core may go on in the next batch
            if held and (cut_at or core[0] != held[-1]["core"][-1].as_py()):
                ready = [*held, batch.slice(0, cut_at)]
                yield spans(pa.Table.from_batches(ready).combine_chunks().to_batches()[0])
                held = []
            elif cut_at:
                yield spans(batch.slice(0, cut_at))
            held.append(batch.slice(cut_at))
        if held:
            yield spans(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    found = (docs.mapInArrow(cut, RUN_SCHEMA).repartition("core").sortWithinPartitions("core")
             .mapInArrow(merge, "text_key bigint, start bigint, end bigint"))
    return found.union(common_spans(docs, common)) if len(common) else found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, with ``text``) with ``n_bytes``, ``spans`` (the
    removed byte ranges, maximal and in order) and ``kept`` (the remaining
    bytes) added.

    A byte goes when a string of 200 bytes that covers it also starts
    anywhere else, in the same text too; no copy is spared. Null and empty
    texts keep nothing and lose nothing, and repeated rows are repeats of
    each other. Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("n_bytes", "spans", "kept").withColumn("_text_key", F.xxhash64("text"))
    found = repeated_spans(docs.select(F.col("_text_key").alias("text_key"), "text")).groupBy("text_key", "start", "end").agg(
        F.count(F.lit(1)).alias("n"))
    found = stored(found.groupBy(F.col("text_key").alias("_text_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_ranges")))
    whole, others = split_by(docs, "_text_key", found.select("_text_key"))
    joined = others.join(found, "_text_key", "left").unionByName(
        whole.withColumn("_ranges", F.lit(None).cast(found.schema["_ranges"].dataType))).drop("_text_key")
    schema = StructType([f for f in joined.schema if f.name != "_ranges"] + StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cuts = [cut_out((text or "").encode(), ranges or []) for text, ranges in
                    zip(batch["text"].to_pylist(), batch["_ranges"].to_pylist())]
            others = [n for n in batch.schema.names if n != "_ranges"]
            sizes, spans, kept = zip(*cuts)
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in others), pa.array(sizes, pa.int64()),
                 pa.array(spans, batch.schema.field("_ranges").type), pa.array(kept, pa.binary())],
                [*others, "n_bytes", "spans", "kept"])

    return joined.mapInArrow(run, schema)


def cut_out(data: bytes, ranges: list[dict]) -> tuple[int, list[dict], bytes]:
    """Size, merged ranges and remaining bytes of a text; ``ranges`` are
    ordered by their starts."""
    merged: list[dict] = []
    for r in ranges:
        if merged and r["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], r["end"])
        else:
            merged.append(dict(r))
    bounds = [0, *(x for r in merged for x in (r["start"], r["end"])), len(data)]
    return len(data), merged, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document remains without repeated passages, with a
    digest of what is kept."""
    cut = remove_repeats(documents(spark, root))
    kept = F.octet_length("kept").cast("long")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
