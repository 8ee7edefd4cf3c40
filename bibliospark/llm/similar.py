"""Near-duplicate documents by the exact Jaccard similarity of their word
shingles, joined on adaptive multi-match prefixes.

Shingles are ordered from rare to frequent. Two sets that are similar enough
share at least ``m`` shingles among the first few of both, for any ``m`` up to
their overlap, if the prefixes are made ``m - 1`` longer. Each document picks
its own ``m``: where common shingles would bring many candidates, a longer
prefix that must match more often is cheaper than verifying them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.components import components
from bibliospark.llm.filters import hash_filter, may_hold
from bibliospark.llm.tables import documents, small_batches, stored

#: Counters that tell frequent shingles from rare ones. They only order shingles:
#: those that share a counter cost time and never a link. A counter is kept as a
#: level; levels are an eighth of a doubling apart.
COUNTERS = 1 << 23
COUNTER_CHUNKS = 32
LEVELS = 2 ** (np.arange(256) / 8) - 1
MATCHES = (1, 2, 3, 4, 6, 8)
#: Cost of verifying a candidate, in prefix entries.
VERIFY_COST = 4
#: Fewest bits of the parity sketch that bounds how much two sets differ, and
#: the most that go with each shingle of a prefix.
SKETCH_BITS = 64
SHORT_BITS = 1_024
#: Sets that are compared with each other at once, and pairs that a step forms.
BLOCK = 1_024
PAIRS = 100_000
#: Bits of the filter of documents whose sets are verified.
SET_BITS = 1 << 22

_U = np.uint64
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_POWERS = [np.ones(1, _U), np.ones(1, _U)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(32))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base & ((1 << 64) - 1), _U)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=_U)
    return _POWERS


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a
    whole text, A-Z in lower case, words between ASCII white space. A text
    with fewer words has one shingle, one without words none."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, _U)
    up, down = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE_CODES[data] * up[:len(data)], dtype=_U)])
    words = _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, width, _U)
    for i in range(width):
        found = _mix(found * _U(_BASE) + words[i:len(words) - width + 1 + i])
    return np.unique(found)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> _U(7)) % _U(COUNTERS)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """The level of each counter: in how many rows its shingles are."""
    size = COUNTERS // COUNTER_CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in small_batches(batches):
            sets = [shingles(text, width) for text in batch["text"].to_pylist()]
            if sets:
                np.add.at(counts, _counter(np.concatenate(sets)), 1)
        if counts.any():
            parts = counts.astype("<u4", copy=False).reshape(COUNTER_CHUNKS, size)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(range(COUNTER_CHUNKS), pa.int32()),
                "counts": pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                sums.setdefault(chunk, np.zeros(size, np.uint64))
                sums[chunk] += np.frombuffer(pa.decompress(counts, 4 * size, "zstd"), "<u4")
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array(sums, pa.int32()),
            "counts": pa.array([np.rint(8 * np.log2(1.0 + s)).astype(np.uint8).tobytes()
                                for s in sums.values()], pa.binary())})

    schema = "chunk int, counts binary"
    rows = (docs.select("text").mapInArrow(count, schema)
            .repartition(COUNTER_CHUNKS, "chunk").mapInArrow(add, schema).collect())
    out = np.zeros((COUNTER_CHUNKS, size), np.uint8)
    for r in rows:
        out[r["chunk"]] = np.frombuffer(r["counts"], np.uint8)
    return out.reshape(-1)


def needed_overlap(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with a similar one."""
    return -(-n * percent // 100)


def prefix(grams: np.ndarray, counts: np.ndarray, usual: float, percent: int
           ) -> tuple[int, np.ndarray]:
    """The number of matches that a set asks for and its prefix."""
    often = LEVELS[counts[_counter(grams)]]
    order = np.lexsort((grams, often))
    need = needed_overlap(len(grams), percent)
    gain = np.cumsum(np.maximum(0.0, often[order] - usual))
    lengths = {m: len(grams) - need + m for m in MATCHES if m <= need}
    best = min(lengths, key=lambda m: lengths[m] + VERIFY_COST * gain[lengths[m] - 1] / m ** 2)
    return best, grams[order[:lengths[best]]]


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit for each hash value, set if an odd number of shingles has it:
    two sketches differ in at most as many bits as the sets in shingles. A
    set has about as many bits as shingles, a power of two."""
    bits = max(SKETCH_BITS, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((_mix(grams) % _U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(sketches: np.ndarray, size: int) -> np.ndarray:
    """Sketches (one a row, as bytes) as they would be with ``size`` bytes."""
    while sketches.shape[1] > size:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _short(sketch: bytes) -> bytes:
    return folded(np.frombuffer(sketch, np.uint8)[None], SHORT_BITS // 8).tobytes()


def differing_bits(sketches: list[bytes], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits the sketches at ``x`` and ``y`` differ, the longer
    one of each pair folded to the length of the other."""
    sizes = np.array([len(s) for s in sketches], np.int64)
    common, out = np.minimum(sizes[x], sizes[y]), np.zeros(len(x), np.int64)
    for size in np.unique(common):
        at = np.flatnonzero(common == size)
        short = np.zeros((len(sketches), size // 8), _U)
        for own in np.unique(sizes[sizes >= size]):
            rows = np.flatnonzero(sizes == own)
            data = np.frombuffer(b"".join([sketches[i] for i in rows]), np.uint8).reshape(len(rows), -1)
            short[rows] = np.ascontiguousarray(folded(data, size)).view(_U)
        out[at] = np.bitwise_count(short[x[at]] ^ short[y[at]]).sum(1, dtype=np.int64)
    return out


def may_be_similar(apart: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Similar sets differ in at most (100 - p) / (100 + p) of their summed sizes."""
    return (100 + percent) * apart <= (100 - percent) * sizes


def _node(grams: np.ndarray) -> int:
    """Names a set of shingles; equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    counts = shingle_frequencies(docs, width)
    usual = float(LEVELS[int(np.median(counts))])
    usual += 1 + 3 * usual ** 0.5  # what rare shingles that share a counter reach
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                grams = shingles(text, width)
                if len(grams):
                    matches, first = prefix(grams, shared.value, usual, percent)
                    fine = parity_sketch(grams)
                    rows.append((doc_id, len(grams), _node(grams), matches, first.view(np.int64),
                                 _short(fine), fine))
                else:
                    rows.append((doc_id, 0, None, 0, [], b"", b""))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(),
                     pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["doc_id", "n_shingles", "node", "matches", "prefix", "sketch", "fine"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint, matches int, prefix array<bigint>, "
             "sketch binary, fine binary")


def _pairs_in_groups(groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """(a, b, matches, apart) of the sets that share a prefix shingle, have
    different labels and whose sizes and sketches allow the similarity; their
    sketches differ in ``apart`` bits. ``nearest`` keeps for each set b and
    shingle only the a with the most similar sketch."""
    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        node, label, side = (rows[c].to_numpy() for c in ("node", "label", "side"))
        size, matches = rows["n_shingles"].to_numpy(), rows["matches"].to_numpy()
        sketches = rows["sketch"].to_pylist()
        key = np.stack([rows[c].to_numpy() for c in ("gram", "i", "j")])
        change = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
        bounds = np.concatenate([[0], change, [len(node)]])
        group_end = np.repeat(bounds[1:], np.diff(bounds))
        out = []
        # a row meets the later rows of its group, in runs of bounded size
        later = group_end - np.arange(len(node)) - 1
        upto = np.cumsum(later)
        start = 0
        while start < len(node):
            stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + PAIRS)))
            n = later[start:stop]
            x = np.repeat(np.arange(start, stop), n)
            y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n)
            ok = (label[x] != label[y]) & ((side[x] != side[y]) | (side[x] == 2))
            small, large = np.minimum(size[x], size[y]), np.maximum(size[x], size[y])
            ok &= 100 * small >= percent * large
            x, y = x[ok], y[ok]
            apart = differing_bits(sketches[start:y.max() + 1], x - start, y - start) if len(x) else x
            ok = may_be_similar(apart, size[x] + size[y], percent)
            x, y = x[ok], y[ok]
            out.append((np.minimum(node[x], node[y]), np.maximum(node[x], node[y]),
                        np.minimum(matches[x], matches[y]), apart[ok]))
            start = stop
        a, b, m, d = (np.concatenate(c) for c in zip(*out)) if out else (node[:0], node[:0], matches[:0], size[:0])
        if nearest:
            order = np.lexsort((a, d, b))
            first = order[np.append(True, b[order][1:] != b[order][:-1])[:len(order)]]
            a, b, m, d = a[first], b[first], m[first], d[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(m, pa.int32()), pa.array(d, pa.int64())],
            ["a", "b", "matches", "apart"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            last = [rows[c][-1].as_py() for c in ("gram", "i", "j")] if rows.num_rows else None
            if last is None:
                continue
            same = np.logical_and.reduce([rows[c].to_numpy() == v for c, v in zip(("gram", "i", "j"), last)])
            cut = rows.num_rows - int(same[::-1].argmin() if not same.all() else len(same))
            if cut:
                yield compare(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None:
            yield compare(held)

    keys = ["gram", "i", "j"]
    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "a bigint, b bigint, matches int, apart bigint")


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that the whole sketches of large sets allow too.
    These are a hundredth of the sets that a verification moves."""
    large = nodes.where(F.length("fine") > SHORT_BITS // 8).select("node", "n_shingles", "fine")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 100):
            one, two = batch["x"].to_pylist(), batch["y"].to_pylist()
            known = np.flatnonzero([a is not None and b is not None for a, b in zip(one, two)])
            ok = np.ones(batch.num_rows, bool)
            if len(known):
                sketches = [one[i] for i in known] + [two[i] for i in known]
                first = np.arange(len(known))
                ok[known] = may_be_similar(differing_bits(sketches, first, first + len(known)),
                                           batch["sizes"].to_numpy(zero_copy_only=False)[known], percent)
            yield batch.select(["a", "b"]).filter(pa.array(ok))

    one = large.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), F.col("fine").alias("x"))
    two = large.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("fine").alias("y"))
    return (pairs.join(one, "a", "left").join(two, "b", "left")
            .select("a", "b", "x", "y", F.coalesce(F.col("n") + F.col("m"), F.lit(0)).alias("sizes"))
            .mapInArrow(run, "a bigint, b bigint"))


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets are as similar as asked. Of the
    documents (``sets``) that have a set, the text of one is read for it."""
    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    readers = sets.join(ends, "node", "left_semi").groupBy("node").agg(F.min(F.coalesce("doc_id", F.lit(0))).alias("id"))
    bit = F.pmod("id", F.lit(SET_BITS))
    words = (readers.groupBy(F.floor(bit / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, {SET_BITS}) % 64 as int))")).alias("bits"))
             .collect())  # a filter of fixed size
    wanted = np.zeros(SET_BITS // 64, np.int64)
    for r in words:
        wanted[r["word"]] = r["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(wanted.view(_U))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                at = (doc_id or 0) % SET_BITS
                if int(shared.value[at // 64]) >> at % 64 & 1:
                    grams = shingles(text, width)
                    if len(grams):
                        found[_node(grams)] = grams.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()),
                                              pa.array(found.values(), pa.list_(pa.int64()))], ["node", "grams"])

    known = docs.select("doc_id", "text").mapInArrow(read, "node bigint, grams array<bigint>")
    known = stored(known.join(ends, "node", "left_semi").dropDuplicates(["node"]))
    # pairs are compared one by one in SQL: a batch of them for Python would hold the sets of thousands
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(known.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
            .where(100 * both.cast("long") >= percent * (F.size("x") + F.size("y") - both).cast("long")).select("a", "b"))


def _pruned(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``sets`` with only the prefix shingles in ``wanted`` (and a few others
    that its filter lets pass), without the sets that have none left."""
    shared = sets.sparkSession.sparkContext.broadcast(hash_filter(wanted))
    names = ["node", "n_shingles", "matches", "sketch", "fine"]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prefix"]
            grams = lists.flatten().to_numpy(zero_copy_only=False)
            kept = may_hold(shared.value, grams.view(_U))
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            sizes = np.bincount(row[kept], minlength=len(lists))
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            short = pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[kept]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), short], [*names, "prefix"]
                                             ).filter(pa.array(sizes > 0))

    rows = sets.select(*names, "prefix")
    return rows.mapInArrow(prune, rows.schema)


def _shared_prefixes(sets: DataFrame) -> DataFrame:
    """The distinct sets (node, n_shingles, matches, sketch, fine, prefix) with the
    prefix shingles that are needed to find all candidates.

    First go the shingles that only one row has, most of all, before anything
    else is moved. Of those left, near copies share long runs, which all stand
    for the same sets. As no set asks for more than ``MATCHES[-1]`` matches,
    so many shingles for the same sets do as well as all of them.
    """
    sets = sets.where("node is not null")
    often = (sets.select(F.explode("prefix").alias("gram")).groupBy("gram")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
    rows = _pruned(sets, often)
    nodes = stored(rows.groupBy("node").agg(*[F.first(c).alias(c) for c in rows.columns[1:]]))
    holders = ["n", "one", "two"]  # names the sets that have a shingle
    grams = nodes.select("node", F.explode("prefix").alias("gram")).groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("node").alias("one"),
        F.bit_xor(F.xxhash64("node")).alias("two")).where("n > 1")
    # no longer than the prefix of one set
    few = grams.groupBy(*holders).agg(F.slice(F.array_sort(F.collect_list("gram")), 1, MATCHES[-1]).alias("few"))
    return _pruned(nodes, few.select(F.explode("few").alias("gram")))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(gram, blocks) of the shingles that are in the prefixes of many sets."""
    return stored(nodes.select(F.explode("prefix").alias("gram")).groupBy("gram")
                   .agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"))


def _entries(nodes: DataFrame, frequent: DataFrame) -> DataFrame:
    """A row for each set and prefix shingle. A ``frequent`` shingle is
    compared block by block: i and j are two blocks, side tells them apart."""
    entries = nodes.drop("fine").withColumn("gram", F.explode("prefix")).drop("prefix")
    entries = entries.join(frequent, "gram", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (entries.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
            .select("gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") < F.col("other")).cast("int")).alias("side"),
                    "node", "label", "n_shingles", "matches", "sketch"))


def _looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``table`` (one row for each key, with the number
    ``n`` of its ``rows``). Keys of more than a thousandth of the rows are
    fewer than a thousand; they are broadcast, so that no task gets all of one."""
    limit = (table.agg(F.sum("n")).first()[0] or 0) / 1_000
    frequent = F.broadcast(table.where(F.col("n") > limit))
    rest = rows.join(frequent, key, "left_anti").join(table.where(F.col("n") <= limit), key)
    return rows.join(frequent, key).unionByName(rest).drop("n")


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id,
    text; other columns are ignored).

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` per cent; a component is
    named by the smallest doc_id that links lead to. Equal sets are one node,
    so copies, however many, are compared once. A text that is null or has
    no words has size 0 and is a component of its own.

    Links come in two passes. The first verifies for each set only its most
    similar candidate, which already joins most of a large group of near
    copies. The second verifies every remaining pair of different components.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(_prefixes(docs, width, percent))
    nodes = stored(_shared_prefixes(sets))
    frequent = _blocks(nodes)
    entries = _entries(nodes.withColumn("label", F.col("node")), frequent)
    first = _pairs_in_groups(entries, percent, nearest=True)
    first = stored(first.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("near")).select("near.a", "b"))
    first = stored(_plausible(first, nodes, percent))
    links = stored(_verified(docs, sets, first, width, percent))
    labelled = nodes.join(components(links), "node", "left").withColumn("label", F.coalesce("component", "node"))
    second = _pairs_in_groups(_entries(labelled, frequent), percent, nearest=False)
    second = stored(second.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("matches").alias("m"))
                     .where("n >= m").select("a", "b"))
    second = stored(_plausible(second, nodes, percent))
    links = links.union(_verified(docs, sets, second, width, percent))
    return _named(sets.select("doc_id", "n_shingles", "node"), components(links))


def _named(sets: DataFrame, joined: DataFrame) -> DataFrame:
    """Every document of ``sets`` with the smallest doc_id of its component."""
    with_words = sets.where("node is not null")
    nodes = with_words.groupBy("node").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes.join(joined, "node", "left").select(
        "node", "least", "copies", F.coalesce("component", "node").alias("class")))
    classes = nodes.groupBy("class").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("n"))
    names = stored(_looked_up(nodes, stored(classes), "class").select(
        "node", "component_id", F.col("copies").alias("n")))
    columns = ["doc_id", "n_shingles", "component_id"]
    return _looked_up(with_words, names, "node").select(columns).union(
        sets.where("node is null").withColumn("component_id", F.col("doc_id")).select(columns))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class of every document: at least 90 % of the three-word
    shingles of two documents together are in both."""
    return similar_classes(documents(spark, root), width=3, percent=90)
