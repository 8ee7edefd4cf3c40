"""Document fingerprints that show how many paragraphs two versions share.

A fingerprint is an invertible Bloom lookup table: every paragraph digest is
XORed into three of its cells. Subtracting the tables of two versions leaves
only the paragraphs in which they differ, and peeling cells with a single
paragraph recovers these. All of it are SQL functions on single rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.tables import documents

#: Where paragraphs end: at line feeds and, in long lines, after sentences.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: Cells of the table that is kept as the fingerprint.
CELLS = 24
#: Cells of the tables that are compared; the next size is tried when peeling
#: fails. Long texts are compared in parts, each with a table of its own.
SIZES = (12, 24, 48, 96, 192)
PART_DIGESTS = 8
#: Times that all cells with a single digest are emptied before giving up.
ROUNDS = 5
#: Documents whose order is settled together, and the most such groups.
GROUP_ROWS = 2_000
MAX_GROUPS = 100_000


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.split(text, PARAGRAPH_END), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda done, x: done.bitwiseXOR(x))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cells_of(digest: Column, size: int) -> Column:
    """The digest's cell in each third of a table of ``size`` cells."""
    third = size // 3
    return _let(F.xxhash64(digest, F.lit(size)), lambda h: F.array(*[
        (F.pmod(F.shiftright(h, 20 * i), F.lit(third)) + i * third).cast("int") for i in range(3)]))


def table(found: Column, size: int) -> Column:
    """The lookup table of an array of digests: per cell, the XOR of its
    digests and of their checks."""
    placed = F.transform(found, lambda d: F.struct(
        d.alias("d"), _check(d).alias("c"), _cells_of(d, size).alias("at")))
    return _let(placed, lambda entries: F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)), lambda i: _let(
            F.filter(entries, lambda e: F.array_contains(e["at"], i)),
            lambda own: F.struct(_xor(own["d"]).alias("d"), _xor(own["c"]).alias("c")))))


def subtract(one: Column, other: Column) -> Column:
    """What remains of two tables when the digests in both are taken out."""
    return F.zip_with(one, other, lambda a, b: F.struct(
        a["d"].bitwiseXOR(b["d"]).alias("d"), a["c"].bitwiseXOR(b["c"]).alias("c")))


def peel(cells: Column, size: int) -> Column:
    """The digests in a subtracted table, or null if some cannot be told apart."""
    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(F.filter(
            state["cells"], lambda c: (c["c"] != 0) & (c["c"] == _check(c["d"]))), lambda c: c["d"]))
        return _let(single, lambda hits: F.when(F.size(hits) == 0, state).otherwise(F.struct(
            subtract(state["cells"], table(hits, size)).alias("cells"),
            F.concat(state["found"], hits).alias("found"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(
        ~F.exists(state["cells"], lambda c: (c["c"] != 0) | (c["d"] != 0)), state["found"]))


def differing(one: Column, other: Column) -> Column:
    """Digests in one of two arrays but not in both, from their subtracted
    tables; a larger table is tried when one cannot be peeled."""
    tries = [peel(subtract(table(one, size), table(other, size)), size) for size in SIZES]
    return F.coalesce(*tries, F.array_union(F.array_except(one, other), F.array_except(other, one)))


def n_differing(one: Column, other: Column) -> Column:
    """How many paragraphs differ. The digests are dealt to parts by their
    value, in two steps, so that the work grows little faster than the text."""
    pair = F.struct(one.alias("a"), other.alias("b"))

    def deal(both: Column, n: Column, shift: int) -> Column:
        def own(values: Column, i: Column) -> Column:
            return F.filter(values, lambda d: F.pmod(F.shiftright(d, shift), n) == i)
        return F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: F.struct(
            own(both["a"], i).alias("a"), own(both["b"], i).alias("b")))

    n = F.ceil(F.sqrt((F.size(one) + F.size(other)) / PART_DIGESTS)).cast("long")
    counts = _let(F.struct(n.alias("n"), pair.alias("pair")), lambda x: F.flatten(F.transform(
        deal(x["pair"], x["n"], 8), lambda group: F.transform(
            deal(group, x["n"], 32), lambda part: F.size(differing(part["a"], part["b"]))))))
    return F.aggregate(counts, F.lit(0), lambda done, k: done + k)


def likeness(one: Column, other: Column) -> Column:
    """Shared paragraphs as a part of the longer version's, from 0 to 1."""
    sizes = F.size(one) + F.size(other)
    shared = (sizes - n_differing(one, other)) / 2
    return F.when(one == other, 1.0).otherwise(shared / F.greatest(F.size(one), F.size(other)))


def fingerprint(found: Column) -> Column:
    """The lookup table of a text's digests as a string."""
    cells = F.transform(table(found, CELLS), lambda c: F.concat(
        F.lpad(F.hex(c["d"]), 16, "0"), F.lpad(F.hex(c["c"]), 16, "0")))
    return F.base64(F.unhex(F.array_join(cells, "")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next smaller
    doc_id; the smallest is followed by the largest.

    Ids are cut into ranges, which are ordered one by one. The largest id of
    a range also goes to the range above, as what follows its last document.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-1)).alias("place"))
    low, high, n = rows.agg(F.min("place"), F.max("place"), F.count(F.lit(1))).first()
    groups = min(MAX_GROUPS, (n or 0) // GROUP_ROWS + 1)
    width = ((high or 0) - (low or 0)) // groups + 1
    rows = rows.withColumn("range", F.floor((F.col("place") - F.lit(low or 0)) / width))
    tops = rows.groupBy("range").agg(F.max("place").alias("top"))  # at most MAX_GROUPS rows
    everything = Window.partitionBy()
    lent = tops.select("top", F.coalesce(F.lead("range").over(everything.orderBy("range")),
                                         F.min("range").over(everything)).alias("above"))
    dealt = rows.join(F.broadcast(lent), F.col("place") == F.col("top"), "left").select(
        "doc_id", "text", "place", F.explode(F.filter(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("lent")),
            F.struct(F.col("above").alias("range"), F.lit(True).alias("lent"))),
            lambda r: r["range"].isNotNull())).alias("to"))
    order = Window.partitionBy("to.range").orderBy("to.lent", F.desc("place"), "text")
    return (dealt.withColumn("next_text", F.lead("text").over(order)).where("not to.lent")
            .select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How the fingerprint of every document reacts to an edit.

    The edited text has its last half replaced by the beginning of the next
    document. ``near_edited`` and ``near_next`` are the likeness to the edited
    text and to the next document. Null texts count as empty; equal texts have
    equal fingerprints.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(documents(spark, root)).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring("next_text", F.lit(1), half)))
    rows = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("after"),
                        digests(F.col("next_text")).alias("next"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("after")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("after")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
