"""Packing of documents into training sequences of balanced attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.tables import documents
from bibliospark.llm.tokens import encode

#: Tokens of a sequence.
CAPACITY = 1_024
#: A sequence's estimated cost is the sum over its pieces of
#: ``length + QUADRATIC * length ** 2``.
QUADRATIC = 1 / 512
#: Sequences that are filled together; a task holds about this many in memory.
WINDOW = 256
#: Follows every document.
END_ID = 0

PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def assign(lengths: list[int], n_sequences: int, capacity: int = CAPACITY
           ) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Place documents of the given lengths into ``n_sequences``.

    Longest first, a document goes to the sequence of the lowest cost among
    those with room for all of it. A document that fits nowhere whole is cut:
    the cheapest sequence with any room takes what it can hold. Returns the
    pieces (document, start, length, sequence, offset) and what found no room
    as (document, start).
    """
    room = np.full(n_sequences, capacity)
    cost = np.zeros(n_sequences)
    pieces, rest = [], []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while (left := lengths[doc] - start) > 0:
            fits = np.flatnonzero(room >= min(left, capacity))
            if not len(fits):
                fits = np.flatnonzero(room)
            if not len(fits):
                rest.append((doc, start))
                break
            seq = int(fits[np.argmin(cost[fits])])
            length = int(min(left, room[seq]))
            pieces.append((doc, start, length, seq, capacity - int(room[seq])))
            room[seq] -= length
            cost[seq] += length + QUADRATIC * length ** 2
            start += length
    return pieces, rest


def pack(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents (doc_id, text; other columns are ignored),
    packed into sequences of at most ``capacity`` tokens.

    Returns (doc_id, start, ids, doc_tokens, sequence_id, offset) with
    ``ids`` as little-endian unsigned 32-bit integers. Each document's ids
    are followed by one id 0, so an empty or null text still takes one
    token, and repeated rows are packed each on its own.

    Every task packs the documents that it reads and leaves at most one
    sequence's worth of padding, so no row is shuffled. What a full window
    has no room for moves on to the task's next window. Sequence ids come from
    the partition number and a counter: they are unique, but not gapless.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids

        def fill(n_sequences: int) -> pa.RecordBatch:
            nonlocal waiting, first_id
            pieces, rest = assign([len(w[3]) for w in waiting], n_sequences, capacity)
            rows = [(waiting[d][0], waiting[d][1] + start, waiting[d][3][start:start + n].tobytes(),
                     waiting[d][2], first_id + seq, offset)
                    for d, start, n, seq, offset in pieces]
            waiting = [(waiting[d][0], waiting[d][1] + start, waiting[d][2], waiting[d][3][start:])
                       for d, start in rest]
            first_id += n_sequences
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), PACKED)],
                schema=PACKED)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.asarray([*encode(text or "", rank_file), END_ID], "<u4")
                waiting.append((doc_id, 0, len(ids), ids))
                held += len(ids)
                if held >= WINDOW * capacity:
                    yield fill(held // capacity)
                    held = sum(len(w[3]) for w in waiting)
        if held:
            yield fill(-(-held // capacity))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")


def packed_pieces(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Where every part of every document lies in the packed sequences,
    with a checksum of its token ids. ``rank_file`` defaults to the 50k
    ranks in ``$TOKENIZER_DIR``."""
    return piece_index(pack(documents(spark, root), rank_file or default_ranks()))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_index(packed: DataFrame) -> DataFrame:
    """The layout of packed sequences without the ids themselves."""
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
