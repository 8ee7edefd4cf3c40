"""A filter of fixed size that tells which hashes are certainly not in a set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, and the parts it is built in.
FILTER_BITS = 1 << 27
FILTER_PARTS = 64


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Packed bits of the 64-bit hashes in the only column of ``hashes``. The
    size is fixed: with very many hashes the filter lets more others pass."""
    part_bits = FILTER_BITS // FILTER_PARTS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch["bit"].to_numpy()
            for part in np.unique(bits // part_bits):
                own = bits[bits // part_bits == part] % part_bits
                parts.setdefault(int(part), np.zeros(part_bits, bool))[own] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()),
             pa.array([np.packbits(p).tobytes() for p in parts.values()], pa.binary())], ["part", "bits"])

    rows = (hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS)).alias("bit"))
            .repartition(FILTER_PARTS, F.floor(F.col("bit") / part_bits))
            .mapInArrow(mark, "part int, bits binary").collect())
    out = np.zeros((FILTER_PARTS, part_bits // 8), np.uint8)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, False if it is certainly not in the set."""
    bit = hashes % np.uint64(FILTER_BITS)
    return bits[(bit >> np.uint64(3)).astype(np.int64)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1 > 0


def split_by(rows: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose 64-bit hash ``key`` is certainly not in the only column
    of ``hashes``, and the others. Only the others need a join with what belongs
    to the hashes, so the rest of the rows, however wide, is not moved."""
    shared = rows.sparkSession.sparkContext.broadcast(hash_filter(hashes))

    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, keys.to_numpy().view(np.uint64)))

    may = F.pandas_udf(held, "boolean")(key)
    return rows.where(~may), rows.where(may)
