"""Exact top-k inner-product search with MaxScore.

Components are turned into integers. For a query, every dimension is a term
whose contribution has known bounds within a shard. Terms of small range are
non-essential: together they cannot lift a vector into the result unless the
essential terms already brought it near. A shard sums the essential terms for
all its vectors and then adds the others, one group at a time, only for the
vectors that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.tables import read_columns

#: Vectors of a shard, and queries that are scored against it together.
SHARD_ROWS = 4_096
QUERY_ROWS = 1_024
SCALE = 256
#: Non-essential terms that are added between two tests of who still competes.
PROBE_TERMS = 8


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (vec_id, vector) gathered into blocks of about ``size`` rows."""
    n_blocks = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    return rows.groupBy(block.alias(name)).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(f"{name}_rows"))


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's ``k`` best vectors of a
    shard, ties to the smaller id; ``ids`` ascend. A vector with the query's
    own id is left out."""
    low, high = vectors.min(0), vectors.max(0)
    columns = np.ascontiguousarray(vectors.T)
    for query, query_id in zip(queries, query_ids):
        least = np.minimum(query * low, query * high)
        spread = np.abs(query) * (high - low)
        terms = np.argsort(-spread, kind="stable")
        rest = np.append(np.cumsum(spread[terms][::-1])[::-1], 0)  # what terms from i on can add
        own = np.flatnonzero(ids == query_id)
        # essential: the terms that hold half of what can be gained
        n = int(np.searchsorted(-rest, -rest[0] / 2)) if rest[0] else 0
        alive = np.delete(np.arange(len(ids)), own)
        floor = int(least[terms[n:]].sum())
        score = (query[terms[:n]] @ columns[terms[:n]])[alive] + floor  # a lower bound
        while n < len(terms) and len(alive) > k:
            bar = np.partition(score, len(score) - k)[-k]
            competes = score + rest[n] >= bar
            alive, score = alive[competes], score[competes]
            part = terms[n:n + PROBE_TERMS]
            score = score + query[part] @ columns[np.ix_(part, alive)] - int(least[part].sum())
            n += PROBE_TERMS
        if n < len(terms):
            part = terms[n:]
            score = score + query[part] @ columns[np.ix_(part, alive)] - int(least[part].sum())
        for i in np.lexsort((ids[alive], -score))[:k]:
            yield int(query_id), int(ids[alive[i]]), int(score[i])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``vectors`` (vec_id,
    vector; other columns are ignored) that ``is_query`` selects, the ``k`` other
    rows with the largest inner product of the integer components
    ``floor(256 x)``. Ties go to the smaller id.

    Rows whose vector is null or has a null or non-finite component take no
    part, nor do those without an id; of repeated ids one row counts, the one
    with the smallest vector. Vectors shorter than the longest count as
    padded with zeros. With fewer than ``k`` other rows, all are returned.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
            .groupBy("vec_id").agg(F.min(whole).alias("vector")))
    queries = _blocks(rows.where(is_query), QUERY_ROWS, "queries")
    shards = _blocks(rows, SHARD_ROWS, "shard")
    # every block of the stated queries meets every shard
    n_queries = queries.agg(F.coalesce(F.max("queries"), F.lit(-1)).alias("n")).first()["n"]
    if n_queries < 0:
        pairs = shards.join(queries, F.col("shard") == F.col("queries"))
    else:
        pairs = (shards.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(n_queries))))
                 .join(queries, "queries").repartition("shard", "queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (q_ids, q), (ids, v) = _arrays(batch["queries_rows"][i].values,
                                               batch["shard_rows"][i].values)
                found = list(search_shard(q, q_ids, v, ids, k))
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("queries_rows", "shard_rows")
            .mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _arrays(*blocks: pa.StructArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer matrices of blocks, zero-padded to one width."""
    lists = [block.field("vector") for block in blocks]
    width = max([1, *(int(n) for x in lists for n in x.value_lengths().to_numpy(False))])
    out = []
    for block, vectors in zip(blocks, lists):
        lengths = vectors.value_lengths().to_numpy(False)
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(False)
        out.append((block.field("vec_id").to_numpy(False), matrix))
    return out


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one."""
    vectors = read_columns(spark, root, "embeddings", "vec_id bigint, embedding array<float>")
    return top_k(vectors.withColumnRenamed("embedding", "vector"), F.col("vec_id") % 50 == 0)
