"""Exact top-k search by inner product, for any number of queries and candidates.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies one block by one shard in tiles and selects each query's top k without a full sort. The
per-shard results are then merged by tree aggregation. Nothing is broadcast or collected.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vitrine.llm.arrays import to_list_array
from vitrine.sources.scratch import materialize_with_metrics

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_EXACT_DOUBLE_INT = 2**53
# Inner products cannot overflow the 64-bit score type if squared norms are below these limits.
_MAX_SQUARED_LENGTH = {"long": 9e18, "double": 1e308}


@dataclass(frozen=True)
class _PartitionedVectors:
    """Materialized valid ``(id, vector)`` query or candidate rows, with their partition count."""

    rows: DataFrame
    n_parts: int

    @classmethod
    def of(cls, vectors: DataFrame, sql_type: str, part_bytes: int) -> Self:
        rows = vectors.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast(f"array<{sql_type}>").alias("vector"),
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        valid_rows = rows.where(
            F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH[sql_type])
        )
        deduplicated = valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))
        rows, metrics = materialize_with_metrics(
            deduplicated, bytes=F.sum(8 * F.size("vector") + 64)
        )
        return cls(rows, ceil((metrics["bytes"] or 1) / part_bytes))

    def in_grid(
        self, partition_col: str, replica_col: str, n_replicas: int
    ) -> DataFrame:
        """Assign each row a hash partition and replicate it per partition of the other side."""
        rows = self.rows.withColumn(
            partition_col, F.pmod(F.xxhash64("id"), F.lit(self.n_parts)).cast("int")
        )
        return rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    part_bytes: int = 8 << 20,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. Ties are broken by smaller
    id. Scores are exact 64-bit integers if both inputs contain integers, and doubles otherwise.

    A row is excluded if its id or vector is null, a component is null or non-finite, or its
    squared norm would overflow a score. Rows are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    ``part_bytes`` and ``fan_in`` affect only the execution plan.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    blocks, shards = (
        _PartitionedVectors.of(df, sql_type, part_bytes) for df in (queries, candidates)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    group_keys = "block", "shard"
    results = (
        blocks.in_grid("block", "shard", shards.n_parts)
        .groupBy(*group_keys)
        .cogroup(shards.in_grid("shard", "block", blocks.n_parts).groupBy(*group_keys))
        .applyInArrow(
            search,
            f"query_id long, shard int, top array<struct<cost {sql_type}, id long>>",
        )
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
    n_lists = shards.n_parts
    while n_lists > 1:
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        results = results.groupBy("query_id", parent).agg(merged.alias("top"))
        n_lists = ceil(n_lists / fan_in)
    return results.select("query_id", F.posexplode("top")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("vec_id"),
        (0 - F.col("col.cost")).alias("score"),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top-k ``(cost, id)`` in ascending order; cost is the negated score."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    n_dims = min(queries.shape[1], candidates.shape[1])
    n_best = min(k + exclude_own_id, len(shard))
    costs = np.zeros((len(block), n_best), queries.dtype)
    top_ids = np.zeros(costs.shape, np.int64)
    for start in range(0, len(block) if n_best else 0, _TILE_QUERIES):
        batch = slice(start, start + _TILE_QUERIES)
        costs[batch], indices = _find_k_lowest_products(
            -queries[batch, :n_dims], candidates[:, :n_dims], n_best
        )
        top_ids[batch] = candidate_ids[indices]
    keep_mask = (top_ids != query_ids[:, None]) | (not exclude_own_id)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    entries = pa.StructArray.from_arrays(
        [costs[keep_mask], top_ids[keep_mask]], ["cost", "id"]
    )
    top = to_list_array(entries, np.append(0, keep_mask.sum(axis=1).cumsum()))
    return pa.table({"query_id": query_ids, "shard": block["shard"], "top": top})


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _find_k_lowest_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` lowest inner products and their candidate indices.

    Ties are broken by lower index.
    """
    costs, indices = queries[:, :0], np.zeros((len(queries), 0), np.int64)
    for start in range(0, len(candidates), _TILE_CANDIDATES):
        tile = _compute_inner_products(
            queries, candidates[start : start + _TILE_CANDIDATES]
        )
        tile_indices = _lowest_columns(tile, min(k, tile.shape[1]))
        costs = np.hstack([costs, np.take_along_axis(tile, tile_indices, axis=1)])
        indices = np.hstack([indices, start + tile_indices])
        order = np.argsort(costs, axis=1, kind="stable")[:, :k]
        costs, indices = (
            np.take_along_axis(values, order, axis=1) for values in (costs, indices)
        )
    return costs, indices


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products, using the much faster float64 matmul for integers when exact."""
    a = queries.astype(float)
    b = candidates.astype(float)
    upper_bound = np.abs(a).sum(axis=1).max() * np.abs(b).max(initial=0)
    return (
        (a @ b.T).astype(queries.dtype)
        if upper_bound < _MAX_EXACT_DOUBLE_INT
        else queries @ candidates.T
    )


def _lowest_columns(tile: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``k`` lowest values.

    Ties are broken by lower index.
    """
    kth_value = np.partition(tile, k - 1, axis=1)[:, k - 1 : k]
    is_below = tile < kth_value
    is_tied = tile == kth_value
    n_remaining = k - is_below.sum(axis=1, keepdims=True)
    return np.nonzero(is_below | is_tied & (is_tied.cumsum(axis=1) <= n_remaining))[
        1
    ].reshape(-1, k)
