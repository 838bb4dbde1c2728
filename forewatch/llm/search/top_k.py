"""Distributed top-k search over query blocks and candidate shards, with pruning between rounds."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from forewatch.llm.search.ball_tree import TopKSearch, build_tree
from forewatch.llm.support.batches import index_in_run
from forewatch.sources.scratch import keeps_only_result, materialize

# Each round multiplies the total number of searched shards by this factor.
_ROUND_GROWTH_FACTOR = 8
_MIN_SHARDS = 8


@keeps_only_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    tile_values: int = 1 << 22,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, the id and `score`.

    Ties are broken by smallest id, and a query returns fewer than `k` rows if there are not enough
    candidates. Ids must be integers. Scores are exact longs if both inputs have integer vectors,
    and doubles otherwise. Rows with a null id, a null vector, or a null or non-finite component
    are dropped. Shorter vectors are zero-padded. Every pair of rows counts, so each duplicate row
    takes its own rank, and queries with the same id share one ranking. Other columns are ignored
    regardless of name. The result is empty if either input is empty.

    Candidates are hash-partitioned into shards and queries into blocks, each with about
    `tile_values` components, so a task holds at most one of each and nothing is broadcast. Shards
    are searched in rounds: the k-th scores from one round prune the trees in the next, which only
    returns candidates that can still enter the top `k`.
    """
    if k < 1 or leaf_size < 1:
        raise ValueError("k and leaf_size must be at least 1")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    prepare = partial(_prepare_vectors, id_column, vector_column, score_type)
    queries, n_blocks = _assign_hash_buckets(prepare(queries), "block", tile_values, 1)
    candidates, n_shards = _assign_hash_buckets(
        prepare(candidates), "shard", tile_values, _MIN_SHARDS
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, leaf_size, exclude_own_id)

    schema = f"query_id long, id long, score {score_type}"
    top_k_df, shard_start = None, 0
    while shard_start < n_shards:
        shard_end = min(max(shard_start * _ROUND_GROWTH_FACTOR, 1), n_shards)
        blocks = _with_score_lower_bound(queries, top_k_df, k).withColumn(
            "shard", _explode_range(shard_start, shard_end)
        )
        shards = candidates.filter(F.col("shard").between(shard_start, shard_end - 1))
        shards = shards.withColumn(
            "block", _explode_range(0, n_blocks)
        ).withColumnRenamed("id", "candidate")
        tiles = blocks.groupBy("shard", "block").cogroup(
            shards.groupBy("shard", "block")
        )
        hits_df = tiles.applyInArrow(search_tile, schema)
        top_k_df = materialize(
            _rank_top_k(
                hits_df.unionByName(top_k_df.drop("rank")) if top_k_df else hits_df, k
            )
        )
        shard_start = shard_end
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _prepare_vectors(
    id_column: str, vector_column: str, element_type: str, rows: DataFrame
) -> DataFrame:
    vector = F.col(vector_column).cast(f"array<{element_type}>")
    typed_df = rows.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    valid_df = typed_df.filter(F.col("id").isNotNull() & is_finite)
    return materialize(
        valid_df.groupBy("id", "vector").agg(F.count("*").alias("copies"))
    )


def _assign_hash_buckets(
    rows: DataFrame, bucket_column: str, tile_values: int, min_buckets: int
) -> tuple[DataFrame, int]:
    """Add a hash bucket column and return the DataFrame with the number of buckets."""
    n_rows, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_buckets = max(math.ceil(n_rows * (max_dim or 1) / tile_values), min_buckets)
    bucket = F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets))
    return rows.withColumn(bucket_column, bucket.cast("int")), n_buckets


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))


def _with_score_lower_bound(
    queries: DataFrame, top_k_df: DataFrame | None, k: int
) -> DataFrame:
    if top_k_df is None:
        return queries.withColumn("floor", F.lit(None).cast("double"))
    lower_bound = F.col("score").cast("double").alias("floor")
    bounds_df = top_k_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), lower_bound
    )
    return queries.join(bounds_df, "id", "left")


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, leaf_size: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("candidate")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["candidate"].to_numpy()
    queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
    sides = ("left", "right" if exclude_own_id else "left")
    excluded_ranges = np.stack(
        [np.searchsorted(candidate_ids, query_ids, side) for side in sides]
    )
    search = TopKSearch(
        queries, excluded_ranges, block["floor"].fill_null(-math.inf).to_numpy(), k
    )
    if len(candidate_ids) and len(query_ids):
        search.run(vectors, build_tree(vectors, leaf_size))
    query_counts, candidate_counts = (
        np.minimum(table["copies"].to_numpy(), k) for table in (block, shard)
    )
    query_idx, rank = np.nonzero(search.found >= 0)
    pair_counts = np.zeros_like(search.found)
    pair_counts[query_idx, rank] = (
        query_counts[query_idx] * candidate_counts[search.found[query_idx, rank]]
    )
    # Emit each hit once per pair of duplicate rows, capped at k rows per query.
    repeats = np.diff(np.minimum(pair_counts.cumsum(axis=1), k), axis=1, prepend=0)[
        query_idx, rank
    ]
    query_idx = np.repeat(query_idx, repeats)
    rank = np.repeat(rank, repeats)
    hit_idx = search.found[query_idx, rank]
    scores = search.scores[query_idx, rank]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": candidate_ids[hit_idx],
            "score": scores,
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    width = max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)
    matrices = []
    for column in columns:
        lists = column.combine_chunks()
        row_idx = pc.list_parent_indices(lists).to_numpy()
        values = lists.flatten().to_numpy()
        matrices.append(np.zeros((len(lists), width), values.dtype))
        matrices[-1][row_idx, index_in_run(row_idx)] = values
    return matrices
