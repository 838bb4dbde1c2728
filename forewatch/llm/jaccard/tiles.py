"""Partition candidate blocks into bounded-size tiles and run a similarity search on each tile.

Block members are hash-partitioned into chunks, and a tile is one chunk or a pair of chunks. Each
tile returns one row per linked member rather than one row per matching pair.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.jaccard.divide_skip import InvertedIndex
from forewatch.llm.jaccard.shingles import ShingleSimilarity
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.operators.lookups import broadcast_if_small, salted_join
from forewatch.sources.scratch import materialize

# Chunk sizes are measured in shingles. A short document counts as at least _MIN_CAPACITY shingles,
# and a long but repetitive one counts as at least one shingle per _BYTES_PER_SHINGLE bytes.
_MIN_CAPACITY = 1_000
_BYTES_PER_SHINGLE = 16


def assign_chunks(members: DataFrame, chunk_documents: int) -> DataFrame:
    """Add `chunk`, `n_open` and `n_chunks` columns, numbering chunks of `settled` members last."""
    doc_size = F.greatest(
        "n_shingles", F.col("n_bytes") / _BYTES_PER_SHINGLE, F.lit(_MIN_CAPACITY)
    )

    def count_chunks(condition: Column) -> Column:
        n_required = F.ceil(
            F.sum(F.when(condition, doc_size)) / (_MIN_CAPACITY * chunk_documents)
        )
        return F.least(F.zeroifnull(n_required), F.count_if(condition)).cast("int")

    is_settled = F.col("settled")
    n_open = count_chunks(~is_settled)
    n_settled = count_chunks(is_settled)
    chunk_counts = members.groupBy("block").agg(
        n_open.alias("n_open"), (n_open + n_settled).alias("n_chunks")
    )
    key_hash = F.hash("key", "block")
    n_open = F.col("n_open")
    n_chunks = F.col("n_chunks")
    settled_chunk = n_open + F.pmod(key_hash, n_chunks - n_open)
    chunk = F.when(is_settled, settled_chunk).otherwise(F.pmod(key_hash, n_open))
    return materialize(
        salted_join(members, chunk_counts, ["block"]).withColumn("chunk", chunk)
    )


def all_unresolved_chunk_pairs() -> Column:
    """Return the chunks to compare a member against, skipping only pairs of settled members."""
    n_partners = F.when(F.col("settled"), F.col("n_open")).otherwise(F.col("n_chunks"))
    return F.sequence(F.lit(0), n_partners - 1)


def neighbouring_chunks() -> Column:
    """Return a member's own chunk and the adjacent ones, keeping the cost linear in block size."""
    chunk = F.col("chunk")
    return F.sequence(
        F.greatest(chunk - 1, F.lit(0)), F.least(chunk + 1, F.col("n_chunks") - 1)
    )


def search_tiles(
    texts: DataFrame,
    assignments: DataFrame,
    partner_chunks: Column,
    similarity: ShingleSimilarity,
    count_links: bool,
) -> DataFrame:
    """Search every tile and return one row per tile for each `node` that has a link in it.

    Each row holds an `other` node in the same component, `n_links`, and the smallest `linked` key.
    """
    assignment = F.struct(
        "block", "earlier_blocks", "chunk", partner_chunks.alias("partners")
    )
    by_node = assignments.groupBy("key", "node", "copies").agg(
        F.collect_list(assignment).alias("seats")
    )
    digests = assignments.select(F.col("key.digest").alias("digest"))
    candidate_texts = texts.join(
        broadcast_if_small(digests), texts.key.digest == digests.digest, "semi"
    )
    assigned_texts = candidate_texts.dropDuplicates(["key"]).join(by_node, "key")
    rows = assigned_texts.select("key", "node", "copies", "text", F.inline("seats"))
    rows = rows.withColumn("partner", F.explode("partners"))
    tile_key = {
        "low": F.least("chunk", "partner"),
        "high": F.greatest("chunk", "partner"),
    }
    rows = rows.withColumns(tile_key).drop("partner", "partners")

    def search(members: pa.Table) -> pa.Table:
        return _search_tile(members, similarity, count_links)

    # Fix the partition count: searching a tile costs far more than its size in bytes suggests.
    tiles = rows.repartition(
        get_shuffle_partitions(texts.sparkSession), "block", *tile_key
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"node long, other long, n_links long, linked {key_type}"
    return materialize(tiles.groupBy("block", *tile_key).applyInArrow(search, schema))


def _search_tile(
    members: pa.Table, similarity: ShingleSimilarity, count_links: bool
) -> pa.Table:
    """Match each member against the preceding ones; in a two-chunk tile, only across chunks."""
    members = members.sort_by("chunk")
    nodes, copies, chunk = (
        members[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    is_cross_chunk = members["low"][0] != members["high"][0]
    n_candidates = (
        np.searchsorted(chunk, chunk) if is_cross_chunk else np.arange(len(nodes))
    )
    shingle_sets = similarity.sets(members["text"].combine_chunks())
    index = InvertedIndex(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    earlier_blocks = members["earlier_blocks"].to_pylist() if count_links else []
    block_masks = defaultdict(lambda: np.zeros(len(nodes), bool))
    for member, blocks in enumerate(earlier_blocks):
        for block in blocks:
            block_masks[block][member] = True

    keys = members["key"].combine_chunks()
    keys = pa.StructArray.from_arrays(keys.flatten(), keys.type.names)
    key_order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.type.names]
    ).to_numpy()
    rank = np.argsort(key_order)
    min_linked_rank = np.full(len(nodes), len(nodes))
    root = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), int)
    for query in np.flatnonzero(n_candidates).tolist():
        candidates = slice(n_candidates[query])
        min_overlap = similarity.required_overlap(sizes[query], sizes[candidates])
        is_eligible = min_overlap <= np.minimum(sizes[query], sizes[candidates])
        # Count a pair that shares several blocks only in the first of them.
        for block in earlier_blocks[query] if count_links else ():
            is_eligible &= ~block_masks[block][candidates]
        linked = index.search(
            query, np.flatnonzero(is_eligible), min_overlap[is_eligible]
        )
        if len(linked):
            n_links[query] += copies[linked].sum()
            n_links[linked] += copies[query]
            min_linked_rank[query] = rank[linked].min()
            min_linked_rank[linked] = np.minimum(min_linked_rank[linked], rank[query])
            is_merged_root = np.bincount(root[linked], minlength=len(nodes)) > 0
            root[query] = root[is_merged_root[root]] = root[linked].min()
    matched = np.flatnonzero(n_links)
    columns = {
        "node": nodes[matched],
        "other": nodes[root[matched]],
        "n_links": n_links[matched],
    }
    return pa.table(
        columns | {"linked": keys.take(key_order[min_linked_rank[matched]])}
    )
