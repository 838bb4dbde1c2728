"""The end-to-end Jaccard similarity join.

1. Compute a fingerprint of each document's shingle set and a prefix of its rarest shingles.
2. Deduplicate documents with identical sets into one node.
3. Assign nodes that share a prefix shingle to a common block; no other pairs can be similar.
4. Split blocks into tiles, and in each tile run DivideSkip on an inverted index of all the
   members' shingles to find pairs with the required overlap.
5. Merge the edges from all tiles into connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.jaccard.components import connected_components
from forewatch.llm.jaccard.prefixes import compute_prefixes
from forewatch.llm.jaccard.shingles import ShingleSimilarity
from forewatch.llm.jaccard.tiles import (
    all_unresolved_chunk_pairs,
    assign_chunks,
    neighbouring_chunks,
    search_tiles,
)
from forewatch.operators.lookups import broadcast_if_small, salted_join
from forewatch.sources.scratch import keeps_only_result, materialize


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_documents: int = 400,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and one link for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the
    Jaccard index of their shingle sets is at least `threshold`; nothing is sampled or estimated.
    `component_id` is the smallest id in the connected component, and `representative_id` the
    smallest id with an identical set. `linked_id` is the representative of another set linked to
    this one, if any.

    A text shorter than a shingle forms a single shingle. A null text or one without words has no
    shingles and no links. Texts are never truncated. Duplicate rows are separate documents. Rows
    with a null id are included, but a component's id is null only if all its members' ids are.
    Other columns are ignored regardless of their names, and empty input returns no rows.

    Members that are already connected are not compared, so the cost is linear even for a very large
    group of near-duplicates. `count_links` adds `n_links`, the number of linked rows. This requires
    evaluating every pair in such a group, in tiles of about `chunk_documents` per side.
    """
    similarity = ShingleSimilarity(shingle_words, threshold)
    texts = docs.select(
        _document_key(id_column, text_column), F.col(text_column).alias("text")
    )
    grouped = _group(texts, similarity, count_links, chunk_documents)
    return grouped.select(
        F.col("key.id").alias(id_column),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        F.col("representative.id").alias("representative_id"),
        F.col("linked.id").alias("linked_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_documents: int = 400,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `jaccard_components`, with all its columns.

    Texts without words are all kept. Rows with the same id and text are deduplicated to one.
    """
    key = _document_key(id_column, text_column)
    texts = docs.select(key, F.col(text_column).alias("text"))
    grouped = _group(
        texts, ShingleSimilarity(shingle_words, threshold), False, chunk_documents
    )
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )

    rows = docs.select(key, F.struct("*").alias("row"))
    retained_rows = rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "anti"
    )
    keys_to_deduplicate = duplicate_keys.filter("stays").select("key")
    if not keys_to_deduplicate.isEmpty():
        deduplicated_rows = rows.join(
            broadcast_if_small(keys_to_deduplicate), "key", "semi"
        ).dropDuplicates(["key"])
        retained_rows = retained_rows.unionByName(deduplicated_rows)
    return retained_rows.select("row.*")


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    identifier = F.col(id_column)
    digest = F.xxhash64(id_column, text_column)
    fields = (
        identifier.isNull().alias("nameless"),
        identifier.alias("id"),
        digest.alias("digest"),
    )
    return F.struct(*fields).alias("key")


@keeps_only_result
def _group(
    texts: DataFrame,
    similarity: ShingleSimilarity,
    count_links: bool,
    chunk_documents: int,
) -> DataFrame:
    """Group the texts into connected components.

    Returns each row's `key`, `n_shingles`, the keys `first`, `representative` and `linked`, and
    `n_links` if `count_links` is set.
    """
    documents = materialize(compute_prefixes(texts, similarity))
    non_empty_docs = documents.filter(F.col("n_shingles") > 0)
    nodes = _deduplicate_sets(non_empty_docs)
    chunk_assignments = assign_chunks(_assign_blocks(nodes), chunk_documents)
    chunk_pairs = all_unresolved_chunk_pairs() if count_links else neighbouring_chunks()
    edges = search_tiles(texts, chunk_assignments, chunk_pairs, similarity, count_links)
    labels = connected_components(edges.select("node", "other"))
    if (
        not count_links
        and not (
            unresolved := _get_unresolved_members(chunk_assignments, labels)
        ).isEmpty()
    ):
        chunk_assignments = assign_chunks(unresolved, chunk_documents)
        edges = edges.union(
            search_tiles(
                texts,
                chunk_assignments,
                all_unresolved_chunk_pairs(),
                similarity,
                False,
            )
        )
        labels = connected_components(edges.select("node", "other"))

    connected_nodes = materialize(labels.join(nodes.select("node", "key"), "node"))
    component_keys = connected_nodes.groupBy("component").agg(
        F.min("key").alias("first")
    )
    node_components = salted_join(
        connected_nodes.drop("key"), component_keys, ["component"]
    )
    links = edges.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("linked").alias("linked")
    )
    set_results = (
        nodes.join(node_components, "node", "left")
        .join(links, "node", "left")
        .select(
            "fingerprint",
            F.coalesce("first", "key").alias("first"),
            F.col("key").alias("representative"),
            "linked",
            (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        )
    )
    grouped = salted_join(non_empty_docs, set_results, ["fingerprint"])
    empty_docs = documents.filter(F.col("n_shingles") == 0)
    self_references = dict.fromkeys(("first", "representative"), F.col("key"))
    singletons = empty_docs.withColumns(
        self_references | {"linked": F.lit(None), "n_links": F.lit(0)}
    )
    columns = [
        "key",
        "n_shingles",
        *self_references,
        "linked",
        *(["n_links"] if count_links else []),
    ]
    return grouped.select(columns).union(singletons.select(columns))


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one `node` id per distinct set, with its smallest key and number of `copies`."""
    shared_columns = (F.first(name).alias(name) for name in ("n_shingles", "prefix"))
    max_bytes = F.max("n_bytes").alias("n_bytes")
    distinct_sets = documents.groupBy("fingerprint").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        max_bytes,
        *shared_columns,
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign all nodes that share a prefix token to a block keyed by their smallest node id.

    Similar nodes therefore share a block, but each node is in few blocks because its tokens tend to
    map to the same ones. A size filter skips a token for a node if even the smallest set with that
    token is too large to match it. This prunes large groups of texts that resemble each other but
    differ too much to be linked.
    """
    postings = nodes.select("node", "n_shingles", F.inline("prefix"))
    node_range = F.min("node").alias("block"), F.max("node").alias("last")
    token_stats = postings.groupBy("token").agg(
        *node_range, F.min("n_shingles").alias("smallest")
    )
    shared_tokens = token_stats.filter(F.col("block") != F.col("last"))
    candidate_postings = salted_join(postings, shared_tokens, ["token"]).filter(
        "smallest <= largest_partner"
    )
    blocks = candidate_postings.groupBy("node").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    nodes_with_blocks = blocks.join(nodes.drop("fingerprint", "prefix"), "node")
    members = nodes_with_blocks.select(
        "*", F.posexplode("blocks").alias("place", "block")
    )
    extra_columns = {
        "earlier_blocks": F.slice("blocks", 1, F.col("place")),
        "settled": F.lit(False),
    }
    return materialize(members.withColumns(extra_columns).drop("blocks", "place"))


def _get_unresolved_members(
    chunk_assignments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members of partially searched blocks that still span multiple components.

    Members of a block's largest component are marked `settled`, as comparing two of them cannot
    change the components.
    """
    large_blocks = chunk_assignments.filter(F.col("n_chunks") > 2).drop(
        "chunk", "n_open", "n_chunks"
    )
    if large_blocks.isEmpty():
        return large_blocks
    component = F.coalesce("component", "node")
    members = materialize(
        large_blocks.join(labels, "node", "left").withColumn("component", component)
    )
    sizes_by_block = members.groupBy("block", "component").count().groupBy("block")
    largest_component = F.max(F.struct("count", "component")).component.alias("largest")
    disconnected_blocks = sizes_by_block.agg(
        largest_component, F.count("*").alias("n_parts")
    ).filter(F.col("n_parts") > 1)
    unresolved = salted_join(members, disconnected_blocks, ["block"])
    flagged = unresolved.withColumn("settled", F.col("component") == F.col("largest"))
    return materialize(flagged.select(large_blocks.columns))
