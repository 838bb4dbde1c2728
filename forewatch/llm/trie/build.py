"""Build the prefix trie from a table of turns, with one output row per node."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.trie.peeling import STATS_COLUMNS, aggregate_subtrees
from forewatch.llm.trie.steps import NODE_KEY_COLUMNS, conversation_steps, endings
from forewatch.operators.lookups import lookup_join
from forewatch.sources.scratch import keeps_only_result

_SUBTREE_COUNTS = ("n_children", "n_leaves", "saved_tokens")


@keeps_only_result
def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    band_turns: int = 8_192,
) -> DataFrame:
    """Return one row per trie node: a distinct conversation prefix of `depth` (role, text) turns.

    `n_convs` counts the conversations that share the prefix, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent node's `conv_id`. The root has depth 0 and no parent. Besides
    `n_children`, each node has two totals over its subtree, including itself: `n_leaves`, and
    `saved_tokens`, the number of words saved by processing each shared turn only once.
    `ends_sha256` hashes the sorted, comma-separated ids of the conversations that end at the node.

    Ids are integers, and rows with a null id are ignored. `conversations` may list additional
    conversations that have no turns. Null turn numbers sort first, and a null role or text is
    treated as empty. Ties on turn number are broken by role, then by text hash, and duplicate rows
    count as separate turns. Texts are never truncated, other columns are ignored, and the result is
    empty if there are no conversations.

    Paths are aggregated bottom-up in depth bands of `band_turns`, which limits how many turns of
    one conversation a task holds. The result does not depend on this setting.
    """
    if band_turns < 1:
        raise ValueError("a band needs at least one turn")
    conv_id = F.col(id_column).cast("long")
    normalized = turns.select(conv_id, turn_column, role_column, text_column)
    normalized = normalized.toDF("conv_id", "turn", "role", "text").dropna(
        subset="conv_id"
    )
    conv_ids = (
        (turns.limit(0) if conversations is None else conversations)
        .select(conv_id)
        .dropna()
    )
    steps = conversation_steps(normalized, conv_ids)
    zero_counts = dict.fromkeys(_SUBTREE_COUNTS, F.lit(0).cast("long"))
    terminal_stats = endings(steps).withColumns(zero_counts).select(*STATS_COLUMNS)

    depth = F.col("depth")
    max_depth = terminal_stats.agg(F.max("depth")).first()[0] or 0
    carried_stats, bands = terminal_stats.limit(0), []
    for base_depth in reversed(range(0, max(max_depth, 1), band_turns)):
        stats = terminal_stats.filter(
            depth.between(base_depth + 1, base_depth + band_turns)
        ).union(carried_stats)
        nodes = aggregate_subtrees(
            _entries(
                stats, steps.filter(depth.between(base_depth, base_depth + band_turns))
            ),
            base_depth,
        )
        bands.append(nodes.filter(depth > base_depth))
        carried_stats = nodes.filter(depth == base_depth).select(*STATS_COLUMNS)
    root = _root(terminal_stats.filter(depth == 0).union(carried_stats))
    return _with_parents(reduce(DataFrame.union, bands), root)


def _entries(stats: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each stats row to the path of its minimum `conv_id`; other paths are never collected."""
    step_with_depth = F.struct(
        "depth", F.struct(*NODE_KEY_COLUMNS, "n_words").alias("step")
    )
    nested_stats = stats.select(
        "conv_id", F.array(F.struct(*STATS_COLUMNS)).alias("tallies")
    )
    by_conversation = steps.join(nested_stats, "conv_id").groupBy("conv_id")
    path = F.sort_array(F.collect_list(step_with_depth)).step.alias("path")
    return by_conversation.agg(path, F.first("tallies").alias("tallies")).drop(
        "conv_id"
    )


def _root(stats: DataFrame) -> DataFrame:
    root = stats.groupBy("depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", *_SUBTREE_COUNTS)),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    return root.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))


def _with_parents(nodes: DataFrame, root: DataFrame) -> DataFrame:
    """Add `parent_conv_id` to each node and append the root.

    Only parents shared by several conversations need a lookup; any other has its child's id.
    """
    shared_parents = nodes.filter((F.col("n_convs") > 1) & (F.col("n_children") > 0))
    parent_lookup = shared_parents.select("node.*", F.col("conv_id").alias("shared_id"))
    joined = lookup_join(
        nodes.select("parent.*", *STATS_COLUMNS),
        parent_lookup,
        NODE_KEY_COLUMNS,
        "left",
    )
    root_parent_id = F.when(F.col("depth") == 1, root.agg(F.min("conv_id")).scalar())
    non_root_nodes = joined.withColumn(
        "parent_conv_id", F.coalesce(root_parent_id, "shared_id", "conv_id")
    )
    return non_root_nodes.unionByName(root, allowMissingColumns=True).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *_SUBTREE_COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
