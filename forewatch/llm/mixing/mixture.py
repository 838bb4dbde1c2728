"""Aggregate document sizes by source membership and sample documents for a data mixture."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forewatch.llm.mixing.flow import (
    SourcePattern,
    Source,
    capped_targets,
    route_tokens,
)
from forewatch.llm.support.expressions import (
    WHITESPACE,
    array_sum,
    index_range,
    or_empty,
)
from forewatch.llm.support.seeded import (
    number_duplicates,
    uniform_draw,
    with_exclusive_prefix_sum,
)
from forewatch.operators.lookups import broadcast_if_small
from forewatch.sources.literal import create_local_df
from forewatch.sources.scratch import keeps_only_result, materialize

# The flow is solved on the driver and broadcast, so exceeding this many patterns raises an error.
MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_ROW_KEY_COLUMNS = ["id", "size", "copy"]
_PLAN_SCHEMA = (
    "sources array<string>, pattern int, pattern_size long, "
    "claims array<struct<source:string, source_size:long, target:double, low:long, high:long>>"
)


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@keeps_only_result
def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Compute how many copies of each document to use so that each source approaches its target.

    `source_column` holds a document's source or an array of its sources. `size` defaults to the
    word count of `text`. Targets split `share` times the total size by weight, capped at
    `max_epochs` times the source's size. Each copy of a document counts toward one source. Sources
    that compete for the same documents may fall short of their targets.

    Whole documents are sampled in a seeded order, and every document in a pattern is used before
    any is repeated. A source therefore deviates from its allocation by at most one document per
    pattern.

    Returns one row per input row: the id, `size`, `copies` (0 to `max_epochs`) and `uses`, which
    lists `source`, `source_size`, `target` and `copies` for each of the document's sources. Null is
    a valid source, and an empty array is treated as the null source. Sources without a weight get
    no allocation. A null size counts as 0, and documents of size 0 are never sampled. Duplicate
    rows are separate documents. Texts are never truncated, other columns are ignored, and empty
    input returns no rows. Raises ValueError for more than `MAX_PATTERNS` distinct sets of sources.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    if size is None:
        size = F.regexp_count(or_empty("text"), F.lit(f"[^{WHITESPACE}]+"))
    sizes_df = docs.select(
        F.col(id_column).alias("id"),
        _document_sources(docs, source_column).alias("sources"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    sizes_df = number_duplicates(sizes_df)
    plan = _plan_allocations(_pattern_sizes(sizes_df), weights, share, max_epochs)
    plan = F.broadcast(create_local_df(docs.sparkSession, plan, _PLAN_SCHEMA))

    cutoff = F.try_mod(F.element_at("claims", -1).high, "pattern_size").alias("end")
    offsets_df = _add_cumulative_offsets(
        sizes_df.join(plan, "sources").select("pattern", *_ROW_KEY_COLUMNS, cutoff),
        seed,
    )
    usage_df = offsets_df.join(plan, "pattern").withColumn(
        "uses", F.transform("claims", _allocated_usage)
    )
    copies = array_sum(F.col("uses.copies")).alias("copies")
    return usage_df.select(F.col("id").alias(id_column), "size", copies, "uses")


def repeat_documents(
    docs: DataFrame, mix: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `mix_sources`, preserving all columns.

    Rows with the same id, including null, are indistinguishable and each get their rounded mean
    copy count.
    """
    by_id = mix.groupBy(F.col(id_column).alias("id"))
    copies_df = by_id.agg(F.round(F.avg("copies")).cast("int").alias("copies")).filter(
        "copies > 0"
    )
    keyed_df = docs.select(F.col(id_column).alias("row_id"), F.struct("*").alias("row"))
    joined_df = keyed_df.join(
        broadcast_if_small(copies_df), F.col("row_id").eqNullSafe(F.col("id"))
    )
    return joined_df.withColumn("copy", F.explode(index_range(F.col("copies")))).select(
        "row.*"
    )


def _document_sources(docs: DataFrame, source_column: str) -> Column:
    if not isinstance(docs.schema[source_column].dataType, ArrayType):
        return F.array(F.col(source_column).cast("string"))
    sources = F.array_sort(F.array_distinct(F.col(source_column).cast("array<string>")))
    return F.when(F.size(sources) > 0, sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _pattern_sizes(sizes_df: DataFrame) -> dict[SourcePattern, int]:
    totals_df = sizes_df.groupBy("sources").agg(F.sum("size"))
    sizes = {
        tuple(sources): size
        for sources, size in totals_df.limit(MAX_PATTERNS + 1).collect()
    }
    if len(sizes) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; group them first"
        )
    return dict(
        sorted(sizes.items(), key=lambda item: list(map(_source_sort_key, item[0])))
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _plan_allocations(
    sizes: dict[SourcePattern, int], weights: Weights, share: float, max_epochs: int
) -> list[tuple]:
    """Return, for each pattern, the offset range across epochs allocated to each of its sources."""
    source_sizes = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=_source_sort_key)
    caps = {source: max_epochs * source_sizes[source] for source in sources}
    weights = weights(sources) if callable(weights) else weights
    targets = capped_targets(weights, caps, share * sum(sizes.values()))
    flow = route_tokens(
        sizes, {source: round(n) for source, n in targets.items()}, max_epochs
    )

    plan = []
    for pattern_id, (pattern, allocated) in enumerate(flow.items()):
        claims = [
            (
                source,
                source_sizes[source],
                targets[source],
                high - allocated[source],
                high,
            )
            for source, high in zip(
                allocated, accumulate(allocated.values()), strict=True
            )
        ]
        plan.append((list(pattern), pattern_id, sizes[pattern], claims))
    return plan


def _add_cumulative_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add `before`, the cumulative size of the preceding documents in the pattern's seeded order.

    The cutoff (`end`) of the final partial epoch falls inside a document, which may be long. From
    that document onward, those that fit in the remaining gap are therefore ordered first.
    """
    random_key = uniform_draw(seed, *_ROW_KEY_COLUMNS)
    size = F.col("size")
    offset = F.col("before")
    shuffled_df = materialize(
        with_exclusive_prefix_sum(df, "pattern", _ROW_KEY_COLUMNS, size, random_key)
    )
    remaining = F.col("end") - offset
    boundary_df = shuffled_df.filter((remaining >= 0) & (remaining < size))
    gaps_df = F.broadcast(
        boundary_df.select("pattern", offset.alias("filled"), remaining.alias("gap"))
    )
    priority = (
        F.when(offset < F.col("filled"), 0).when(size <= F.col("gap"), 1).otherwise(2)
    )
    prioritized_df = (
        shuffled_df.join(gaps_df, "pattern", "left")
        .withColumn("turn", priority)
        .drop("before")
    )
    return with_exclusive_prefix_sum(
        prioritized_df,
        "pattern",
        _ROW_KEY_COLUMNS,
        size,
        (F.col("turn") + random_key) / 3,
    )


def _allocated_usage(claim: Column) -> Column:
    """Build a source's usage struct, counting the copies whose midpoints fall in its range."""
    midpoint = F.col("before") + F.col("size") / 2

    def count_copies_below(bound: Column) -> Column:
        return F.ceil((bound - midpoint) / F.col("pattern_size"))

    copies = F.when(
        F.col("size") > 0,
        count_copies_below(claim.high) - count_copies_below(claim.low),
    )
    source_fields = (
        claim[name].alias(name) for name in ("source", "source_size", "target")
    )
    return F.struct(*source_fields, copies.otherwise(0).alias("copies"))
