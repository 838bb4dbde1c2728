"""Per-group operators that reduce the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forewatch.operators.chunks import get_shuffle_partitions

# Spark's default for the largest `n` in `top_n_per_group` that it applies as a map-side limit.
MOST_TOP_ROWS = 1_000
_MAX_INLINE_OPTIONS = 1_000


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the highest-version row per key. Rows tied on version must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit in every map task, so a large group is not shuffled whole to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def cross_join_options(
    df: DataFrame, options_df: DataFrame, inline_limit: int = _MAX_INLINE_OPTIONS
) -> DataFrame:
    """Cross join `df` with a small table of options, such as policies or model names.

    The options are inlined as a literal. If there are more than `inline_limit`, they are instead
    replicated once per shuffle partition and joined on a salt.
    """
    json_rows = (
        options_df.select(F.to_json(F.struct("*"))).limit(inline_limit + 1).collect()
    )
    if len(json_rows) <= inline_limit:
        payload = f"[{','.join(entry for (entry,) in json_rows)}]"
        return df.select(
            "*", F.inline(F.from_json(F.lit(payload), ArrayType(options_df.schema)))
        )
    n_salts = get_shuffle_partitions(df.sparkSession)
    replicated_df = options_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_df = df.withColumn("_lane", F.pmod(F.hash(*df.columns), F.lit(n_salts)))
    return salted_df.join(replicated_df, "_lane").drop("_lane")
