"""Skew-tolerant joins of a large table to a lookup table with one row per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.operators.joins import null_safe_join

# A key is salted if it has at least this share of the rows, so there are at most 200 hot keys.
_HOT_KEY_MIN_SHARE = 0.005
# Tracking this many keys bounds the sketch's error on any share at 0.0035.
_SKETCH_MAX_KEYS = 750
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def broadcast_if_small(keys_df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a narrow table of keys if it has at most `max_rows` rows."""
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Inner or left join to a lookup table, by broadcast if it is small, else by `salted_join`."""
    if lookup_df.count() <= max_broadcast_rows:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join, salting each hot key in proportion to its share of the rows.

    One pass of a frequent-items sketch over `df` estimates the hot keys and their shares, so the
    lookup table grows by only a few rows per task. The join is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    shares = _estimate_hot_key_shares(df.select(key_hash.alias("_digest")))
    cases = [
        f"WHEN {key}L THEN {math.ceil(share * total_salts)}"
        for key, share in shares.items()
    ]
    n_salts = F.expr(f"CASE _digest {' '.join(cases)} ELSE 1 END" if cases else "1")

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.withColumn("_digest", key_hash)
            .withColumn("_salt", salt)
            .drop("_digest")
        )

    salted_df = add_salt(df, F.pmod(F.hash(*df.columns), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_hot_key_shares(key_hashes: DataFrame) -> dict[int, float]:
    """Estimate the row share of each `_digest` value that reaches `_HOT_KEY_MIN_SHARE`."""
    sketch = F.expr(
        f"approx_top_k(_digest, {round(1 / _HOT_KEY_MIN_SHARE)}, {_SKETCH_MAX_KEYS})"
    )
    top_keys, total = key_hashes.agg(sketch, F.count("*")).first()
    return {
        key: n / total
        for key, n in top_keys
        if n > 1 and n >= _HOT_KEY_MIN_SHARE * total
    }
