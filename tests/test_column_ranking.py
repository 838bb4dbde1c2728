"""Tests that range-partitioned column ranking gives the same operating points as global ranking."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from forewatch.operators import column_ranking
from forewatch.operators.ranking import operating_points
from tests.support import collect_sorted_tuples

COLUMNS = {
    "distinct": "double(hash(id))",
    "ties": "double(id % 7)",
    "constant": "1D",
    "odd": "array(0D, -0D, NULL, double('nan'), double('inf'), double('-inf'))[int(id % 6)]",
    "absent": "double(NULL)",
}


@pytest.mark.parametrize("n_rows", [0, 600])
def test_range_partitioned_ranking_matches_global_ranking(spark, n_rows):
    df = spark.range(n_rows).withColumns(
        {name: F.expr(sql) for name, sql in COLUMNS.items()}
    )
    label = (F.col("id") % 5 == 0).cast("int")
    with patch.object(column_ranking, "_VALUES_PER_RANGE", 50):
        actual = column_ranking.operating_points_by_column(
            df, list(map(F.col, COLUMNS)), label
        )

    exploded_df = df.select(label.alias("label"), F.posexplode(F.array(*COLUMNS)))
    expected = operating_points(
        exploded_df.toDF("label", "number", "score").dropna(), ["number"]
    )
    assert collect_sorted_tuples(
        actual.select(expected.columns)
    ) == collect_sorted_tuples(expected)
