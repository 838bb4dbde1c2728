"""Strict CSV parsing and CSV export for labelled series."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forewatch.functions.numeric import finite_or_null
from forewatch.sources.store import StoredTable

# Validation patterns for uploaded fields. Spark's casts alone would also accept
# padding, dates without a time, hexadecimal numbers and a trailing "d".
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_NUMBER_OR_MISSING_PATTERN = (
    r"\A(?i:|nan|-?inf|-?[0-9]++(\.[0-9]++)?(e[+-]?[0-9]++)?)\z"
)


def build_line_schema(sensors: Sequence[str]) -> StructType:
    """Return the schema of a CSV line, with fields in file order."""
    return StructType(
        [
            StructField("ts", TimestampNTZType()),
            *(StructField(name, DoubleType()) for name in sensors),
            StructField("incident", IntegerType()),
        ]
    )


def parse_lines(
    lines: DataFrame, sensors: Sequence[str], text_col: str = "raw_line"
) -> DataFrame:
    """Parse CSV lines into a `status` and typed columns, skipping headers and blank lines.

    Valid lines have status `ok`. Malformed lines never fail the job: they get null values and the
    first status that applies out of bad_fields, bad_timestamp, bad_sensor and bad_label.
    """
    schema = build_line_schema(sensors)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        # Text compresses well, so a few input splits can hold too much parsing work per task.
        lines = lines.repartition(parallelism)
    raw_line = F.col(text_col)
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    df = lines.filter((line != "") & ~line.startswith("timestamp,"))
    df = df.withColumn("_fields", F.split(line, ",", len(schema) + 1))

    raw_cols = {
        field.name: F.get("_fields", index) for index, field in enumerate(schema)
    }
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType) for field in schema
    }
    typed_cols |= {name: finite_or_null(typed_cols[name]) for name in sensors}
    sensors_valid = reduce(
        operator.and_,
        (raw_cols[name].rlike(_NUMBER_OR_MISSING_PATTERN) for name in sensors),
    )
    status = (
        F.when(F.size("_fields") != len(schema), "bad_fields")
        .when(
            ~raw_cols["ts"].rlike(_TIMESTAMP_PATTERN) | typed_cols["ts"].isNull(),
            "bad_timestamp",
        )
        .when(~sensors_valid, "bad_sensor")
        .when(~raw_cols["incident"].isin("0", "1"), "bad_label")
        .otherwise("ok")
    )
    output_cols = {
        name: F.when(F.col("status") == "ok", value)
        for name, value in typed_cols.items()
    }
    return df.withColumn("status", status).withColumns(output_cols).drop("_fields")


def export_series(series: DataFrame, path: str, time_col: str = "ts") -> DataFrame:
    """Overwrite the CSV export at `path` and read it back with the schema of `series`.

    The time column is written as `timestamp`, with fractional seconds only when they are nonzero.
    """
    spark = series.sparkSession
    renamed_df = series.withColumnRenamed(time_col, "timestamp")
    export_table = StoredTable(
        spark, path, file_format="csv", options={"header": "true"}
    )
    export_table.replace(
        renamed_df.withColumn("timestamp", F.col("timestamp").cast("string"))
    )
    exported_df = spark.read.csv(
        export_table.folders(), renamed_df.schema, header=True, mode="FAILFAST"
    )
    return exported_df.withColumnRenamed("timestamp", time_col)
