"""Input table schemas with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from forewatch.spec import SeriesSpec

SENSORS = ("sensor_a", "sensor_b", "sensor_c", "sensor_d")

# The live feed: one series per machine, where a higher reading_id corrects an earlier reading.
READINGS = SeriesSpec(sensors=SENSORS, keys=("asset_id",), version="reading_id")

_SENSOR_FIELDS = ", ".join(f"{name} double" for name in SENSORS)

_READING_SCHEMA = (
    f"reading_id bigint, asset_id bigint, ts timestamp_ntz, {_SENSOR_FIELDS}, "
    "incident int, received_at timestamp_ntz"
)

SCHEMAS = {
    "readings": _READING_SCHEMA,
    "drifting_readings": _READING_SCHEMA,
    "assets": "asset_id bigint, asset_name string, asset_type string, site string",
    "incident_tickets": (
        "ticket_id bigint, asset_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "severity string, note string"
    ),
    "score_log": (
        "score_id bigint, model_name string, asset_id bigint, ts timestamp_ntz, score double, "
        "true_label int, logged_at timestamp_ntz"
    ),
    "logger_runs": "run_id bigint, asset_id bigint, start_time timestamp_ntz, freq string",
    "logger_samples": f"run_id bigint, sample_no bigint, {_SENSOR_FIELDS}",
    "logger_intervals": "run_id bigint, start_pos bigint, end_pos bigint",
    "export_lines": (
        "line_id bigint, file_name string, line_no bigint, asset_id bigint, raw_line string"
    ),
    "model_terms": "feature string, fill_value double, centre double, spread double, weight double",
    "alert_policies": (
        "policy_id bigint, policy_name string, threshold double, min_recall double, "
        "miss_cost int, false_alarm_cost int"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)
