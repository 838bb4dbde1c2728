"""Load an application event log as sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.numeric import finite_or_null, flag
from forewatch.sources.tables import read_table
from forewatch.spec import SeriesSpec

# Error events with a value at or above this threshold are labelled as incidents.
SEVERE_VALUE_THRESHOLD = 200

ALL_EVENTS = SeriesSpec(
    sensors=("value", "is_error"),
    order_by=("ts", "event_id", "value", "is_error", "copy"),
)
USER_EVENTS = SeriesSpec(
    sensors=("value",),
    keys=("user_id",),
    order_by=("ts", "event_id", "value", "incident", "copy"),
    window=20,
    horizon=5,
)


def load_event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events with the columns required by ALL_EVENTS and USER_EVENTS.

    Duplicate events are kept. `copy` is a tiebreaker hashed from the file path and row index, so
    even a large number of identical events can be distributed across tasks.
    """
    value = finite_or_null(F.col("value"))
    is_error = F.col("event_type") == "error"
    return read_table(spark, data_dir, "events").select(
        "user_id",
        "ts",
        "event_id",
        value.alias("value"),
        flag(is_error).alias("is_error"),
        flag(is_error & (value >= SEVERE_VALUE_THRESHOLD)).alias("incident"),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy"),
    )
