"""Column roles and windowing configuration for a time series table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Columns added by windowing, which would overwrite a sensor or key column of the same name.
_RESERVED_COLUMNS = {
    "pos",
    "n_rows",
    "window_idx",
    "n_windows",
    "label",
    "split",
    "rank",
}


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles and window sizes for a table of readings.

    Attributes:
        sensors: Numeric columns, in feature order.
        label: Column that is greater than 0 during an incident.
        keys: Columns that identify a series. If empty, the whole table is one series.
        order_by: Sort columns within a series. The first is the time column; rows where it is
            null are dropped. Rows that tie on all sort columns must be exact duplicates, unless
            `version` is set.
        version: If set, tied rows are deduplicated by keeping the highest value of this column.
        window: Number of history rows used for each prediction.
        horizon: Number of rows after the window in which an incident sets the label to 1.
    """

    sensors: Sequence[str]
    label: str = "incident"
    keys: Sequence[str] = ()
    order_by: Sequence[str] = ("ts",)
    version: str | None = None
    window: int = 30
    horizon: int = 10

    def __post_init__(self) -> None:
        for name in ("sensors", "keys", "order_by"):
            columns = getattr(self, name)
            object.__setattr__(
                self, name, (columns,) if isinstance(columns, str) else (*columns,)
            )

    @property
    def time(self) -> str:
        """The name of the time column."""
        return self.order_by[0]

    @property
    def span(self) -> int:
        """The minimum number of rows needed for a labelled window."""
        return self.window + self.horizon

    def validate(self, df: DataFrame) -> None:
        """Raise ValueError if `df` cannot be windowed with this spec. Does not read any data."""
        _require_columns(df, "sensor", self.sensors)
        _require_columns(df, "label", [self.label])
        if self.window < 1:
            raise ValueError(f"window must be at least 1, not {self.window}")
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least 1, not {self.horizon}")
        if not self.sensors or not self.order_by:
            raise ValueError("name at least one sensor and one order column")
        _require_columns(df, "key", self.keys)
        _require_columns(df, "order", self.order_by)
        _require_columns(df, "version", [self.version] if self.version else [])
        for name in (*self.sensors, *self.keys):
            if name in _RESERVED_COLUMNS or "." in name:
                raise ValueError(
                    f"rename the column {name!r}: it has a dot or a reserved name"
                )


def _require_columns(df: DataFrame, role: str, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing {role} columns: {', '.join(missing)}")
