"""Column roles and thresholds of a panel.

The defaults describe the taxi demand panel: zones (`PULocationID`) by
15-minute buckets (`time_bucket`) with a trip count, a holiday flag and a
week-ago lag feature.  Every operator takes a `PanelSpec` so other panels
with the same shape can reuse them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    """Names of the columns that play each role in the panel."""

    entity: str = "PULocationID"
    time: str = "time_bucket"
    value: str = "trip_count"
    flag: str = "is_holiday"
    feature: str = "lag_1week"
    ingested: str = "ingested_at"
    source: str = "source_file"

    @property
    def key(self) -> tuple[str, str]:
        """The natural key: one row per entity and time bucket is expected."""
        return (self.entity, self.time)


@dataclass(frozen=True)
class Thresholds:
    """Parameters of the checks, with the panel's defaults."""

    # Historical data is strictly before the cutoff, new data at or after it.
    cutoff: str = "2026-01-16 00:00:00"
    # Valid trip counts, inclusive.
    value_min: int = 0
    value_max: int = 5000
    # Stuck holiday flag: longest allowed run of fully flagged days, highest overall rate.
    max_run_days: int = 3
    max_flag_rate: float = 0.10
    # Correlation drift: new-period floor and the drop from history that makes a zone broken.
    corr_floor: float = 0.50
    min_corr_drop: float = 0.30
    # A historical correlation below this is already suspicious (contaminated lags).
    weak_hist_corr: float = 0.20
    # How many of the smallest bad values the range check lists.
    listed_bad_values: int = 20
    # Width of one time bucket.
    bucket_minutes: int = 15
    # A row is late when it lands more than this many seconds after its bucket ends.
    late_after_s: int = 86_400
    # Default inspection window of the stuck-flag fault, both ends inclusive.
    window_start: str = "2026-01-07 00:00:00"
    window_end: str = "2026-01-21 23:45:00"
    # Names of the five checks, in run order.
    check_names: tuple[str, ...] = field(
        default=("schema", "duplicates", "trip_count_range", "is_holiday_distribution", "lag1week_correlation")
    )


DEFAULT_SPEC = PanelSpec()
DEFAULT_THRESHOLDS = Thresholds()

# The columns of the delivered panel, in file order.
PANEL_COLUMNS = (
    "PULocationID",
    "time_bucket",
    "trip_count",
    "is_holiday",
    "lag_1week",
    "ingested_at",
    "source_file",
)
