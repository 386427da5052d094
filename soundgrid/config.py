"""Parameters of the cleaning, rolling and detection operators.

Defaults describe one-minute A-weighted sound-level readings: LAeq (equivalent level of the interval)
and LAmax (its maximum), both in dB, one row per site and sampling time.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReadingColumns:
    """Names of the columns of a reading table."""

    time: str = "timestamp"
    site: str = "site"
    laeq: str = "LAeq_dB"
    lamax: str = "LAmax_dB"
    flag: str = "quality_flag"
    received: str = "received_at"


@dataclass(frozen=True)
class CleanConfig:
    """Rules of the cleaning job.

    Bounds are inclusive. ``outlier_strategy`` is ``"nan"`` (blank both levels of a row with any level
    out of range) or ``"clip"`` (clamp each level into its own range). ``step_seconds`` is the grid step.
    """

    laeq_min: float = 20.0
    laeq_max: float = 110.0
    lamax_min: float = 20.0
    lamax_max: float = 120.0
    outlier_strategy: str = "nan"
    step_seconds: int = 60

    def __post_init__(self) -> None:
        if self.outlier_strategy not in ("nan", "clip"):
            raise ValueError(f"unknown outlier strategy {self.outlier_strategy!r}; use 'nan' or 'clip'")
        if self.step_seconds <= 0:
            raise ValueError("step_seconds must be positive")


@dataclass(frozen=True)
class EventConfig:
    """Rules of episode detection.

    A point fires when its level exceeds ``mean + k_sigma * std`` of the trailing ``window`` rows; runs
    of adjacent firing rows lasting at least ``min_duration_min`` minutes become events. ``mean_col`` and
    ``std_col`` name the columns with the two statistics; by default the window size tells their names.
    """

    k_sigma: float = 2.0
    min_duration_min: float = 3.0
    window: int = 15
    mean_col: str | None = None
    std_col: str | None = None

    @property
    def statistics(self) -> tuple[str, str]:
        """Names of the mean and standard deviation columns."""
        mean, std = rolling_column_names(self.window)
        return self.mean_col or mean, self.std_col or std

    def __post_init__(self) -> None:
        if self.window < 3:
            raise ValueError("the rolling window must hold at least 3 rows")


def rolling_min_periods(window: int) -> int:
    """Non-NULL values a frame needs before its statistics are reported."""
    return max(3, window // 3)


def rolling_column_names(window: int, prefix: str = "LAeq") -> tuple[str, str]:
    """Names of the rolling mean and standard deviation columns for a window of ``window`` rows."""
    return f"{prefix}_roll_mean_{window}min", f"{prefix}_roll_std_{window}min"
