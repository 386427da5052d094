"""Row-wise cleaning: the MISSING flag, plausible-range outliers and the quality label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.config import CleanConfig, ReadingColumns
from soundgrid.functions.levels import clamp, flag_says_missing, outside

DEFAULT_COLUMNS = ReadingColumns()
DEFAULT_CLEAN = CleanConfig()

QUALITY_OK = "OK"
QUALITY_BAD = "MISSING_OR_OUTLIER"


def mask_missing(df: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Blank both levels where the flag upper-cased is ``MISSING``; the flag itself is kept."""
    hit = flag_says_missing(F.col(cols.flag))
    null = F.lit(None).cast("double")
    return df.withColumns(
        {cols.laeq: F.when(hit, null).otherwise(F.col(cols.laeq)), cols.lamax: F.when(hit, null).otherwise(F.col(cols.lamax))}
    )


def outlier_condition(cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS):
    """True when either non-NULL level is out of its inclusive range; never NULL."""
    return outside(F.col(cols.laeq), cfg.laeq_min, cfg.laeq_max) | outside(F.col(cols.lamax), cfg.lamax_min, cfg.lamax_max)


def outlier_mask(df: DataFrame, cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Site, time, both levels and ``is_outlier`` for every row."""
    return df.select(cols.site, cols.time, cols.laeq, cols.lamax, outlier_condition(cfg, cols).alias("is_outlier"))


def blank_outliers(df: DataFrame, cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Strategy ``nan``: both levels become NULL where either is out of range (judged before any change)."""
    bad = outlier_condition(cfg, cols)
    null = F.lit(None).cast("double")
    return df.withColumns(
        {cols.laeq: F.when(bad, null).otherwise(F.col(cols.laeq)), cols.lamax: F.when(bad, null).otherwise(F.col(cols.lamax))}
    )


def clip_outliers(df: DataFrame, cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Strategy ``clip``: clamp each level into its own range, NULL staying NULL."""
    return df.withColumns(
        {
            cols.laeq: clamp(F.col(cols.laeq), cfg.laeq_min, cfg.laeq_max),
            cols.lamax: clamp(F.col(cols.lamax), cfg.lamax_min, cfg.lamax_max),
        }
    )


def treat_outliers(df: DataFrame, cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Apply the configured outlier strategy."""
    if cfg.outlier_strategy == "clip":
        return clip_outliers(df, cfg, cols)
    return blank_outliers(df, cfg, cols)


def clean_levels(df: DataFrame, cfg: CleanConfig = DEFAULT_CLEAN, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The row-wise part of cleaning: MISSING mask, then the outlier strategy."""
    return treat_outliers(mask_missing(df, cols), cfg, cols)


def label_quality(df: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``data_quality`` is ``OK`` where LAeq is present, else ``MISSING_OR_OUTLIER``."""
    return df.withColumn("data_quality", F.when(F.col(cols.laeq).isNull(), QUALITY_BAD).otherwise(QUALITY_OK))
