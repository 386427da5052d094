"""Tumbling-window metrics per site: arithmetic mean, exact 95th percentile, maximum and count.

Bins are left-closed and labelled by their start. Each site gets every bin from the one holding its
first row to the one holding its last; empty bins have ``n_samples = 0`` and NULL statistics. Empty
bins are added as NULL rows before the one aggregate, which skips NULLs, so no join is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns
from soundgrid.functions.timebins import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    fixed_bin_start,
    micros_between,
    midnight,
    month_end,
    month_start,
    week_ending_sunday,
)
from soundgrid.operators.ranges import explode_range

DEFAULT_COLUMNS = ReadingColumns()
METRIC_COLUMNS = ["timestamp", "LAeq_mean", "LAeq_p95", "LAmax_max", "n_samples", "site"]


@dataclass(frozen=True)
class Bins:
    """A binning rule.

    ``kind`` is ``fixed`` (width in seconds), ``day``, ``week`` (Monday to Sunday, labelled by the
    Sunday), ``month`` (labelled by its first day) or ``month_end`` (by its last). Fixed widths that do not divide a day are
    anchored at midnight of each site's first date; the others are aligned to midnight.
    """

    kind: str = "fixed"
    seconds: int = 3600

    @staticmethod
    def parse(spec: str) -> Bins:
        """Read ``"10s"``, ``"15min"``, ``"1h"``, ``"1d"``, ``"W"`` (weeks ending Sunday), ``"MS"`` or ``"ME"``
        (months labelled by their first or last day)."""
        s = spec.strip()
        if s in ("W", "W-SUN"):
            return Bins("week")
        if s == "MS":
            return Bins("month")
        if s == "ME":
            return Bins("month_end")
        for suffix, factor in (("s", 1), ("min", 60), ("h", 3600), ("d", 86_400)):
            if s.endswith(suffix) and s[: -len(suffix)].isdigit() and int(s[: -len(suffix)]) > 0:
                n = int(s[: -len(suffix)]) * factor
                return Bins("day") if n == 86_400 else Bins("fixed", n)
        raise ValueError(f"unsupported bin width {spec!r}")

    @property
    def width(self) -> int:
        """Microseconds from one label to the next; months have no fixed width."""
        return {"day": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY}.get(self.kind, self.seconds * MICROS_PER_SECOND)

    @property
    def per_site_anchor(self) -> bool:
        return self.kind == "fixed" and MICROS_PER_DAY % self.width != 0

    def start(self, ts: Column, origin: Column | None = None) -> Column:
        if self.kind == "day":
            return midnight(ts)
        if self.kind == "week":
            return week_ending_sunday(ts)
        if self.kind == "month":
            return month_start(ts)
        if self.kind == "month_end":
            return month_end(ts)
        return fixed_bin_start(ts, self.width, origin if self.per_site_anchor else None)

    def count_between(self, first: Column, last: Column) -> Column:
        """Number of bins from the bin labelled ``first`` to the one labelled ``last``."""
        if self.kind in ("month", "month_end"):
            return F.months_between(last, first).cast("long") + 1
        return F.floor(micros_between(first, last) / self.width).cast("long") + 1

    def nth(self, first: Column, k: Column) -> Column:
        """Label of the ``k``-th bin after the one labelled ``first``."""
        if self.kind in ("month", "month_end"):
            return self.start(F.add_months(F.to_date(first), k.cast("int")).cast("timestamp_ntz"))
        return F.timestamp_add("MICROSECOND", k * self.width, first)


def assign_bins(df: DataFrame, bins: Bins, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Add ``_bin``, the start of each row's bin (a per-site origin is joined in only when needed)."""
    if not bins.per_site_anchor:
        return df.withColumn("_bin", bins.start(F.col(cols.time)))
    origins = df.groupBy(cols.site).agg(midnight(F.min(cols.time)).alias("_origin"))
    return df.join(origins, on=cols.site).withColumn("_bin", bins.start(F.col(cols.time), F.col("_origin"))).drop("_origin")


def empty_bins(rows: DataFrame, bins: Bins, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every ``_bin`` of every site from its first to its last among ``rows``: ``site, _bin``."""
    span = rows.groupBy(cols.site).agg(F.min("_bin").alias("_first"), F.max("_bin").alias("_last"))
    span = span.withColumn("_nbins", bins.count_between(F.col("_first"), F.col("_last")))
    every = explode_range(span.select(cols.site, "_first", "_nbins"), "_nbins", "_k")
    return every.select(F.col(cols.site), bins.nth(F.col("_first"), F.col("_k")).alias("_bin"))


def window_metrics(
    df: DataFrame,
    bins: Bins | str = "1h",
    cols: ReadingColumns = DEFAULT_COLUMNS,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Metrics per site and bin: ``timestamp, LAeq_mean, LAeq_p95, LAmax_max, n_samples, site``.

    ``LAeq_p95`` is exact with linear interpolation (``percentile``), whose buffer holds one count per
    distinct level, bounded by the 0.1 dB resolution. ``approx_accuracy`` switches to
    ``percentile_approx`` for bins so large that even that is too costly.
    """
    bins = Bins.parse(bins) if isinstance(bins, str) else bins
    rows = assign_bins(df.select(cols.site, cols.time, cols.laeq, cols.lamax), bins, cols)
    both = rows.select(cols.site, "_bin", cols.laeq, cols.lamax).unionByName(empty_bins(rows, bins, cols), allowMissingColumns=True)
    level = F.col(cols.laeq)
    p95 = F.percentile(level, 0.95) if approx_accuracy is None else F.percentile_approx(level, 0.95, approx_accuracy)
    out = both.groupBy(cols.site, "_bin").agg(
        F.avg(level).alias("LAeq_mean"),
        p95.cast("double").alias("LAeq_p95"),
        F.max(cols.lamax).alias("LAmax_max"),
        F.count(level).alias("n_samples"),
    )
    return out.select(
        F.col("_bin").alias("timestamp"), "LAeq_mean", "LAeq_p95", "LAmax_max", "n_samples", F.col(cols.site).alias("site")
    )


def multi_width_metrics(df: DataFrame, widths_min=(15, 60, 1440), cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Metrics at several fixed widths in one table, with ``width_min`` (each width must divide a day)."""
    parts = []
    for w in widths_min:
        m = window_metrics(df, Bins("day") if w == 1440 else Bins("fixed", int(w) * 60), cols)
        parts.append(m.select("site", F.lit(int(w)).alias("width_min"), "timestamp", "LAeq_mean", "LAeq_p95", "LAmax_max", "n_samples"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
