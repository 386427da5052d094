"""Measurement campaigns: stretches of readings at a site between long gaps, each a series of its own.

Readings are first reduced to their first and last time in each bucket as long as the permitted gap. No such gap fits into a
bucket, so campaigns follow from this small table, however many readings a site has, and only their own grid slots are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.config import EventConfig, ReadingColumns
from soundgrid.functions.timebins import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros, floor_div, micros_between
from soundgrid.operators.clean import clean_levels, label_quality
from soundgrid.operators.current import latest_per_key
from soundgrid.operators.events import event_points, keep_events, run_summaries
from soundgrid.operators.ranges import explode_range
from soundgrid.operators.rolling import INDEX, add_rolling_stats

DEFAULT_COLUMNS = ReadingColumns()
START = "campaign_start"


def merge_sources(delivered: DataFrame, uploaded: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One cleaned reading per site and time from two tables of current readings, with ``source`` telling which.

    The delivered reading counts, unless only the uploaded one has an LAeq after cleaning. Columns that one table lacks are
    NULL in its rows.
    """
    parts = [clean_levels(df, cols=cols).withColumn("source", F.lit(name)) for df, name in ((delivered, "delivered"), (uploaded, "uploaded"))]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    ranked = both.withColumns({"_has_level": F.col(cols.laeq).isNotNull(), "_preferred": F.col("source") == "delivered"})
    return latest_per_key(ranked, [cols.site, cols.time], ["_has_level", "_preferred"]).drop("_has_level", "_preferred")


def campaign_spans(readings: DataFrame, gap_micros: int = MICROS_PER_DAY, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``site, site_start, campaign_start, campaign_end``: a gap of more than ``gap_micros`` begins a new campaign."""
    times = readings.groupBy(cols.site, floor_div(epoch_micros(cols.time), gap_micros).alias("_bucket")).agg(
        F.min(cols.time).alias("_first"), F.max(cols.time).alias("_last")
    )
    order = Window.partitionBy(cols.site).orderBy("_bucket")
    begins = F.coalesce(micros_between(F.lag("_last").over(order), F.col("_first")) > gap_micros, F.lit(True))
    numbered = times.withColumn("_begins", begins).withColumns(
        {"_number": F.sum(F.col("_begins").cast("int")).over(order), "site_start": F.min("_first").over(Window.partitionBy(cols.site))}
    )
    return numbered.groupBy(cols.site, "site_start", "_number").agg(F.min("_first").alias(START), F.max("_last").alias("campaign_end")).drop("_number")


def align_campaigns(
    readings: DataFrame,
    site_steps: DataFrame,
    gap_micros: int = MICROS_PER_DAY,
    step_seconds: int = 60,
    cols: ReadingColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Align readings to each site's grid, without slots between campaigns; adds ``campaign_start`` and ``data_quality``.

    A site has one grid, from its first reading in steps of ``site_steps`` (``step_seconds`` where it lacks the site). All columns
    of ``readings`` are kept; they are NULL on inserted slots. Readings off the grid are dropped.
    """
    steps = site_steps.select(F.col(cols.site), (F.col("step_seconds").cast("long") * MICROS_PER_SECOND).alias("_step"))
    spans = campaign_spans(readings, gap_micros, cols).join(steps, cols.site, "left")
    spans = spans.withColumn("_step", F.coalesce("_step", F.lit(step_seconds * MICROS_PER_SECOND).cast("long")))
    before = -floor_div(-micros_between(F.col("site_start"), F.col(START)), F.col("_step"))
    last = floor_div(micros_between(F.col("site_start"), F.col("campaign_end")), F.col("_step"))
    # A campaign that lies between two grid times as a whole has no slot.
    spans = spans.withColumn("_before", before).withColumn("_slots", last - F.col("_before") + 1).where("_slots > 0")
    slots = explode_range(spans.select(cols.site, START, "site_start", "_step", "_before", "_slots"), "_slots", "_slot")
    time = F.timestamp_add("MICROSECOND", (F.col("_before") + F.col("_slot")) * F.col("_step"), F.col("site_start"))
    grid = slots.select(cols.site, time.alias(cols.time), START)
    return label_quality(grid.join(readings, [cols.site, cols.time], "left"), cols).select(*readings.columns, "data_quality", START)


def summarise_campaigns(aligned: DataFrame, cfg: EventConfig = EventConfig(), cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Extent, quality, levels and events of every campaign; ``aligned`` also has ``_idx``, each row's grid position.

    Rolling frames start afresh with a campaign, and no event crosses from one to another.
    """
    rolled = add_rolling_stats(aligned, cfg.window, by=[START], cols=cols, keep_position=True)
    points = event_points(rolled.select(cols.site, START, cols.time, cols.laeq, *cfg.statistics, INDEX, "_chunk"), cfg.k_sigma, cfg.window, cols)
    events = keep_events(run_summaries(points, by=[START], cols=cols), cfg.min_duration_min, cols, by=[START])
    counted = events.groupBy("site", START).agg(F.count(F.lit(1)).alias("n_events"), F.sum("duration_min").alias("event_minutes"))
    totals = aligned.groupBy(F.col(cols.site).alias("site"), START).agg(
        F.max(cols.time).alias("campaign_end"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("data_quality") == "OK").alias("ok_rows"),
        F.avg(cols.laeq).alias("LAeq_mean"),
        F.percentile(F.col(cols.laeq), 0.95).alias("LAeq_p95"),
        F.max(cols.lamax).alias("LAmax_max"),
    )
    return totals.join(counted, ["site", START], "left").fillna(0, ["n_events", "event_minutes"])
