"""Reports across sites, sources and publication dates.

Each function takes a session and the folder with the monitoring tables, like those in ``queries``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundgrid.config import EventConfig, ReadingColumns
from soundgrid.functions.timebins import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, epoch_micros, floor_div, from_epoch_micros, micros_between, month_start
from soundgrid.operators.campaigns import align_campaigns, merge_sources, summarise_campaigns
from soundgrid.operators.clean import clean_levels
from soundgrid.operators.current import keyed_deliveries
from soundgrid.operators.episodes import shared_episodes
from soundgrid.operators.events import detect_events
from soundgrid.operators.level_counts import count_levels, merge_counts, metrics_of_counts
from soundgrid.operators.ranges import explode_range
from soundgrid.operators.rolling import INDEX
from soundgrid.plans.cleaning import CLEAN_COLUMNS, clean_with_rolling_stats
from soundgrid.plans.queries import clean, current, events
from soundgrid.plans.storage import read_table, write_table
from soundgrid.session import materialize, table_dir
from soundgrid.sources.logger_files import uploads_as_deliveries
from soundgrid.sources.tables import read_logger_files, read_readings, read_site_steps, read_sites

LOGGER_STATE = ("battery_V", "temp_C")
PUBLISHED_AFTER_DAYS = 2


def clean_readings_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and uploaded readings in one clean table, campaign by campaign, with the state of the loggers; writes the table."""
    readings = materialize(merge_sources(current(spark, data_dir), uploads_as_deliveries(read_logger_files(spark, data_dir), LOGGER_STATE)))
    aligned = align_campaigns(readings, read_site_steps(spark, data_dir)).select(*CLEAN_COLUMNS, *LOGGER_STATE, "source", "campaign_start")
    return read_table(spark, write_table(aligned, table_dir(spark, data_dir, "clean", "all_sources")))


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per measurement campaign of every site: extent, quality, levels and events."""
    rows = clean_readings_all_sources(spark, data_dir).join(read_site_steps(spark, data_dir), "site", "left")
    step = F.coalesce("step_seconds", F.lit(60)).cast("long") * MICROS_PER_SECOND
    return summarise_campaigns(rows.withColumn(INDEX, floor_div(epoch_micros("timestamp"), step)).drop("step_seconds"))


def zone_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each kind of zone and of the whole network by day, month and year.

    Readings are counted once by day and level; all longer periods and larger areas are sums of these counts.
    """
    zones = read_sites(spark, data_dir).select("site", "zone")
    by_site = materialize(count_levels(clean(spark, data_dir).withColumn("day", F.to_date("timestamp")), ["site", "day"])).join(zones, "site", "left")
    areas = F.inline(F.filter(
        F.array(F.struct(F.lit("zone").alias("scope"), F.col("zone").alias("area")), F.struct(F.lit("network").alias("scope"), F.lit("all").alias("area"))),
        lambda x: x["area"].isNotNull(),
    ))
    starts = {"day": F.col("day"), "month": F.trunc("day", "month"), "year": F.trunc("day", "year")}
    periods = F.inline(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items())))
    keys = ["scope", "area", "period", "period_start"]
    daily = materialize(merge_counts(by_site, ["zone", "day"]))
    levels = metrics_of_counts(daily.select("*", areas).select("*", periods), keys, (10, 50, 95))
    heard = by_site.where("LAeq_dB is not null").select("site", "zone", "day").distinct()
    sites = heard.select("*", areas).select("*", periods).groupBy(*keys).agg(F.count_distinct("site").alias("n_sites"))
    return levels.join(sites, keys, "left").fillna(0, ["n_sites"]).select(
        "scope", F.col("area").alias("zone"), "period", "period_start", "LAeq_mean", "LAeq_p10", "LAeq_p50", "LAeq_p95", "LAmax_max", "n_samples", "n_sites"
    )


def _hour(time: str) -> Column:
    return floor_div(epoch_micros(time), MICROS_PER_HOUR)


def recurring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each site has an event at a weekday and hour, to find regular noise sources.

    An event has a row in every hour that it touches, so hours come from its start and end alone.
    """
    rolled = materialize(clean_with_rolling_stats(current(spark, data_dir)))
    heard = rolled.where("data_quality = 'OK'").select("site", _hour("timestamp").alias("at"), F.lit(1).alias("valid"), F.lit(0).alias("event"))
    noisy = detect_events(rolled, EventConfig()).select("site", F.explode(F.sequence(_hour("start_time"), _hour("end_time"))).alias("at"), F.lit(0).alias("valid"), F.lit(1).alias("event"))
    hours = heard.union(noisy).groupBy("site", "at").agg(F.max("valid").alias("valid"), F.max("event").alias("event")).where("valid = 1")
    time = from_epoch_micros(F.col("at") * MICROS_PER_HOUR)
    found = hours.groupBy("site", (F.weekday(time) + 1).alias("weekday"), F.hour(time).alias("hour")).agg(F.count(F.lit(1)).alias("n_dates"), F.sum("event").alias("event_dates"))
    site = Window.partitionBy("site")
    return found.withColumns({
        "event_share": F.col("event_dates") / F.col("n_dates"),
        "site_share": F.sum("event_dates").over(site) / F.sum("n_dates").over(site),
    })


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its episode, to tell area-wide noise such as aircraft or storms from local sources."""
    return shared_episodes(materialize(events(spark, data_dir)), read_sites(spark, data_dir))


def _published_bounds(rows: DataFrame) -> DataFrame:
    """First and last reading time of each site as known when each month was published: ``site, month, first_time, last_time``.

    ``rows`` has ``known``, the first month in whose figures a delivery counts.
    """
    times = rows.groupBy("site", "known").agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    span = times.groupBy("site").agg(F.min("known").alias("_from"), F.greatest(F.max("known"), F.max(month_start(F.col("last_time")).cast("date"))).alias("_to"))
    months = explode_range(span.withColumn("_months", F.months_between("_to", "_from").cast("long") + 1), "_months", "_k")
    months = months.select("site", F.add_months("_from", F.col("_k").cast("int")).alias("month"))
    so_far = Window.partitionBy("site").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.join(times.withColumnRenamed("known", "month"), ["site", "month"], "left")
    known = known.select("site", "month", F.min("first_time").over(so_far).alias("first_time"), F.max("last_time").over(so_far).alias("last_time"))
    return known.where(F.col("month").between(month_start(F.col("first_time")).cast("date"), month_start(F.col("last_time")).cast("date")))


def monthly_metrics_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures of every site as first published and as known today, and how many readings differ.

    A month is published at the start of the third day after it. Both states of a reading come from one aggregate over its
    deliveries. Whether it lies on the site's grid follows from the first reading then known, so no grid is built.
    """
    rows = keyed_deliveries(read_readings(spark, data_dir))
    month = month_start(F.col("timestamp")).cast("date")
    early = month_start(F.col("received_at") - F.expr(f"INTERVAL {PUBLISHED_AFTER_DAYS} DAYS")).cast("date")
    rows = rows.withColumns({"month": month, "known": early})
    version = F.struct("received_at", "LAeq_dB", "LAmax_dB", "quality_flag")
    both = rows.groupBy("site", "month", "timestamp").agg(
        F.max(F.when(F.col("known") <= F.col("month"), version)).alias("published"), F.max(version).alias("final")
    )
    now = rows.groupBy("site").agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    then = _published_bounds(rows)
    sides = {"published": then, "final": now}
    for side, bounds in sides.items():
        keys = ["site", "month"] if side == "published" else ["site"]
        both = both.join(bounds.select(*keys, F.col("first_time").alias("_first")), keys, "left")
        on_grid = micros_between(F.col("_first"), F.col("timestamp")) % MICROS_PER_MINUTE == 0
        names = {c: f"{side}_{c}" for c in ("LAeq_dB", "LAmax_dB", "quality_flag")}
        both = both.withColumns({name: F.when(on_grid, F.col(side)[c]) for c, name in names.items()}).drop("_first")
        both = clean_levels(both, cols=ReadingColumns(laeq=names["LAeq_dB"], lamax=names["LAmax_dB"], flag=names["quality_flag"]))
    same = F.col("published_LAeq_dB").eqNullSafe(F.col("final_LAeq_dB")) & F.col("published_LAmax_dB").eqNullSafe(F.col("final_LAmax_dB"))
    figures = both.groupBy("site", "month").agg(
        *(
            what.alias(f"{side}_{name}")
            for side in sides
            for name, what in (
                ("LAeq_mean", F.avg(f"{side}_LAeq_dB")), ("LAeq_p95", F.percentile(f"{side}_LAeq_dB", 0.95)),
                ("LAmax_max", F.max(f"{side}_LAmax_dB")), ("n_samples", F.count(f"{side}_LAeq_dB")),
            )
        ),
        F.count_if(~same).alias("changed_rows"),
    )
    whole = now.withColumn("_first", month_start(F.col("first_time")).cast("date"))
    whole = explode_range(whole.withColumn("_months", F.months_between(month_start(F.col("last_time")), "_first").cast("long") + 1), "_months", "_k")
    bins = whole.select("site", F.add_months("_first", F.col("_k").cast("int")).alias("month")).union(then.select("site", "month")).distinct()
    counts = ["published_n_samples", "final_n_samples", "changed_rows"]
    order = [f"{side}_{name}" for name in ("LAeq_mean", "LAeq_p95", "LAmax_max", "n_samples") for side in sides]
    return bins.join(figures, ["site", "month"], "left").fillna(0, counts).select("site", "month", *order, "changed_rows")
