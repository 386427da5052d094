"""Live alarms: every noise episode is reported once, as soon as no reading still to come can change it.

The watermark is 30 minutes behind the latest reading of all sites; a reading at or before it comes too late and is left out.
What lies at or before the watermark is therefore final. Each batch keeps, for every site, the readings since the earliest run
that may still grow, and those that the rolling statistics of its first row need. Alarms of a batch go to a folder of its own,
so a batch that is repeated after a stop replaces its alarms.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from soundgrid.config import EventConfig
from soundgrid.functions.timebins import MICROS_PER_MINUTE, floor_div, micros_between
from soundgrid.operators.clean import clean_levels
from soundgrid.operators.current import current_readings, keyed_deliveries
from soundgrid.operators.events import event_points, keep_events, run_summaries
from soundgrid.operators.ranges import explode_range
from soundgrid.operators.rolling import add_rolling_stats
from soundgrid.plans.storage import commit_version, latest_version_before, read_table, write_table
from soundgrid.session import materialize
from soundgrid.sources.tables import READING_COLUMNS
from soundgrid.streaming.jobs import delivery_stream

DELAY_MINUTES = 30
CLOCK = "last_received timestamp_ntz, before timestamp_ntz, through timestamp_ntz, reported timestamp_ntz"
SITES = "site string, first_time timestamp_ntz, from_time timestamp_ntz, valid_time timestamp_ntz"
ALERTS = "site string, start_time timestamp_ntz, end_time timestamp_ntz, duration_min long, LAeq_peak double, LAeq_mean double"


def _later(time: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), time)


def _in_time(rows: DataFrame, clock: Row | None) -> DataFrame:
    """The rows later than the watermark they meet: 30 minutes before the latest reading received strictly earlier.

    Latest readings are taken by minute of arrival first, so that only one row a minute is put in order as a whole.
    """
    times = rows.groupBy("received_at").agg(F.max("timestamp").alias("top")).withColumn("_minute", F.date_format("received_at", "yyyy-MM-dd HH:mm"))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("_minute").agg(F.max("top").alias("top")).select("_minute", F.max("top").over(earlier).alias("_minutes_before"))
    inside = Window.partitionBy("_minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    met = times.withColumn("_inside", F.max("top").over(inside)).join(minutes, "_minute")
    last, before, through = (F.lit(clock and clock[name]).cast("timestamp_ntz") for name in ("last_received", "before", "through"))
    stored = F.when(F.col("received_at") > last, through).otherwise(before)
    met = met.select("received_at", F.greatest("_inside", "_minutes_before", stored).alias("_met"))
    return rows.join(met, "received_at").where(F.col("_met").isNull() | (F.col("timestamp") > _later(F.col("_met"), -DELAY_MINUTES))).select(*READING_COLUMNS)


def _on_grid(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean rows of every site from ``from_time``, a time of its grid, to its last reading."""
    last = readings.groupBy("site").agg(F.max("timestamp").alias("_last"))
    slots = (floor_div(micros_between(F.col("from_time"), F.col("_last")), MICROS_PER_MINUTE) + 1).alias("_slots")
    spans = sites.join(last, "site").select("site", "from_time", "valid_time", slots).where("_slots > 0")
    time = F.timestamp_add("MINUTE", F.col("_slot"), F.col("from_time")).alias("timestamp")
    grid = explode_range(spans, "_slots", "_slot").select("site", time, "valid_time")
    return grid.join(clean_levels(readings), ["site", "timestamp"], "left")


def report_final_events(batch: DataFrame, number: int, state: str, cfg: EventConfig = EventConfig(), closing: bool = False) -> None:
    """Take in one batch of deliveries and store the events that have become final; ``closing`` tells that no more will come."""
    spark = batch.sparkSession

    def stored(name: str, schema: str) -> DataFrame:
        path = latest_version_before(spark, posixpath.join(state, name), number)
        return spark.createDataFrame([], schema) if path is None else read_table(spark, path)

    old = stored("clock", CLOCK).first()
    rows = materialize(keyed_deliveries(batch.select(*READING_COLUMNS)))
    kept = stored("readings", rows.limit(0).schema)
    readings = materialize(current_readings(kept.unionByName(_in_time(rows, old))))

    last = max(filter(None, [rows.agg(F.max("received_at")).first()[0], old and old.last_received]), default=None)
    if last is None:
        return
    tops = rows.agg(F.max("timestamp"), F.max(F.when(F.col("received_at") < F.lit(last), F.col("timestamp")))).first()
    through = max(filter(None, [tops[0], old and old.through]))
    before = max(filter(None, [tops[1], old and (old.through if old.last_received < last else old.before)]), default=None)
    # More rows with the last arrival time may follow; they meet the watermark of those before.
    reached = through if closing else before
    mark = _later(F.lit(reached).cast("timestamp_ntz"), -DELAY_MINUTES)
    reported = F.lit(old and old.reported).cast("timestamp_ntz")

    firsts = readings.groupBy("site").agg(F.min("timestamp").alias("_earliest"))
    sites = stored("sites", SITES).join(firsts, "site", "full")
    # Before anything of a site is final, an earlier reading may still become its first.
    fresh = F.col("first_time").isNull() | (F.col("_earliest") < F.col("first_time"))
    sites = materialize(sites.select("site", *(F.when(fresh, F.col("_earliest")).otherwise(F.col(c)).alias(c) for c in ("first_time", "from_time", "valid_time"))))

    rolled = add_rolling_stats(_on_grid(readings, sites), cfg.window, keep_position=True)
    points = event_points(rolled, cfg.k_sigma, cfg.window)
    points = points.withColumn("is_event_point", F.col("is_event_point") & (F.col("timestamp") >= F.col("valid_time")))
    runs = materialize(run_summaries(points))
    final = (_later(F.col("end_time"), 1) <= mark) & (reported.isNull() | (_later(F.col("end_time"), 1) > reported))
    write_table(keep_events(runs, cfg.min_duration_min).where(final), posixpath.join(state, "alerts", f"batch={number}"))

    if reached is not None:
        open_ = runs.where(_later(F.col("end_time"), 1) > mark).groupBy("site").agg(F.min("start_time").alias("_open"))
        need = F.timestamp_add("MINUTE", F.lit(-cfg.window), F.least("_open", mark))
        ahead = floor_div(micros_between(F.col("first_time"), need), MICROS_PER_MINUTE)
        moved = sites.join(open_, "site", "left").withColumn("_ahead", ahead)
        start = F.timestamp_add("MINUTE", F.col("_ahead"), F.col("first_time"))
        sites = materialize(moved.select(
            "site", "first_time",
            F.when(F.col("_ahead") > 0, start).otherwise(F.col("first_time")).alias("from_time"),
            F.when(F.col("_ahead") > 0, F.timestamp_add("MINUTE", F.lit(cfg.window - 1), start)).otherwise(F.col("first_time")).alias("valid_time"),
        ))
        readings = readings.join(sites.select("site", "from_time"), "site").where("timestamp >= from_time").select(*READING_COLUMNS)
    commit_version(readings, posixpath.join(state, "readings"), number)
    commit_version(sites, posixpath.join(state, "sites"), number)
    now = spark.createDataFrame([(last, before, through, reached)], CLOCK)
    commit_version(now.withColumn("reported", mark), posixpath.join(state, "clock"), number)


def run_event_alerts(spark: SparkSession, landing: str, root: str, closing: bool = False, files_per_batch: int = 1) -> DataFrame:
    """Stream landed deliveries, in order of arrival, into a table of alarms; returns all alarms so far.

    With ``closing``, the stream is over: events up to 30 minutes before the very last reading are reported as well.
    """
    state = posixpath.join(root, "state")
    query = (
        delivery_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda batch, number: report_final_events(batch, number, state))
        .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if closing:
        report_final_events(spark.createDataFrame([], delivery_stream(spark, landing).schema), 1 << 40, state, closing=True)
    return spark.read.schema(ALERTS).parquet(posixpath.join(state, "alerts")).drop("batch")
