"""Campaigns cut by hand, level counts against direct metrics, extra columns, and the laws of the network's reports."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from soundgrid.operators.campaigns import align_campaigns, campaign_spans, merge_sources
from soundgrid.operators.level_counts import count_levels, merge_counts, metrics_of_counts
from soundgrid.operators.windows import window_metrics
from soundgrid.plans.cleaning import clean_deliveries
from tests.readings import RECEIVED, SCHEMA, minute, series

START = datetime(2026, 3, 1, 12)


def readings(spark, site, minutes):
    rows = [(START + timedelta(minutes=m), site, 50.0, 55.0, "OK", RECEIVED) for m in minutes]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_gap_of_exactly_a_day_does_not_part_campaigns(spark):
    day = 1440
    rows = readings(spark, "A", [0, 1, day + 1, 2 * day + 2, 2 * day + 3.5, 9 * day + 0.5]).union(readings(spark, "B", [5 * day]))
    spans = {(r.site, (r.campaign_start - START) / timedelta(minutes=1), (r.campaign_end - START) / timedelta(minutes=1)) for r in campaign_spans(rows).collect()}
    assert spans == {("A", 0, day + 1), ("A", 2 * day + 2, 2 * day + 3.5), ("A", 9 * day + 0.5, 9 * day + 0.5), ("B", 5 * day, 5 * day)}
    steps = spark.createDataFrame([], "site string, step_seconds int")
    aligned = align_campaigns(rows, steps).collect()
    at = sorted(((r.timestamp - START) / timedelta(minutes=1), r.data_quality) for r in aligned if r.site == "A")
    # The last campaign lies between two grid times.
    assert [m for m, _ in at] == [*range(day + 2), 2 * day + 2, 2 * day + 3]
    assert [m for m, quality in at if quality == "OK"] == [0, 1, day + 1, 2 * day + 2]


def test_the_source_with_a_level_counts(spark):
    delivered = spark.createDataFrame([(minute(i), "A", x, 60.0, "OK", RECEIVED) for i, x in enumerate([50.0, None, None, 150.0])], SCHEMA)
    uploaded = spark.createDataFrame([(minute(i), "A", x, 61.0, None, RECEIVED, 3.6) for i, x in enumerate([51.0, 52.0, None, 53.0, 54.0])], SCHEMA + ", battery_V double")
    rows = merge_sources(delivered, uploaded).orderBy("timestamp").collect()
    assert [(r.LAeq_dB, r.source, r.battery_V) for r in rows] == [
        (50.0, "delivered", None), (52.0, "uploaded", 3.6), (None, "delivered", None), (53.0, "uploaded", 3.6), (54.0, "uploaded", 3.6),
    ]


def test_coarser_metrics_follow_from_counts(spark):
    rows = series(spark, "A", [round(40 + (i * 37 % 211) / 10, 1) if i % 5 else None for i in range(3000)])
    daily = count_levels(rows.withColumn("day", F.to_date("timestamp")), ["site", "day"])
    monthly = merge_counts(daily.withColumn("month", F.trunc("day", "month")), ["site", "month"])
    found, direct = metrics_of_counts(monthly, ["site", "month"]).first(), window_metrics(rows, "MS").first()
    assert (found.LAeq_p95, found.LAmax_max, found.n_samples) == (direct.LAeq_p95, direct.LAmax_max, direct.n_samples)
    assert abs(found.LAeq_mean - direct.LAeq_mean) < 1e-9


def test_extra_columns_come_from_the_counting_delivery(spark):
    rows = [(minute(0), "A", 50.0, 55.0, "OK", RECEIVED, "old"), (minute(0), "A", 51.0, 55.0, "OK", RECEIVED + timedelta(hours=1), "new"), (minute(2), "A", 52.0, 55.0, "OK", RECEIVED, "last")]
    clean = clean_deliveries(spark.createDataFrame(rows, SCHEMA + ", operator string")).orderBy("timestamp").collect()
    assert [(r.LAeq_dB, r.operator) for r in clean] == [(51.0, "new"), (None, None), (52.0, "last")]
