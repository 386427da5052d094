"""Relations the jobs must keep with each other, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from soundgrid.plans import queries as Q
from soundgrid.sources.tables import read_readings


def test_every_delivered_row_is_kept_once_or_dropped(spark, sf001):
    delivered = read_readings(spark, sf001).count()
    dropped = Q.dropped_readings(spark, sf001).count()
    kept = Q.clean(spark, sf001).where(F.col("received_at").isNotNull()).count()
    assert delivered == dropped + kept


def test_sweep_at_k2_equals_detection_and_events_are_disjoint(spark, sf001):
    sweep = Q.detect_events_k_sweep(spark, sf001).where(F.col("k") == 2.0).drop("k")
    events = Q.events(spark, sf001)
    assert sorted(map(tuple, sweep.collect())) == sorted(map(tuple, events.collect()))
    rows = sorted((r.site, r.start_time, r.end_time, r.LAeq_peak, r.LAeq_mean) for r in events.collect())
    for (s1, _, e1, _, _), (s2, b2, _, _, _) in zip(rows, rows[1:]):
        assert s1 != s2 or e1 < b2
    assert all(peak >= mean - 1e-9 for _, _, _, peak, mean in rows)
    per_day = Q.events_per_site_day_all(spark, sf001).agg(F.sum("n_events")).first()[0]
    assert per_day == len(rows)


def test_grid_rows_follow_the_bounds(spark, sf001):
    bounds = {r.site: r.grid_rows for r in Q.site_bounds(spark, sf001).collect()}
    per_site = {r.site: r["count"] for r in Q.clean(spark, sf001).groupBy("site").count().collect()}
    assert bounds == per_site
