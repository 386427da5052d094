"""Rolling statistics and episode detection on hand-built series, including chunk edges."""

import pytest
from pyspark.sql import functions as F

from soundgrid.config import EventConfig
from soundgrid.operators.events import detect_events, detect_events_from_clean, event_points, number_runs
from soundgrid.operators.rolling import add_rolling_stats
from tests.readings import series


def test_rolling_needs_five_values_and_uses_sample_std(spark):
    df = series(spark, "A", [50.0, 52.0, 54.0, 56.0, 58.0, None])
    rows = add_rolling_stats(df, 15).orderBy("timestamp").collect()
    assert [r.LAeq_roll_mean_15min for r in rows[:4]] == [None] * 4
    assert rows[4].LAeq_roll_mean_15min == pytest.approx(54.0)
    assert rows[4].LAeq_roll_std_15min == pytest.approx(3.162278, abs=1e-6)
    assert rows[5].LAeq_roll_mean_15min == pytest.approx(54.0)


@pytest.mark.parametrize(
    "levels,flagged,events",
    [
        ([50.0] * 15 + [55.0, 60.0, 70.0, 50.0, 50.0], [15, 16, 17], [(3, 70.0, 61.666667)]),
        ([50.0] * 15 + [70.0, 70.0, 70.0, 50.0, 50.0], [15, 16], []),
        ([50.0] * 15 + [55.0, 60.0, None, 80.0, 50.0], [15, 16, 18], []),
        ([50.0] * 20, [], []),
        ([50.0] * 4 + [100.0], [], []),
        ([50.0] * 5 + [100.0], [5], []),
    ],
)
def test_detection_cases(spark, levels, flagged, events):
    df = series(spark, "S", levels)
    rolled = add_rolling_stats(df, 15, keep_position=True)
    pts = event_points(rolled).orderBy("timestamp").collect()
    assert [i for i, r in enumerate(pts) if r.is_event_point] == flagged
    got = [(r.duration_min, r.LAeq_peak, round(r.LAeq_mean, 6)) for r in detect_events(rolled).collect()]
    assert got == events


def test_minimum_duration_one_keeps_single_points(spark):
    df = series(spark, "S", [50.0] * 5 + [100.0])
    assert detect_events_from_clean(df, EventConfig(min_duration_min=1)).count() == 1


def test_constant_series_never_fire(spark):
    parts = [series(spark, f"g{g}", [20 + g / 10] * 20) for g in range(60)]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    assert event_points(add_rolling_stats(df, 15)).where("is_event_point").count() == 0


def test_duration_counts_minutes_on_a_coarse_grid(spark):
    df = series(spark, "S", [50.0] * 15 + [55.0, 60.0, 70.0, 50.0, 50.0], step_min=5)
    rolled = add_rolling_stats(df, 15, step_seconds=300, keep_position=True)
    rows = detect_events(rolled, step_seconds=300).collect()
    assert [r.duration_min for r in rows] == [11]


def brute_force_runs(levels, flags):
    runs, start = [], None
    for i, f in enumerate(flags + [False]):
        if f and start is None:
            start = i
        if not f and start is not None:
            runs.append((start, i - 1))
            start = None
    return runs


def test_chunked_windows_match_a_single_partition(spark):
    """Tiny chunks force frames, halos and runs across many chunk edges; results must not change."""
    import math

    levels = [50 + 10 * math.sin(i / 3.0) + (25 if i % 37 in (20, 21, 22, 23) else 0) for i in range(400)]
    levels[100] = None
    df = series(spark, "S", levels)
    small = add_rolling_stats(df, 15, chunk_rows=16, keep_position=True)
    big = add_rolling_stats(df, 15, chunk_rows=100000, keep_position=True)
    key = ["timestamp", "LAeq_roll_mean_15min", "LAeq_roll_std_15min"]
    a = [tuple(r) for r in small.select(*key).orderBy("timestamp").collect()]
    b = [tuple(r) for r in big.select(*key).orderBy("timestamp").collect()]
    assert len(a) == 400
    for x, y in zip(a, b):
        assert x[0] == y[0]
        assert (x[1] is None and y[1] is None) or x[1] == pytest.approx(y[1], abs=1e-9)
    pts = event_points(small).orderBy("timestamp").collect()
    flags = [r.is_event_point for r in pts]
    expected = brute_force_runs(levels, flags)
    runs = number_runs(event_points(small), chunk_rows=16).groupBy("_run").agg(F.min("_idx"), F.max("_idx")).collect()
    base = min(r["min(_idx)"] for r in runs) - min(s for s, _ in expected)
    got = sorted((r["min(_idx)"] - base, r["max(_idx)"] - base) for r in runs)
    assert got == expected


def test_unaligned_positions_count_rows(spark):
    df = series(spark, "S", [50.0] * 15 + [55.0, 60.0, 70.0, 50.0], step_min=1.5)
    rolled = add_rolling_stats(df, 15, step_seconds=None, keep_position=True)
    assert sorted(r._idx for r in rolled.collect()) == list(range(19))
    ev = detect_events(rolled, step_seconds=None).collect()
    assert [(r.duration_min, r.LAeq_peak) for r in ev] == [(4, 70.0)]


def test_detection_on_levels_only_equals_the_dense_detection(spark):
    """Long empty stretches and NULL rows: reading only rows with a level finds the same events."""
    import math

    from soundgrid.operators.events import detect_events_on_levels

    levels = [50 + 8 * math.sin(i / 4.0) + (30 if i % 53 in (30, 31, 32, 33) else 0) for i in range(600)]
    for i in list(range(100, 160)) + [200, 201, 305, 420]:
        levels[i] = None
    df = series(spark, "S", levels)
    dense = sorted(tuple(r) for r in detect_events(add_rolling_stats(df, 15, chunk_rows=32, keep_position=True)).collect())
    sparse = sorted(tuple(r) for r in detect_events_on_levels(df, chunk_rows=32).collect())
    assert dense and sparse == dense
