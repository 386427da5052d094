"""Sensor faults against a plain search, noise indicators by hand, the archive's files, and optional input."""

import math
import os
import random
from datetime import datetime
from itertools import groupby

import pytest

from soundgrid.operators.current import current_readings
from soundgrid.operators.faults import sensor_faults
from soundgrid.operators.indicators import noise_indicators
from soundgrid.operators.rolling import with_position
from soundgrid.operators.windows import Bins, window_metrics
from tests.readings import RECEIVED, SCHEMA, minute, series


def plain_faults(levels, least):
    found = []
    for missing, run in groupby(enumerate(levels), key=lambda x: x[1] is None):
        run = [i for i, _ in run]
        if missing and len(run) >= least:
            found.append(("missing", minute(run[0]), minute(run[-1]), len(run)))
    for _, run in groupby(((i, x) for i, x in enumerate(levels) if x is not None), key=lambda x: x[1]):
        run = [i for i, _ in run]
        if len(run) >= least:
            found.append(("stuck", minute(run[0]), minute(run[-1]), len(run)))
    return sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_faults_across_chunks(spark, seed):
    pick = random.Random(seed)
    levels = [x for _ in range(30) for x in [pick.choice([None, 50.0, 51.0])] * pick.randint(1, 9)]
    rows = with_position(series(spark, "A", levels), ["site"], "timestamp", 60)
    found = sensor_faults(rows, min_rows=3, chunk_rows=4).collect()
    assert sorted((r.fault, r.start_time, r.end_time, r.n_rows) for r in found) == plain_faults(levels, 3)


def test_indicators_of_one_day_and_an_empty_month(spark):
    times = [(datetime(2026, 1, 30, 7), 60.0), (datetime(2026, 1, 30, 19), 55.0), (datetime(2026, 1, 30, 23), 50.0), (datetime(2026, 3, 1, 6, 59), 40.0)]
    rows = spark.createDataFrame([(t, "A", x, x, "OK", RECEIVED) for t, x in times], SCHEMA)
    january, february, march = noise_indicators(rows).orderBy("timestamp").collect()
    assert (january.timestamp, february.timestamp, march.timestamp) == (datetime(2026, 1, 31), datetime(2026, 2, 28), datetime(2026, 3, 31))
    assert january.Lday == pytest.approx(60) and january.Levening == pytest.approx(55) and january.Lnight == pytest.approx(50)
    assert january.Lden == pytest.approx(10 * math.log10((12 * 10**6 + 4 * 10**6 + 8 * 10**6) / 24))
    assert february.n_samples == 0 and february.Lnight is None
    assert march.Lnight == pytest.approx(40) and march.Lden is None


def test_bins_of_seconds(spark):
    rows = series(spark, "A", [50.0, 52.0, 54.0], step_min=0.1)
    assert [(r.timestamp.second, r.n_samples) for r in window_metrics(rows, "10s").orderBy("timestamp").collect()] == [(0, 2), (10, 1)]
    assert Bins.parse("60s") == Bins.parse("1min") and Bins.parse("ME").kind == "month_end"
    with pytest.raises(ValueError):
        Bins.parse("0s")


def test_readings_without_a_flag_column(spark):
    rows = series(spark, "A", [50.0, None])
    assert [r.quality_flag for r in current_readings(rows.drop("quality_flag")).collect()] == [None, None]
