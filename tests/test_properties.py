"""Random small delivery tables: the Spark chain equals a plain per-site Python computation."""

import math
import statistics
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from soundgrid.operators.current import current_readings
from soundgrid.operators.events import detect_events, detect_events_on_levels
from soundgrid.operators.rolling import add_rolling_stats
from soundgrid.plans.cleaning import clean_current
from tests.readings import SCHEMA

T0 = datetime(2026, 3, 29, 0, 0)
FLAGS = ["OK", "OK", "OK", "MISSING", "missing", " MISSING", "", None, "OUTLIER"]


@st.composite
def deliveries(draw):
    rows = []
    for site in draw(st.lists(st.sampled_from(["A", "B", "B "]), min_size=1, max_size=2, unique=True)):
        offset = draw(st.sampled_from([0, 30, 37]))
        n = draw(st.integers(min_value=1, max_value=70))
        for i in range(n):
            minute = i + draw(st.sampled_from([0, 0, 0, 0, 1, 2]))
            jitter = draw(st.sampled_from([0] * 12 + [5]))
            spike = draw(st.sampled_from([0.0] * 10 + [15.0, 30.0, 70.0]))
            level = draw(st.sampled_from([None, float("nan")] + [50.0 + k / 10 for k in range(0, 40, 3)] * 4))
            level = None if level is None else level + spike
            lamax = None if level is None or math.isnan(level) else level + draw(st.sampled_from([2.0, 5.0, 80.0]))
            ts = T0 + timedelta(minutes=minute, seconds=offset + jitter)
            received = T0 + timedelta(hours=draw(st.integers(min_value=0, max_value=3)))
            rows.append((ts, site, level, lamax, draw(st.sampled_from(FLAGS)), received))
    if draw(st.booleans()):
        rows.append(rows[0])
    return rows


def plain(rows):
    """The whole chain for each site, written as loops over sorted Python lists."""
    def lv(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    def order(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[5], lv(r[2]), lv(r[3]), r[4]))

    current = {}
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        key = (r[1], r[0])
        if key not in current or order(r) > order(current[key]):
            current[key] = r
    events = []
    for site in sorted({k[0] for k in current}):
        times = sorted(t for s, t in current if s == site)
        first, last = times[0], times[-1]
        n = int((last - first).total_seconds() // 60) + 1
        levels = []
        for k in range(n):
            r = current.get((site, first + timedelta(minutes=k)))
            a, b = (lv(r[2]), lv(r[3])) if r else (None, None)
            if r and r[4] is not None and r[4].upper() == "MISSING":
                a, b = None, None
            if (a is not None and not 20 <= a <= 110) or (b is not None and not 20 <= b <= 120):
                a, b = None, None
            levels.append(a)
        flags = []
        for i in range(n):
            frame = [v for v in levels[max(0, i - 14): i + 1] if v is not None]
            if len(frame) >= 5 and levels[i] is not None:
                mean, std = sum(frame) / len(frame), statistics.stdev(frame)
                flags.append(std > 0 and levels[i] > mean + 2 * std)
            else:
                flags.append(False)
        i = 0
        while i < n:
            if flags[i]:
                j = i
                while j + 1 < n and flags[j + 1]:
                    j += 1
                start, end = first + timedelta(minutes=i), first + timedelta(minutes=j)
                duration = (end - start).total_seconds() / 60 + 1
                if duration >= 3:
                    run = levels[i: j + 1]
                    events.append((site, start, end, int(duration), max(run), round(sum(run) / len(run), 6)))
                i = j + 1
            else:
                i += 1
    grid_rows = sum(int((max(t for s, t in current if s == x) - min(t for s, t in current if s == x)).total_seconds() // 60) + 1 for x in {k[0] for k in current})
    return grid_rows, sorted(events)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=deliveries())
def test_chain_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clean = clean_current(current_readings(df))
    got_events = sorted(
        (r.site, r.start_time, r.end_time, r.duration_min, r.LAeq_peak, round(r.LAeq_mean, 6))
        for r in detect_events(add_rolling_stats(clean, 15, chunk_rows=16, keep_position=True)).collect()
    )
    sparse_events = sorted(
        (r.site, r.start_time, r.end_time, r.duration_min, r.LAeq_peak, round(r.LAeq_mean, 6))
        for r in detect_events_on_levels(clean, chunk_rows=16).collect()
    )
    grid_rows, want_events = plain(rows)
    assert clean.count() == grid_rows
    assert got_events == want_events
    assert sparse_events == want_events
