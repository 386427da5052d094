"""Cleaning rules on a hand-built table with unsorted, missing, out-of-range and off-grid rows."""

from datetime import datetime

import pytest

from soundgrid.config import CleanConfig
from soundgrid.operators.current import current_readings, dropped_readings, duplicate_keys
from soundgrid.plans.cleaning import clean_current, clean_deliveries
from tests.readings import RECEIVED, SCHEMA


def t(hms: str) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2026, 1, 1, h, m, s)


RAW = [
    (t("00:01:00"), "A", 20.0, 120.0, "OK"),
    (t("00:00:00"), "A", 50.0, 55.0, "OK"),
    (None, "A", 51.0, 56.0, "OK"),
    (t("00:02:00"), "A", 52.0, 57.0, "missing"),
    (t("00:03:00"), "A", 115.0, 118.0, "OK"),
    (t("00:04:00"), "A", 60.0, 125.0, "OK"),
    (t("00:05:00"), "A", None, 58.0, "OK"),
    (t("00:07:00"), "A", 80.0, 85.0, "OUTLIER"),
    (t("00:07:30"), "A", 53.0, 58.0, "OK"),
    (t("00:08:00"), "A", 54.0, None, None),
    (t("00:09:00"), "A", float("nan"), 59.0, "OK"),
    (t("00:10:00"), "A", 10.0, 15.0, "OK"),
    (t("00:00:30"), "B", 45.0, 50.0, " MISSING"),
    (t("00:02:30"), "B", 47.0, 52.0, ""),
    (t("00:00:00"), None, 49.0, 54.0, "OK"),
]

EXPECTED = {
    # (site, time): (nan strategy levels, clip strategy levels)
    ("A", "00:00:00"): ((50.0, 55.0), (50.0, 55.0)),
    ("A", "00:01:00"): ((20.0, 120.0), (20.0, 120.0)),
    ("A", "00:02:00"): ((None, None), (None, None)),
    ("A", "00:03:00"): ((None, None), (110.0, 118.0)),
    ("A", "00:04:00"): ((None, None), (60.0, 120.0)),
    ("A", "00:05:00"): ((None, 58.0), (None, 58.0)),
    ("A", "00:06:00"): ((None, None), (None, None)),
    ("A", "00:07:00"): ((80.0, 85.0), (80.0, 85.0)),
    ("A", "00:08:00"): ((54.0, None), (54.0, None)),
    ("A", "00:09:00"): ((None, 59.0), (None, 59.0)),
    ("A", "00:10:00"): ((None, None), (20.0, 20.0)),
    ("B", "00:00:30"): ((45.0, 50.0), (45.0, 50.0)),
    ("B", "00:01:30"): ((None, None), (None, None)),
    ("B", "00:02:30"): ((47.0, 52.0), (47.0, 52.0)),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(*r, RECEIVED) for r in RAW], SCHEMA)


@pytest.mark.parametrize("strategy,pick", [("nan", 0), ("clip", 1)])
def test_clean_levels_grid_and_labels(spark, raw, strategy, pick):
    out = clean_deliveries(raw, CleanConfig(outlier_strategy=strategy)).collect()
    got = {(r.site, r.timestamp.strftime("%H:%M:%S")): (r.LAeq_dB, r.LAmax_dB) for r in out}
    assert got == {k: v[pick] for k, v in EXPECTED.items()}
    for r in out:
        assert r.data_quality == ("OK" if r.LAeq_dB is not None else "MISSING_OR_OUTLIER")
    ok = sum(r.data_quality == "OK" for r in out)
    assert (len(out), ok) == ((14, 6) if strategy == "nan" else (14, 9))


def test_flags_pass_through_and_inserted_rows_are_empty(spark, raw):
    out = {(r.site, r.timestamp.strftime("%H:%M:%S")): r for r in clean_deliveries(raw).collect()}
    assert out[("A", "00:02:00")].quality_flag == "missing"
    assert out[("B", "00:00:30")].quality_flag == " MISSING"
    inserted = out[("A", "00:06:00")]
    assert inserted.quality_flag is None and inserted.received_at is None


def test_unknown_strategy_is_rejected():
    with pytest.raises(ValueError):
        CleanConfig(outlier_strategy="drop")


def test_latest_delivery_wins_and_ties_break_on_levels(spark):
    late = datetime(2026, 1, 3)
    rows = [
        (t("00:00:00"), "S", 50.0, 55.0, "OK", RECEIVED),
        (t("00:00:00"), "S", 60.0, 65.0, "OK", late),
        (t("00:01:00"), "S", None, 55.0, "OK", late),
        (t("00:01:00"), "S", 40.0, 45.0, "OK", late),
        (t("00:02:00"), "S", 41.0, 45.0, "OK", late),
        (t("00:02:00"), "S", 41.0, 45.0, "OK", late),
        (t("00:03:00"), "S", float("nan"), 45.0, "OK", late),
        (t("00:03:00"), "S ", 42.0, 47.0, "OK", late),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.site, r.timestamp.strftime("%H:%M")): (r.LAeq_dB, r.LAmax_dB) for r in current_readings(df).collect()}
    assert got == {
        ("S", "00:00"): (60.0, 65.0),
        ("S", "00:01"): (40.0, 45.0),
        ("S", "00:02"): (41.0, 45.0),
        ("S", "00:03"): (None, 45.0),
        ("S ", "00:03"): (42.0, 47.0),
    }
    again = current_readings(current_readings(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current_readings(df).collect()))
    dups = {(r.site, r.timestamp.strftime("%H:%M")): (r.n_rows, r.n_versions, r.conflicting) for r in duplicate_keys(df).collect()}
    assert dups == {("S", "00:00"): (2, 2, True), ("S", "00:01"): (2, 2, True), ("S", "00:02"): (2, 1, False)}


def test_dropped_rows_account_for_every_input_row(spark, raw):
    dropped = dropped_readings(raw).collect()
    reasons = sorted((r.reason, r.site or "") for r in dropped)
    assert reasons == [("no_site", ""), ("no_time", "A"), ("off_grid", "A")]
    kept = [r for r in clean_deliveries(raw).collect() if r.received_at is not None]
    assert raw.count() == len(dropped) + len(kept)


def test_per_site_step_keeps_one_second_rows(spark):
    rows = [(datetime(2026, 1, 1, 0, 0, s), "R", 50.0 + s, 55.0 + s, "OK", RECEIVED) for s in (0, 1, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    steps = spark.createDataFrame([("R", 1)], "site string, step_seconds int")
    out = clean_current(current_readings(df), site_steps=steps).orderBy("timestamp").collect()
    assert [r.timestamp.second for r in out] == [0, 1, 2, 3]
    assert [r.LAeq_dB for r in out] == [50.0, 51.0, None, 53.0]


def test_hot_key_copies_are_counted_not_gathered(spark):
    """One key delivered thousands of times, identical and corrected copies mixed."""
    late = datetime(2026, 1, 3)
    rows = [(t("00:00:00"), "H", 50.0, 55.0, "OK", RECEIVED)] * 3000
    rows += [(t("00:00:00"), "H", 51.0, 56.0, "OK", late)] * 1500
    rows += [(t("00:01:00"), "H", 52.0, 57.0, "OK", RECEIVED), (t("00:00:30"), "H", 53.0, 58.0, "OK", RECEIVED)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    reasons = {}
    for r in dropped_readings(df).collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"superseded": 3000 + 1499, "off_grid": 1}
    dups = {(r.timestamp.strftime("%H:%M:%S")): (r.n_rows, r.n_versions) for r in duplicate_keys(df).collect()}
    assert dups == {"00:00:00": (4500, 2)}
    assert [r.LAeq_dB for r in current_readings(df).orderBy("timestamp").collect()] == [51.0, 53.0, 52.0]


def test_grid_join_sends_no_readings_to_every_task(spark, raw, capsys):
    clean = clean_deliveries(raw)
    clean.collect()
    clean.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
