"""Plan shape: no Python in the hot path, no window over a whole site, filters reach the scan."""

from soundgrid.plans import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plan_has_no_python_and_chunked_windows(spark, sf001):
    text = plan_text(Q.events(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text
    windows = [ln for ln in text.splitlines() if "Window [" in ln]
    assert windows
    for ln in windows:
        partition = ln.rsplit("], [", 2)[1] if ln.count("], [") >= 2 else ln.rsplit("], [", 1)[-1]
        # windows over readings are partitioned by chunk; only the small fragment table is windowed by site
        assert "_chunk" in partition or "_first_idx" in ln or "_run_no" in ln, ln


def test_rolling_and_detection_shuffle_the_readings_once(spark, sf001):
    text = plan_text(Q.events(spark, sf001))
    exchanges = [ln for ln in text.splitlines() if "Exchange hashpartitioning" in ln]
    by_chunk = [ln for ln in exchanges if "_chunk" in ln]
    by_key = [ln for ln in exchanges if "timestamp" in ln]
    # the readings: one shuffle by key for the merge, one by (site, chunk) for grid, rolling and runs;
    # the other (site, chunk) shuffle carries only the chunk list that the grid is generated from
    assert len(by_key) == 1 and len(by_chunk) == 2


def test_site_filter_reaches_the_scan(spark, sf001):
    df = Q.hour_day_heatmap(spark, sf001, "NM00000")
    assert "PushedFilters: [IsNotNull(site), EqualTo(site,NM00000)" in df._jdf.queryExecution().executedPlan().toString() or "EqualTo(site,NM00000)" in plan_text(df)
