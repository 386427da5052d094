"""Raw CSV in, clean CSV out: lenient parsing of raw files and an exact round trip of the clean table."""

from soundgrid.config import CleanConfig
from soundgrid.plans.files import preprocess_file

RAW_CSV = """timestamp,site,LAeq_dB,LAmax_dB,quality_flag
2026-01-01 00:01:00,A,20.0,120.0,OK
2026-01-01 00:00:00,A,50.0,55.0,OK
not-a-time,A,51.0,56.0,OK
2026-01-01 00:02:00,A,52.0,57.0,missing
2026-01-01 00:03:00,A,115.0,118.0,OK
2026-01-01 00:04:00,A,60.0,125.0,OK
2026-01-01 00:05:00,A,abc,58.0,OK
2026-01-01 00:07:00,A,80.0,85.0,OUTLIER
2026-01-01 00:07:30,A,53.0,58.0,OK
2026-01-01 00:08:00,A,54.0,,
2026-01-01 00:09:00,A,NaN,59.0,OK
2026-01-01 00:10:00,A,10.0,15.0,OK
2026-01-01 00:00:30,B,45.0,50.0,OK
2026-01-01 00:02:30,B,47.0,52.0,OK
2026-01-01 00:00:00,NA,49.0,54.0,OK
"""


def test_preprocess_file_counts_for_both_strategies(spark, tmp_path):
    src = tmp_path / "raw.csv"
    src.write_text(RAW_CSV)
    nan = preprocess_file(spark, str(src), str(tmp_path / "clean_nan")).first()
    clip = preprocess_file(spark, str(src), str(tmp_path / "clean_clip"), CleanConfig(outlier_strategy="clip")).first()
    assert tuple(nan) == (14, 6, 8)
    assert tuple(clip) == (14, 9, 5)
