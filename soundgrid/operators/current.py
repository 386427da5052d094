"""Current readings: one row per (site, timestamp) from a stream of repeated and corrected deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundgrid.config import ReadingColumns
from soundgrid.functions.levels import as_level
from soundgrid.functions.timebins import micros_between
from soundgrid.operators.ranges import explode_range
from soundgrid.session import materialize

DEFAULT_COLUMNS = ReadingColumns()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that is greatest in ``order`` (compared left to right, NULL lowest).

    One hash-partitioned aggregate with a map-side partial step, so repeated deliveries of a key are
    collapsed before the shuffle and no key's copies are ever gathered as a list.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def keyed_deliveries(raw: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Delivered rows that have a key (non-NULL time and site), levels with NaN turned into NULL.

    Without a flag column the flag is NULL. Further columns of the input follow as they are.
    """
    known = (cols.time, cols.site, cols.laeq, cols.lamax, cols.flag, cols.received)
    flag = F.col(cols.flag) if cols.flag in raw.columns else F.lit(None).cast("string").alias(cols.flag)
    return raw.where(F.col(cols.time).isNotNull() & F.col(cols.site).isNotNull()).select(
        F.col(cols.time),
        F.col(cols.site),
        as_level(F.col(cols.laeq)).alias(cols.laeq),
        as_level(F.col(cols.lamax)).alias(cols.lamax),
        flag,
        F.col(cols.received),
        *(c for c in raw.columns if c not in known),
    )


def current_readings(raw: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Merge deliveries into one current row per (site, timestamp): the latest ``received_at`` wins.

    Ties on ``received_at`` go to the greatest LAeq, then LAmax, then flag (byte order), NULL lowest.
    Further columns come from the same delivery and must have an order. Sites are exact text. The rule is a maximum, so merging any split of the input in any order, or
    merging the result again, gives the same table.
    """
    rows = keyed_deliveries(raw, cols)
    return latest_per_key(rows, [cols.site, cols.time], [cols.received, cols.laeq, cols.lamax, cols.flag])


def duplicate_keys(raw: DataFrame, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every (site, timestamp) delivered more than once, with its row count and number of versions.

    A version is a distinct (LAeq, LAmax, flag) triple, NULL equal to NULL. Copies are first counted
    per version with a map-side partial step, so even a key re-sent millions of times reaches the
    shuffle as one row per version and task.
    """
    rows = keyed_deliveries(raw, cols)
    versions = rows.groupBy(cols.site, cols.time, cols.laeq, cols.lamax, cols.flag).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(cols.site, cols.time).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        cols.site, cols.time, "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def dropped_readings(raw: DataFrame, step_seconds: int = 60, cols: ReadingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every delivered row that does not reach the clean table, with the reason.

    Reasons, first match wins: ``no_time``, ``no_site``, ``superseded`` (another delivery of the key is
    current; each extra copy of an identical row counts once), ``off_grid`` (not the site's first current
    time plus a whole number of grid steps). Rows keep their delivered values.

    Identical copies are counted, not ranked: deliveries collapse into (version, count) rows with a
    map-side partial step, the current version of each key is a maximum over versions, and superseded
    copies are re-emitted from the counts in spread-out pieces. No task ever holds all copies of a key.
    """
    six = [cols.time, cols.site, cols.laeq, cols.lamax, cols.flag, cols.received]
    keyed = F.col(cols.time).isNotNull() & F.col(cols.site).isNotNull()
    unkeyed = raw.where(~keyed).select(
        *six, F.when(F.col(cols.time).isNull(), "no_time").otherwise("no_site").alias("reason")
    )
    versions = raw.where(keyed).groupBy(*six).agg(F.count(F.lit(1)).alias("_copies"))
    rank = F.struct(
        F.col(cols.received),
        as_level(F.col(cols.laeq)),
        as_level(F.col(cols.lamax)),
        F.col(cols.flag),
        F.col(cols.laeq).alias("_raw_laeq"),
        F.col(cols.lamax).alias("_raw_lamax"),
    )
    winners = versions.groupBy(cols.site, cols.time).agg(F.max(rank).alias("_win"))
    joined = versions.join(winners, on=[cols.site, cols.time])
    won = (
        F.col(cols.received).eqNullSafe(F.col(f"_win.{cols.received}"))
        & F.col(cols.flag).eqNullSafe(F.col(f"_win.{cols.flag}"))
        & F.col(cols.laeq).eqNullSafe(F.col("_win._raw_laeq"))
        & F.col(cols.lamax).eqNullSafe(F.col("_win._raw_lamax"))
    )
    tagged = materialize(joined.withColumn("_won", won).withColumn(
        "_superseded", F.when(F.col("_won"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    ))
    extra = explode_range(tagged.where(F.col("_superseded") > 0).select(*six, "_superseded"), "_superseded", "_copy")
    superseded = extra.select(*six, F.lit("superseded").alias("reason"))
    firsts = tagged.groupBy(cols.site).agg(F.min(cols.time).alias("_first"))
    current = tagged.where("_won").select(*six).join(firsts, on=cols.site)
    off = micros_between(F.col("_first"), F.col(cols.time)) % F.lit(step_seconds * 1_000_000) != 0
    off_grid = current.where(off).select(*six, F.lit("off_grid").alias("reason"))
    return unkeyed.unionByName(superseded).unionByName(off_grid)
