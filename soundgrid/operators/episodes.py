"""Episodes of area-wide noise: events that neighbouring sites hear at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundgrid.functions.timebins import MICROS_PER_HOUR, epoch_micros, floor_div
from soundgrid.session import materialize

EARTH_RADIUS_KM = 6371.0
INFINITY = float("inf")


def neighbouring_sites(sites: DataFrame, km: float = 5.0) -> DataFrame:
    """Pairs of different sites at most ``km`` apart over the ground: ``site, other``, each pair in both orders.

    Positions are sorted into cubes of space a little wider than ``km``, so a site is compared only with those in the cubes
    around its own, at the poles and the date line as well. A site without a position has no neighbours.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    edge = 1.001 * km / EARTH_RADIUS_KM
    placed = sites.where(F.abs(lat + lon) < INFINITY).select(
        "site", lat.alias("lat"), lon.alias("lon"), *(F.floor(along / edge).alias(name) for name, along in point.items())
    )
    around = placed.toDF("other", "other_lat", "other_lon", *point)
    for name in point:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    half = F.pow(F.sin((F.col("lat") - F.col("other_lat")) / 2), 2)
    half += F.cos("lat") * F.cos("other_lat") * F.pow(F.sin((F.col("lon") - F.col("other_lon")) / 2), 2)
    near = placed.join(around, list(point)).where(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half)) <= km)
    return near.where("site <> other").select("site", "other").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest value that each linked value reaches: ``node, root``. ``links`` has two columns of one type, in any order.

    Each pass links the larger neighbours of every value, then the smaller ones, to its smallest neighbour. Chains shrink
    by a constant factor each time, and a group never has more links than before.
    """
    first, second = links.columns
    stars = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root")).where("node <> root")
    stars, before = materialize(stars.distinct()), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select("least", F.explode(F.array("node", "root")).alias("node"))
        stars = materialize(smaller.where("node <> least").select("node", F.col("least").alias("root")).distinct())


def _hour(time: str) -> Column:
    return floor_div(epoch_micros(time), MICROS_PER_HOUR)


def shared_episodes(events: DataFrame, sites: DataFrame, km: float = 5.0) -> DataFrame:
    """Each event with the episode it belongs to: ``site, start_time, episode_start, episode_end, n_sites, loudest_site, LAeq_peak``.

    Events of sites at most ``km`` apart that share an instant belong together, directly or through further events. Of two
    such events, the later one starts during the other, so events meet by site and hour of that start.
    """
    spans = events.select("site", "start_time", "end_time", F.explode(F.sequence(_hour("start_time"), _hour("end_time"))).alias("hour"))
    later = events.select(F.col("site").alias("other"), F.col("start_time").alias("other_start"), _hour("start_time").alias("hour"))
    met = spans.join(neighbouring_sites(sites, km), "site").join(later, ["other", "hour"]).where("other_start between start_time and end_time")
    groups = connected(met.select(F.struct("site", "start_time").alias("a"), F.struct(F.col("other").alias("site"), F.col("other_start").alias("start_time")).alias("b")))
    found = events.join(groups.select("node.site", "node.start_time", "root"), ["site", "start_time"], "left")
    found = found.withColumn("episode", F.coalesce("root", F.struct("site", "start_time")))
    episodes = found.groupBy("episode").agg(
        F.min("start_time").alias("episode_start"),
        F.max("end_time").alias("episode_end"),
        F.count_distinct("site").alias("n_sites"),
        F.min(F.struct((-F.col("LAeq_peak")).alias("quietness"), "site")).alias("loudest"),
    )
    return found.select("site", "start_time", "episode").join(episodes, "episode").select(
        "site", "start_time", "episode_start", "episode_end", "n_sites",
        F.col("loudest.site").alias("loudest_site"), (-F.col("loudest.quietness")).alias("LAeq_peak"),
    )
