"""Warehouse sites that bring goods closest to customers.

Sites are zip prefixes.  They are chosen one by one, each time the one that
shortens the way of all orders most, and then moved one by one as long as a
move still pays.  Orders are first counted per prefix, so the work depends on
the number of prefixes alone, which a country's post bounds, not on orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlens.operators.literal import literal_frame
from marketlens.plans.geo import zip_centroids
from marketlens.session import checkpoint_root

#: Prefixes in a block, about; a task compares one block with another.
BLOCK_PREFIXES = 1024
#: A site moves only if that saves this part of the way of all orders.
LEAST_SAVING = 0.005

Site = tuple[str, float, float]


def _on_sphere(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def _metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances of all points of ``a`` from all of ``b``."""
    return 2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip((1 - a @ b.T) / 2, 0, 1)))


def _blocks(places: DataFrame) -> DataFrame:
    """Pairs of blocks: in each row the prefixes of one as sites to try, and
    those of another with their orders."""
    count = max(1, -(-places.count() // BLOCK_PREFIXES))
    block = F.pmod(F.xxhash64("zip"), F.lit(count))
    blocks = places.groupBy(block.alias("block")).agg(
        F.collect_list(F.struct("zip", "lat", "lng", "orders")).alias("places"))
    tried = blocks.select(F.col("places").alias("tried"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    return tried.join(blocks.withColumnRenamed("places", "served"), "block").select("tried", "served")


def _best_step(blocks: DataFrame, sites: list[Site], adding: bool) -> tuple[int, Site, int] | None:
    """The prefix that as one more site, or in place of one, leaves the
    shortest way for all orders: that way in metres, the prefix, and the place
    in ``sites`` that it takes."""
    staying = [sites] if adding else [sites[:i] + sites[i + 1:] for i in range(len(sites))]

    def ways(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tried, served in zip(frame["tried"], frame["served"]):
                tried, served = pd.DataFrame(list(tried)), pd.DataFrame(list(served))
                at = _on_sphere(served["lat"].to_numpy(), served["lng"].to_numpy())
                orders = served["orders"].to_numpy()
                fresh = _metres(_on_sphere(tried["lat"].to_numpy(), tried["lng"].to_numpy()), at)
                for place, others in enumerate(staying):
                    metres = fresh
                    if others:
                        _, lat, lng = map(np.array, zip(*others))
                        metres = np.minimum(fresh, _metres(_on_sphere(lat, lng), at).min(axis=0))
                    # Whole metres add up alike in any order.
                    yield tried[["zip", "lat", "lng"]].assign(
                        place=place, metres=(np.rint(metres).astype(np.int64) * orders).sum(axis=1))

    best = (blocks.mapInPandas(ways, "zip string, lat double, lng double, place int, metres long")
            .where(~F.col("zip").isin([zip_code for zip_code, _, _ in sites]))
            .groupBy("zip", "lat", "lng", "place").agg(F.sum("metres").alias("metres"))
            .agg(F.min(F.struct("metres", "zip", "place", "lat", "lng")).alias("best")).first()["best"])
    return best and (best.metres, (best.zip, best.lat, best.lng), best.place)


def choose_sites(places: DataFrame, count: int) -> list[Site]:
    """``count`` of the ``places`` (``zip``, ``lat``, ``lng``, ``orders``), or
    all if there are fewer, such that moving any single one would shorten the
    way of all orders by half a percent at most."""
    checkpoint_root(places.sparkSession)
    blocks = _blocks(places).checkpoint()
    sites, total = [], 0
    while len(sites) < count and (step := _best_step(blocks, sites, adding=True)):
        total = step[0]
        sites.append(step[1])
    while sites and (step := _best_step(blocks, sites, adding=False)) and step[0] < total * (1 - LEAST_SAVING):
        total = step[0]
        sites[step[2]] = step[1]
    return sites


def warehouse_sites(orders: DataFrame, customers: DataFrame, geolocation: DataFrame, count: int = 5) -> DataFrame:
    """The chosen sites (``site_zip``), the ``orders`` that each is nearest to,
    ties to the smallest prefix, and their mean distance ``mean_km``, NULL
    without orders.  Orders without a purchase time, a customer record or
    coordinates do not count."""
    checkpoint_root(orders.sparkSession)
    per_zip = (orders.where("order_purchase_timestamp is not null").select("customer_id")
               .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")), "customer_id")
               .groupBy("zip").agg(F.count("*").alias("orders")))
    places = (zip_centroids(geolocation).where("lat is not null")
              .select(F.col("zip_code_prefix").alias("zip"), "lat", "lng").join(per_zip, "zip", "left")
              .fillna(0, "orders").checkpoint())
    sites = choose_sites(places, count)
    if not sites:
        return literal_frame(orders.sparkSession, [], "site_zip string, orders long, mean_km double")

    def way(site: Site) -> Column:
        zip_code, lat, lng = site
        return F.struct(haversine_km(F.col("lat"), F.col("lng"), F.lit(lat), F.lit(lng)).alias("km"),
                        F.lit(zip_code).alias("site_zip"))

    served = (places.where("orders > 0").select("orders", F.array_min(F.array(*map(way, sites))).alias("nearest"))
              .groupBy("nearest.site_zip")
              .agg(F.sum("orders").alias("orders"), (F.sum(F.col("nearest.km") * F.col("orders")) / F.sum("orders")).alias("mean_km")))
    chosen = literal_frame(orders.sparkSession, [(zip_code,) for zip_code, _, _ in sites], "site_zip string")
    return chosen.join(served, "site_zip", "left").select(
        "site_zip", F.coalesce("orders", F.lit(0).cast("long")).alias("orders"), "mean_km")
