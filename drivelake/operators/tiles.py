"""Map tiles: where a fleet drives, how fast, and where it brakes, at every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null
from drivelake.operators.tracks import braking_episodes, positioned

#: Greatest zoom level; a tile is then about 600 m wide at the equator.
MAX_ZOOM = 16
#: Web maps end at this latitude, north and south.
MAX_LATITUDE = 85.0


def tile_of(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the Web Mercator tile that holds a position given in degrees."""
    north = F.radians(lat)
    x = (lon + 180) / 360
    y = (1 - F.log(F.tan(north) + 1 / F.cos(north)) / F.lit(3.141592653589793)) / 2
    return F.floor(x * 2 ** zoom).cast("int"), F.floor(y * 2 ** zoom).cast("int")


def _on_map(positions: DataFrame, zoom: int) -> DataFrame:
    x, y = tile_of(F.col("lat"), F.col("lon"), zoom)
    return positions.where(F.abs("lat") <= MAX_LATITUDE).where("lon >= -180 and lon < 180").withColumns({"x": x, "y": y})


def map_tile_pyramid(gps: DataFrame, can: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Per zoom level from 0 to ``max_zoom`` and tile with a fix: fixes, vehicles, speed, braking.

    Fixes are those of :func:`drivelake.operators.tracks.positioned`; of repeats at one time and
    place the fastest counts. ``speed_mean`` leaves out missing and NaN speeds. ``n_braking``
    counts the braking episodes that began in the tile. Positions off the map are left out.

    Positions are placed once, at the greatest zoom, and summed up per vehicle and tile. The four
    tiles below a tile share its number but for the last bit, so all other levels come from these
    sums, and no fix is copied for them.
    """
    keys = ["zoom", "x", "y"]
    fixes = (positioned(gps).groupBy("vehicle_id", "ts", "lat", "lon")
             .agg(F.max(nan_to_null("speed")).alias("speed")))
    driven = _on_map(fixes, max_zoom).groupBy("x", "y", "vehicle_id").agg(
        F.count("*").alias("n_fixes"), F.count("speed").alias("n_speeds"), F.sum("speed").alias("speeds"))
    braked = _on_map(braking_episodes(can, gps), max_zoom).groupBy("x", "y").agg(F.count("*").alias("n_braking"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
    up = F.lit(max_zoom) - F.col("zoom")
    tiles = (driven.unionByName(braked, allowMissingColumns=True).withColumn("zoom", levels)
             .withColumns({"x": F.call_function("shiftright", F.col("x"), up),
                           "y": F.call_function("shiftright", F.col("y"), up)}))
    # One row per vehicle and tile first, so that vehicles are counted without a set of them.
    vehicles = tiles.groupBy(*keys, "vehicle_id").agg(
        *[F.sum(c).alias(c) for c in ("n_fixes", "n_speeds", "speeds", "n_braking")])
    return (vehicles.groupBy(*keys)
            .agg(F.sum("n_fixes").alias("n_fixes"), F.count("vehicle_id").alias("n_vehicles"),
                 F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("speed_mean"),
                 F.coalesce(F.sum("n_braking"), F.lit(0)).alias("n_braking"))
            .where("n_fixes > 0"))
