"""Catchment features from gridded layers and point sites.

Rasters arrive as tiles (horizontal strips of one layer). Cells are exploded
from the tiles with their centre coordinates. The two non-equi joins are
written as bucketed equi-joins so Spark never plans a nested loop:

* radius join: cells are assigned to grid buckets at least as wide as the
  search radius; each facility is replicated to the 3 x 3 buckets around it,
  joined on the bucket key, then filtered by great-circle distance;
* nearest site: sites are bucketed; each facility searches the 3 x 3 buckets
  around it, and buckets double in width until the best candidate is closer
  than the edge of the searched square, which makes it final.

Statistics of a catchment need no pairs: in each row of a raster the cells
within the radius are neighbours, so their sum is the difference of two running
totals. The work then grows with the raster rows near a facility, not with
the cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.operators.joins import broadcast_if_small

EARTH_RADIUS_M = 6_371_008.8
CATCHMENT_RADIUS_M = 3_000.0
#: Facilities that meet a tile together, and those whose raster rows are worked out at once.
SITES_PER_GROUP, SITES_AT_ONCE = 100_000, 1_000
#: A facility, a raster and the date line may lie on either side of each other.
TURNS = (0.0, -360.0, 360.0)

# Layers whose catchment statistic is a sum (counts), and those averaged (shares).
SUMMED_LAYERS = ["births", "pregnancies", "pop"] + [f"popm{a}" for a in range(15, 50, 5)] + [
    f"popf{a}" for a in range(15, 50, 5)
]
AVERAGED_LAYERS = [
    "literacy", "poverty", "anc", "pnc", "sba", "hiv_prev", "hiv_count", "condom", "intercourse", "in_union",
    "circumcision", "partner_away", "partner_men", "partner_women", "sti", "fb",
]
LAYERS = SUMMED_LAYERS + AVERAGED_LAYERS
SEX_AGE_LAYERS = [f"popm{a}" for a in range(15, 50, 5)] + [f"popf{a}" for a in range(15, 50, 5)]
SITE_ATTRIBUTES = ["site_kind", "intensity", "reach"]

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_geocodes(geocodes: DataFrame) -> DataFrame:
    """Facilities whose coordinates are present and parse as decimal numbers."""
    lon, lat = _strip(F.col("lon")), _strip(F.col("lat"))
    usable = (
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & ~F.col("lon").isin("", "Null") & ~F.col("lat").isin("", "Null")
        & lon.rlike(_DECIMAL) & lat.rlike(_DECIMAL)
    )
    return geocodes.filter(usable).select(
        "site_code", "facility_name", "county",
        lon.cast("double").alias("lon"), lat.cast("double").alias("lat"),
    )


def extent(points: DataFrame, pad: float = 1.0) -> DataFrame:
    return points.agg(
        (F.min("lon") - pad).alias("min_lon"), (F.max("lon") + pad).alias("max_lon"),
        (F.min("lat") - pad).alias("min_lat"), (F.max("lat") + pad).alias("max_lat"),
    )


def grid_cells(tiles: DataFrame) -> DataFrame:
    """One row per pixel with its centre; no-data and NaN become null."""
    exploded = tiles.select(
        "tile_id", "layer", "west", "north", "dx", "dy", "width", "nodata",
        F.posexplode("pixels").alias("pixel", "raw"),
    )
    return exploded.select(
        "tile_id",
        F.col("pixel").cast("int"),
        "layer",
        (F.col("west") + (F.col("pixel") % F.col("width") + 0.5) * F.col("dx")).alias("lon"),
        (F.col("north") - (F.floor(F.col("pixel") / F.col("width")) + 0.5) * F.col("dy")).alias("lat"),
        "dx",
        "dy",
        F.when((F.col("raw") != F.col("nodata")) & ~F.isnan("raw"), F.col("raw")).alias("value"),
    )


def tiles_touching(tiles: DataFrame, box: dict) -> DataFrame:
    """Tiles whose strip can hold a cell centre inside ``box`` (parquet-pushable bounds first)."""
    rows = F.ceil(F.size("pixels") / F.col("width"))
    return tiles.filter(
        (F.col("west") <= box["max_lon"]) & (F.col("north") >= box["min_lat"])
    ).filter(
        (F.col("west") + F.col("width") * F.col("dx") >= box["min_lon"])
        & (F.col("north") - rows * F.col("dy") <= box["max_lat"])
    )


def crop(cells: DataFrame, box: dict) -> DataFrame:
    return cells.filter(
        F.col("lon").between(box["min_lon"], box["max_lon"]) & F.col("lat").between(box["min_lat"], box["max_lat"])
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cell_sizes(tiles: DataFrame) -> dict[str, tuple[float, float]]:
    """Widest and highest cell of each layer, read from the tiles or cells."""
    rows = tiles.groupBy("layer").agg(F.max("dx").alias("dx"), F.max("dy").alias("dy")).collect()
    return {r["layer"]: (r["dx"], r["dy"]) for r in rows}


def catchment_candidates(
    facilities: DataFrame,
    cells: DataFrame,
    sizes: dict[str, tuple[float, float]],
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """(facility, cell) pairs ``within`` the radius, and those of a cell that contains the facility without being so near.

    The globe is cut into rows of equal height, and each row into buckets as
    wide as the search circle and half a cell need to be at its latitude. So a
    facility finds its cells in 3 x 3 buckets; those of a row close in a ring,
    and a row near a pole is one bucket.
    """
    r_lat = math.degrees(radius_m / EARTH_RADIUS_M)
    layers = [(layer, max(r_lat, dy / 2), dx / 2) for layer, (dx, dy) in sorted(sizes.items())]
    layer_table = facilities.sparkSession.createDataFrame(layers, "layer string, height double, half_width double")
    per_layer = [F.struct(F.lit(layer).alias("layer"), F.lit(h).alias("height"), F.lit(w).alias("half_width")) for layer, h, w in layers]
    every_layer = F.array(*per_layer).cast("array<struct<layer:string,height:double,half_width:double>>")

    def row(lat: Column) -> Column:
        return F.floor(lat / F.col("height")).cast("bigint")

    def buckets(row: Column) -> Column:
        """Number of buckets in a row, by the circle around the most poleward facility that may look into it."""
        lat = (F.greatest(F.abs(row), F.abs(row + 1)) + 1) * F.col("height")
        reach = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.lit(r_lat))) / F.cos(F.radians(lat)))))
        return F.when(lat + r_lat < 89.9, F.floor(360 / (F.greatest(reach, F.col("half_width")) * 1.000001))).otherwise(1).cast("bigint")

    def bucket(lon: Column, n: Column) -> Column:
        return F.least(F.floor(F.pmod(lon + 180, F.lit(360.0)) / 360 * n).cast("bigint"), n - 1)

    bucketed_cells = cells.join(F.broadcast(layer_table), "layer").withColumn("by", row(F.col("lat"))).withColumn(
        "bx", bucket(F.col("lon"), buckets(F.col("by")))).drop("height", "half_width")
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    probes = facilities.select("site_code", F.col("lon").alias("f_lon"), F.col("lat").alias("f_lat"), F.inline(every_layer))
    probes = probes.withColumn("by", F.explode(F.transform(around, lambda k: row(F.col("f_lat")) + k))).withColumn("n", buckets(F.col("by")))
    probes = probes.withColumn("bx", F.explode(F.array_distinct(F.transform(
        around, lambda k: F.pmod(bucket(F.col("f_lon"), F.col("n")) + k, F.col("n")))))).drop("height", "half_width", "n")
    # Edges are worked out once per row of either side: the JVM compiles the join's loop only while its code is short.
    edges = {"west": F.col("lon") - F.col("dx") / 2, "east": F.col("lon") + F.col("dx") / 2,
             "south": F.col("lat") - F.col("dy") / 2, "north": F.col("lat") + F.col("dy") / 2}
    probes = probes.withColumns({"f_lon_west": F.col("f_lon") - 360, "f_lon_east": F.col("f_lon") + 360})
    cand = bucketed_cells.withColumns(edges).drop("dx", "dy").join(broadcast_if_small(probes), ["layer", "bx", "by"], "inner")

    def spans_lon(lon: str) -> Column:
        return (F.col(lon) >= F.col("west")) & (F.col(lon) < F.col("east"))

    contains = (
        (spans_lon("f_lon") | spans_lon("f_lon_west") | spans_lon("f_lon_east"))
        & (F.col("f_lat") > F.col("south")) & (F.col("f_lat") <= F.col("north"))
    )
    cand = cand.withColumn("distance_m", haversine_m(F.col("f_lon"), F.col("f_lat"), F.col("lon"), F.col("lat")))
    within = F.col("distance_m") <= F.lit(radius_m)
    return cand.filter(within | contains).select("site_code", "tile_id", "pixel", "layer", "value", "distance_m", within.alias("within"))


def catchment_pairs(
    facilities: DataFrame,
    cells: DataFrame,
    sizes: dict[str, tuple[float, float]],
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """(facility, cell) pairs within ``radius_m``; else the one cell containing the facility."""
    cand = catchment_candidates(facilities, cells, sizes, radius_m)
    any_within = F.max("within").over(Window.partitionBy("site_code", "layer"))
    return cand.withColumn("_any_within", any_within).filter(F.col("within") | ~F.col("_any_within")).drop("within", "_any_within")


def zonal_stats(facilities: DataFrame, pairs: DataFrame, summed: Sequence[str] = SUMMED_LAYERS, averaged: Sequence[str] = AVERAGED_LAYERS) -> DataFrame:
    """Per facility and layer: sum (0 when empty) or mean (null when empty) of non-null values.

    ``pairs`` may be candidates: where any are ``within`` the radius, only those
    count. Each kind is summed where the pairs are made, so that none is moved.
    """
    within = F.col("within") if "within" in pairs.columns else F.lit(True)
    kinds = pairs.groupBy("site_code", "layer", within.alias("within")).agg(
        F.sum("value").alias("_sum"), F.avg("value").alias("_mean"), F.count("value").alias("cells")
    )
    return _layer_stats(facilities, kinds, summed, averaged)


def _layer_stats(facilities: DataFrame, kinds: DataFrame, summed: Sequence[str], averaged: Sequence[str]) -> DataFrame:
    """One row per facility and layer, from the totals of the cells ``within`` the radius or else of the cell around the facility."""
    agg = kinds.groupBy("site_code", "layer").agg(F.max_by(F.struct("_sum", "_mean", "cells"), "within").alias("k")).select("site_code", "layer", "k.*")
    layers = F.array(*[F.struct(F.lit(l).alias("layer"), F.lit("sum" if l in summed else "mean").alias("stat"))
                       for l in list(summed) + list(averaged)])
    grid = facilities.select("site_code", F.explode(layers).alias("l")).select("site_code", "l.layer", "l.stat")
    joined = grid.join(agg, ["site_code", "layer"], "left")
    return joined.select(
        "site_code", "layer", "stat",
        F.when(F.col("stat") == "sum", F.coalesce(F.col("_sum"), F.lit(0.0))).otherwise(F.col("_mean")).alias("value"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
    )


def tile_totals(facilities: DataFrame, tiles: DataFrame, radius_m: float = CATCHMENT_RADIUS_M) -> DataFrame:
    """Per facility, tile and kind of cell (``within`` the radius, or only around the facility): ``total`` and number of non-null ``cells``.

    Facilities are gathered in bands of latitude. A tile meets the bands that it
    can reach, each with the raster rows that matter there.
    """
    reach = math.degrees(radius_m / EARTH_RADIUS_M)
    height = 2 * reach
    groups = 1 + facilities.count() // SITES_PER_GROUP
    near = facilities.groupBy(F.floor(F.col("lat") / height).alias("band"), F.pmod(F.hash("site_code"), F.lit(groups)).alias("part")).agg(
        F.collect_list(F.struct("site_code", F.col("lon").alias("f_lon"), F.col("lat").alias("f_lat"))).alias("near")
    ).select("band", "near.site_code", "near.f_lon", "near.f_lat")

    rows = F.ceil(F.size("pixels") / F.col("width"))
    bands = F.sequence(F.floor((F.col("north") - rows * F.col("dy") - reach) / height), F.floor((F.col("north") + reach) / height))
    first = F.greatest(F.lit(0), F.floor((F.col("north") - (F.col("band") + 1) * height - reach) / F.col("dy")) - 1)
    last = F.least(rows, F.ceil((F.col("north") - F.col("band") * height + reach) / F.col("dy")) + 1)
    strips = tiles.filter(F.size("pixels") > 0).withColumn("band", F.explode(bands)).withColumns({"first": first, "last": last}).filter("first < last")
    strips = strips.select("band", "layer", "west", "north", "dx", "dy", "width", "nodata", "first", F.slice(
        "pixels", (F.col("first") * F.col("width") + 1).cast("int"), ((F.col("last") - F.col("first")) * F.col("width")).cast("int")).alias("pixels"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for strip in batch.itertuples():
                for at in range(0, len(strip.site_code), SITES_AT_ONCE):
                    yield _strip_totals(strip, slice(at, at + SITES_AT_ONCE), radius_m)

    site = facilities.schema["site_code"].dataType.simpleString()
    return strips.join(broadcast_if_small(near), "band").mapInPandas(run, f"site_code {site}, layer string, within boolean, total double, cells bigint")


def _strip_totals(strip, part: slice, radius_m: float) -> pd.DataFrame:
    """Totals of some raster rows for the facilities in ``part`` of those that come with them."""
    sites, lon, lat = (np.asarray(v[part]) for v in (strip.site_code, strip.f_lon, strip.f_lat))
    width, pixels = strip.width, np.asarray(strip.pixels, dtype=float)
    rows = -(-len(pixels) // width)
    values = np.full(rows * width, np.nan)
    values[: len(pixels)] = np.where(pixels == strip.nodata, np.nan, pixels)
    values = values.reshape(rows, width)
    length = np.minimum(width, len(pixels) - np.arange(rows) * width)
    row = np.arange(rows)
    centre = strip.north - (strip.first + row + 0.5) * strip.dy

    # Half the width of the circle on each raster row, in degrees; ``room`` is negative where they do not meet.
    room = math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2 - np.sin(np.radians(centre - lat[:, None]) / 2) ** 2
    narrowing = np.maximum(np.cos(np.radians(lat))[:, None] * np.cos(np.radians(centre)), 1e-300)
    half = np.degrees(2 * np.arcsin(np.sqrt(np.clip(room / narrowing, 0, 1))))
    spans = []
    for turn in TURNS:
        x = (lon + turn - strip.west)[:, None]
        low, high = np.ceil((x - half) / strip.dx - 0.5), np.floor((x + half) / strip.dx - 0.5) + 1
        whole = room >= narrowing  # around a pole: the row counts once
        low, high = np.where(whole, 0, low), np.where(whole, width if turn == 0 else 0, high)
        low = np.clip(low, 0, length).astype(int)
        high = np.where(room >= 0, np.clip(high, low, length), low).astype(int)
        if (high > low).any():
            spans.append((low, high))

    def inside(cells: np.ndarray, kind: type = int) -> np.ndarray:
        running = np.zeros((rows, width + 1), dtype=kind)
        np.cumsum(cells, axis=1, out=running[:, 1:])
        return sum(((running[row, high] - running[row, low]).sum(axis=1) for low, high in spans), np.zeros(len(sites), dtype=kind))

    # Extended precision, so that a difference of totals is as exact as a sum of the cells.
    total = inside(np.where(np.isfinite(values), values, 0.0), np.longdouble).astype(float)
    cells = inside(~np.isnan(values))
    for endless in (np.inf, -np.inf):
        if (values == endless).any():
            total = np.where(inside(values == endless) > 0, total + endless, total)
    met = sum(((high - low).sum(axis=1) for low, high in spans), np.zeros(len(sites))) > 0
    found = [pd.DataFrame({"site_code": sites[met], "within": True, "total": total[met], "cells": cells[met]})]

    # The cell around a facility counts where no centre is near; its edges are worked out from its centre.
    sites, lon, lat = sites[~met], lon[~met], lat[~met]
    around = {}
    for turn, i, j in product(TURNS, (-1, 0, 1), (-1, 0, 1)):
        r = np.floor((strip.north - lat) / strip.dy).astype(int) - strip.first + i
        c = np.floor((lon + turn - strip.west) / strip.dx).astype(int) + j
        y, x = strip.north - (strip.first + r + 0.5) * strip.dy, strip.west + (c + 0.5) * strip.dx
        hit = (r >= 0) & (r < rows) & (c >= 0) & (lat > y - strip.dy / 2) & (lat <= y + strip.dy / 2)
        hit &= (lon + turn >= x - strip.dx / 2) & (lon + turn < x + strip.dx / 2)
        around |= {(k, r[k], c[k]): values[r[k], c[k]] for k in np.flatnonzero(hit) if c[k] < length[r[k]]}
    value = np.array(list(around.values()), dtype=float)
    found.append(pd.DataFrame({"site_code": sites[[k for k, _, _ in around]], "within": False, "total": value, "cells": (~np.isnan(value)).astype(int)}))
    out = pd.concat([f for f in found if len(f)] or found[:1])
    return out.assign(layer=strip.layer, total=out["total"].where(out["cells"] > 0), cells=out["cells"].astype("int64"))


def catchment_stats(facilities: DataFrame, tiles: DataFrame, radius_m: float = CATCHMENT_RADIUS_M,
                    summed: Sequence[str] = SUMMED_LAYERS, averaged: Sequence[str] = AVERAGED_LAYERS) -> DataFrame:
    """The statistics that ``zonal_stats`` gives for all catchment pairs, straight from the tiles."""
    kinds = tile_totals(facilities, tiles, radius_m).groupBy("site_code", "layer", "within").agg(F.sum("total").alias("_sum"), F.sum("cells").alias("cells"))
    kinds = kinds.withColumn("_mean", F.when(F.col("cells") > 0, F.col("_sum") / F.col("cells")))
    return _layer_stats(facilities, kinds, summed, averaged)


def widen_layers(stats: DataFrame, layers: Sequence[str] = LAYERS) -> DataFrame:
    return stats.groupBy("site_code").pivot("layer", list(layers)).agg(F.first("value"))


def nearest_sites(facilities: DataFrame, sites: DataFrame, attributes: Sequence[str] = SITE_ATTRIBUTES) -> DataFrame:
    """Nearest site by planar distance in degrees, ties to the lowest ``site_id``; no distance cap."""
    spark = facilities.sparkSession
    box = sites.agg(
        F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1"),
        F.count("*").alias("n"),
    ).first()
    out_schema = "site_code bigint, site_id bigint, " + ", ".join(
        f"{a} {dict(sites.dtypes)[a]}" for a in attributes) + ", distance_deg double"
    fac = facilities.select("site_code", F.col("lon").alias("f_lon"), F.col("lat").alias("f_lat"))
    if box["n"] == 0:
        empty = spark.createDataFrame([], out_schema)
        return fac.select("site_code", *[F.lit(None).cast(t).alias(c) for c, t in empty.dtypes if c != "site_code"])
    width = max(box["x1"] - box["x0"], box["y1"] - box["y0"], 1e-9)
    g = max(width / max(math.sqrt(box["n"] / 4.0), 1.0), 1e-9)
    sites = materialize(sites.select("site_id", *attributes, F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")))
    away = F.greatest(F.lit(0.0), box["x0"] - F.col("f_lon"), F.col("f_lon") - box["x1"], box["y0"] - F.col("f_lat"), F.col("f_lat") - box["y1"])
    pending = materialize(fac.withColumn("_away", away))
    around = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    results = []
    while True:
        place = {"bx": F.floor(F.col("s_lon") / g), "by": F.floor(F.col("s_lat") / g)}
        own_x, own_y = F.floor(F.col("f_lon") / g), F.floor(F.col("f_lat") / g)
        # A facility outside the sites' extent waits until a bucket spans the distance to it.
        probes = pending.filter(F.col("_away") <= g).withColumn("o", F.explode(around)).select(
            "site_code", "f_lon", "f_lat", (own_x + F.col("o.x")).alias("bx"), (own_y + F.col("o.y")).alias("by"))
        near = sites.withColumns(place).join(broadcast_if_small(probes), ["bx", "by"]).withColumn(
            "distance_deg", F.sqrt(F.pow(F.col("f_lon") - F.col("s_lon"), 2) + F.pow(F.col("f_lat") - F.col("s_lat"), 2)))
        best = near.groupBy("site_code").agg(F.min(F.struct("distance_deg", "site_id", *attributes)).alias("b"))
        edge = F.least(F.col("f_lon") - (own_x - 1) * g, (own_x + 2) * g - F.col("f_lon"),
                       F.col("f_lat") - (own_y - 1) * g, (own_y + 2) * g - F.col("f_lat"))
        judged = materialize(pending.join(best, "site_code", "left").withColumn("_final", F.coalesce(F.col("b.distance_deg") < edge, F.lit(False))))
        results.append(judged.filter("_final").select("site_code", "b.site_id", *[f"b.{a}" for a in attributes], "b.distance_deg"))
        pending = judged.filter("not _final").select(pending.columns)
        if pending.isEmpty():
            break
        g *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def population_shares(features: DataFrame, groups: Sequence[str] = SEX_AGE_LAYERS, total: str = "pop") -> DataFrame:
    """Sex-age counts over total population, long form; null when the total is 0 or null."""
    pairs = F.array(*[
        F.struct(F.lit(g).alias("group_name"),
                 F.when(F.col(total) != 0, F.col(g) / F.col(total)).alias("share"))
        for g in groups
    ])
    return features.select("site_code", F.explode(pairs).alias("p")).select("site_code", "p.group_name", "p.share")
