"""Bucketed spatial joins against brute force over every pair."""

from __future__ import annotations

import math

import pytest

from screenwise.operators import spatial as G


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * G.EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


FACILITIES = [(1, 34.50, -0.50), (2, 34.52, -0.51), (3, 35.00, 0.20), (4, 34.5005, -0.4995)]
FAR = [(5, 0.0, 0.0), (6, 64.0, -40.0)]


def _cells():
    rows, pid = [], 0
    for layer, step in (("pop", 0.01), ("poverty", 0.04)):
        for i in range(60):
            for j in range(30):
                lon = 34.3 + (i + 0.5) * step
                lat = -0.8 + (j + 0.5) * step
                rows.append((layer, 1, pid, lon, lat, step, step, float(i * 100 + j)))
                pid += 1
    return rows


def _pairs(spark, facilities, cells):
    fac = spark.createDataFrame(facilities, "site_code long, lon double, lat double")
    cdf = spark.createDataFrame(cells, "layer string, tile_id long, pixel int, lon double, lat double, dx double, dy double, value double")
    rows = G.catchment_pairs(fac, cdf, G.cell_sizes(cdf)).collect()
    got = {(r["site_code"], r["layer"], r["pixel"]) for r in rows}
    assert len(got) == len(rows)
    return got


def _brute_force(facilities, cells):
    want = set()
    for sc, flon, flat in facilities:
        for layer in {c[0] for c in cells}:
            inside = [c for c in cells if c[0] == layer and _hav(flon, flat, c[3], c[4]) <= G.CATCHMENT_RADIUS_M]
            if not inside:
                inside = [c for c in cells if c[0] == layer and any(c[3] - c[5] / 2 <= flon + turn < c[3] + c[5] / 2 for turn in (-360, 0, 360))
                          and c[4] - c[6] / 2 < flat <= c[4] + c[6] / 2]
            want |= {(sc, layer, c[2]) for c in inside}
    return want


def test_radius_pairs_match_brute_force(spark):
    assert _pairs(spark, FACILITIES, _cells()) == _brute_force(FACILITIES, _cells())


def test_radius_pairs_near_a_pole_and_across_the_date_line(spark):
    facilities = [(1, 179.995, 10.0), (2, -179.99, 10.01), (3, 40.0, 89.97), (4, -140.0, 89.99), (5, 179.9, -84.0), (6, 20.0, 0.0), (7, 180.0, 70.0)]
    places = [(lon, lat) for lat in (10.0, 10.015, 70.0, 70.01, -84.0, -84.01, 0.01) for lon in (179.9, 179.97, 179.99, -180.0, -179.99, -179.96, -179.8, 20.0, 20.02)]
    places += [(float(lon), lat) for lat in (89.95, 89.98, 89.995) for lon in range(-180, 180, 15)]
    cells = [("pop", 1, i, lon, lat, 0.01, 0.01, 1.0) for i, (lon, lat) in enumerate(places)] + [("coarse", 1, 999, -179.9, 10.0, 0.4, 0.4, 1.0)]
    want = _brute_force(facilities, cells)
    assert len(want) > 60 and {(1, "coarse", 999), (2, "coarse", 999)} <= want
    assert _pairs(spark, facilities, cells) == want


def test_statistics_of_candidates_equal_those_of_the_chosen_pairs(spark):
    """Cells that only contain a facility count where none is within the radius, and candidates are summed without a window over them."""
    fac = spark.createDataFrame(FACILITIES, "site_code long, lon double, lat double")
    # Coarse cells: some facilities lie in one whose centre is too far away.
    coarse = [("sti", 2, i * 20 + j, 34.0 + (i + 0.5) * 0.1, -1.0 + (j + 0.5) * 0.1, 0.1, 0.1, float(i + j)) for i in range(20) for j in range(20)]
    cells = spark.createDataFrame(_cells() + coarse, "layer string, tile_id long, pixel int, lon double, lat double, dx double, dy double, value double")
    stats = G.zonal_stats(fac, G.catchment_candidates(fac, cells, G.cell_sizes(cells)))
    got = {(r["site_code"], r["layer"]): (r["value"], r["cells"]) for r in stats.collect()}
    assert "Window" not in stats._jdf.queryExecution().optimizedPlan().toString()
    inside = _brute_force(FACILITIES, _cells() + coarse)
    value = {(c[0], c[2]): c[7] for c in _cells() + coarse}
    for site, *_ in FACILITIES:
        for layer in ("pop", "poverty", "sti"):
            own = [value[layer, pixel] for s, named, pixel in inside if (s, named) == (site, layer)]
            want = sum(own) if layer == "pop" else sum(own) / len(own) if own else None
            assert got[site, layer][1] == len(own) and got[site, layer][0] == (want if want is None else pytest.approx(want))


def test_nearest_site_matches_brute_force(spark):
    fac = spark.createDataFrame(FACILITIES + FAR, "site_code long, lon double, lat double")
    sites = [(i, 34.0 + (i * 37 % 100) / 50.0, -1.0 + (i * 61 % 100) / 60.0, "bar", float(i), i % 7) for i in range(1, 80)]
    sdf = spark.createDataFrame(sites, "site_id long, lon double, lat double, site_kind string, intensity double, reach int")
    got = {r["site_code"]: r["site_id"] for r in G.nearest_sites(fac, sdf).collect()}
    for sc, flon, flat in FACILITIES + FAR:
        best = min(sites, key=lambda s: ((s[1] - flon) ** 2 + (s[2] - flat) ** 2, s[0]))
        assert got[sc] == best[0]


def test_statistics_from_tiles_equal_those_of_all_pairs(spark):
    """Fine, coarse, cut-off and missing cells, a pole, the date line and a facility that no tile reaches."""
    def tile(i, layer, west, north, step, width, pixels):
        return i, layer, west, north, step, step, width, -1.0, [float(p * 37 % 101 - (p % 5 == 0) * (p * 37 % 101 + 1)) for p in range(pixels)]

    tiles = [tile(1, "pop", 34.3, 0.0, 0.004, 200, 25_000), tile(2, "pop", 34.3, -0.5, 0.004, 200, 8_150), tile(3, "sti", 33.0, 1.0, 0.3, 10, 60),
             tile(4, "pop", 179.9, 10.1, 0.01, 20, 400), tile(5, "poverty", -180.0, 90.0, 0.5, 720, 1_440), tile(6, "births", -180.0, 89.999, 0.01, 900, 9_000)]
    tiles[2][-1][7] = math.nan
    tiles[0][-1][:3] = [math.inf] * 3
    places = FACILITIES + FAR + [(7, -179.995, 10.0), (8, 40.0, 89.97), (9, 34.301, -0.001), (10, -179.0, 89.95), (11, 34.9, -0.5)]
    fac = spark.createDataFrame(places, "site_code long, lon double, lat double")
    tdf = spark.createDataFrame(tiles, "tile_id long, layer string, west double, north double, dx double, dy double, width int, nodata double, pixels array<double>")
    cells = G.grid_cells(tdf)
    want = {(r["site_code"], r["layer"]): r for r in G.zonal_stats(fac, G.catchment_pairs(fac, cells, G.cell_sizes(cells))).collect()}
    stats = G.catchment_stats(fac, tdf)
    got = {(r["site_code"], r["layer"]): r for r in stats.collect()}
    assert got.keys() == want.keys() and sum(r["cells"] > 0 for r in want.values()) > 10 and want[9, "pop"]["value"] == math.inf
    for key, row in want.items():
        assert (got[key]["stat"], got[key]["cells"]) == (row["stat"], row["cells"]), key
        assert got[key]["value"] == (None if row["value"] is None else pytest.approx(row["value"])), key
    # A tile gives each facility a few totals, however many cells are near.
    assert G.tile_totals(fac, tdf).filter("site_code = 1 and layer = 'pop'").count() <= 6 < want[1, "pop"]["cells"]
