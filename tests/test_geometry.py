"""Geometry parsing and predicates against plain-Python computations."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from tessera.functions import geometry as geo
from tessera.operators import spatial

# Hand-made shapes: a concave "L", a square with a square hole, a two-part
# multipolygon, and an unclosed ring.
L_SHAPE = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 1], [1, 1], [1, 4], [0, 4], [0, 0]]]}
HOLED = {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
                                            [[3, 3], [7, 3], [7, 7], [3, 7], [3, 3]]]}
MULTI = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]],
                                                 [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]]]}
OPEN = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}


def _parsed(spark, shapes):
    rows = [(i, None if s is None else (s if isinstance(s, str) else json.dumps(s))) for i, s in enumerate(shapes)]
    df = spark.createDataFrame(rows, "id int, g string")
    return geo.with_parsed_geojson(df, "g", "g").orderBy("id")


def test_parse_types_and_bad_json(spark):
    rows = _parsed(spark, [L_SHAPE, MULTI, {"type": "Point", "coordinates": [1.5, 2.5]}, "{not json", None,
                           {"type": "Polygon", "coordinates": [[[1], [2, 3]]]}]).collect()
    assert [r["g_type"] for r in rows] == ["Polygon", "MultiPolygon", "Point", None, None, "Polygon"]
    assert rows[0]["g_parts"] is not None and len(rows[1]["g_parts"]) == 2
    assert rows[2]["g_parts"][0][0][0]["x"] == 1.5
    assert rows[3]["g_parts"] is None and rows[5]["g_parts"] is None


def test_rings_closed_and_counts(spark):
    df = _parsed(spark, [L_SHAPE, HOLED, OPEN])
    got = df.select(geo.rings_closed("g_parts").alias("c"), geo.ring_count("g_parts").alias("r"),
                    geo.vertex_count("g_parts").alias("v")).collect()
    assert [(r["c"], r["r"], r["v"]) for r in got] == [(True, 1, 7), (True, 2, 10), (False, 1, 4)]


@pytest.mark.parametrize("shape", [L_SHAPE, HOLED, MULTI])
def test_point_in_polygon_matches_python(spark, shape):
    parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
    pts = [(x + 0.5, y + 0.5) for x in range(-1, 11) for y in range(-1, 11)]
    df = _parsed(spark, [shape]).withColumn("e", geo.edges("g_parts")).withColumn("n", F.size("g_parts"))
    df = df.crossJoin(spark.createDataFrame(pts, "px double, py double"))
    got = {(r["px"], r["py"]): r["inside"] for r in
           df.select("px", "py", geo.point_in_edges("px", "py", "e", "n").alias("inside")).collect()}
    for p in pts:
        assert got[p] == brute.inside(p[0], p[1], parts), p


def test_rectangle_meets_polygon(spark):
    df = _parsed(spark, [HOLED]).withColumn("e", geo.edges("g_parts")).withColumn("n", F.size("g_parts"))
    rects = [
        (4.0, 4.0, 6.0, 6.0, False),     # wholly inside the hole
        (2.0, 2.0, 4.0, 4.0, True),      # straddles the hole's edge
        (10.0, 2.0, 12.0, 3.0, True),    # touches the outer edge
        (11.0, 11.0, 12.0, 12.0, False),  # outside
        (-5.0, -5.0, 20.0, 20.0, True),  # contains the polygon
        (0.5, 0.5, 1.0, 1.0, True),      # inside the ring area
    ]
    r = spark.createDataFrame(rects, "a double, b double, c double, d double, want boolean")
    got = df.crossJoin(r).select("want", geo.geometry_meets_rect("e", "n", "a", "b", "c", "d").alias("got")).collect()
    assert [x["got"] for x in got] == [x["want"] for x in got]


def test_geometries_meet(spark):
    shapes = [L_SHAPE, {"type": "Point", "coordinates": [0.5, 3.5]}, {"type": "Point", "coordinates": [2, 2]},
              {"type": "Point", "coordinates": [4, 0.5]},
              {"type": "Polygon", "coordinates": [[[2, 2], [3, 2], [3, 3], [2, 3], [2, 2]]]},
              {"type": "Polygon", "coordinates": [[[-1, -1], [5, -1], [5, 5], [-1, 5], [-1, -1]]]}]
    df = _parsed(spark, shapes).withColumn("e", geo.edges("g_parts")).withColumn("n", F.size("g_parts"))
    a = df.filter("id = 0").select(F.col("e").alias("ea"), F.col("n").alias("na"))
    b = df.filter("id > 0").select("id", F.col("e").alias("eb"), F.col("n").alias("nb"))
    got = {r["id"]: r["m"] for r in a.crossJoin(b).select("id", geo.geometries_meet("ea", "na", "eb", "nb").alias("m")).collect()}
    # inside, outside the L's notch, on the boundary, outside polygon, containing
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_centroid(spark):
    sq = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    cw = {"type": "Polygon", "coordinates": [[[0, 0], [0, 2], [2, 2], [2, 0], [0, 0]]]}
    rows = _parsed(spark, [sq, cw, HOLED, {"type": "Point", "coordinates": [3, 4]}, L_SHAPE]) \
        .select(geo.centroid("g_parts").alias("c")).collect()
    assert (rows[0]["c"]["x"], rows[0]["c"]["y"]) == pytest.approx((1.0, 1.0))
    assert (rows[1]["c"]["x"], rows[1]["c"]["y"]) == pytest.approx((1.0, 1.0))
    assert (rows[2]["c"]["x"], rows[2]["c"]["y"]) == pytest.approx((5.0, 5.0))
    assert (rows[3]["c"]["x"], rows[3]["c"]["y"]) == pytest.approx((3.0, 4.0))
    # L of a 4x1 bar and a 1x3 bar: area 7, centroid ((2*4 + 0.5*3)/7, (0.5*4 + 2.5*3)/7)
    assert (rows[4]["c"]["x"], rows[4]["c"]["y"]) == pytest.approx((9.5 / 7, 9.5 / 7))


def test_scanline_cells_match_cell_tests(spark):
    # A 10 x 10 window of unit cells with the holed square scaled into it.
    shape = {"type": "Polygon", "coordinates": [[[0.2, 0.3], [9.1, 0.7], [8.7, 9.6], [0.4, 8.8], [0.2, 0.3]],
                                                [[3.3, 3.1], [6.6, 3.4], [6.2, 6.9], [3.5, 6.1], [3.3, 3.1]]]}
    df = _parsed(spark, [shape]).select(
        geo.edges("g_parts").alias("edges"), F.size("g_parts").alias("nparts"), geo.bbox("g_parts").alias("fb"),
        F.expr("named_struct('xmin', 0.0D, 'ymin', 0.0D, 'xmax', 10.0D, 'ymax', 10.0D)").alias("ext"),
        F.lit(10).alias("cols"), F.lit(10).alias("rows"))
    cells = df.select(spatial.inside_cells("edges", "nparts", "fb", "ext", "cols", "rows").alias("c")).first()["c"]
    got = {(c["column_index"], c["row_index"]) for c in cells}
    parts = [shape["coordinates"]]
    want = {(c, r) for r in range(10) for c in range(10) if brute.inside(c + 0.5, 10 - (r + 0.5), parts)}
    assert got == want and len(cells) == len(got)


def test_grid_join_equals_all_pairs(spark):
    import random

    rnd = random.Random(7)

    def box(i):
        x, y = rnd.uniform(0, 1), rnd.uniform(0, 1)
        return (i, x, y, x + rnd.uniform(0, 0.1), y + rnd.uniform(0, 0.1))

    left = spark.createDataFrame([box(i) for i in range(60)], "lid int, a double, b double, c double, d double") \
        .select("lid", F.struct(F.col("a").alias("xmin"), F.col("b").alias("ymin"), F.col("c").alias("xmax"),
                                F.col("d").alias("ymax")).alias("lb"))
    right = spark.createDataFrame([box(i) for i in range(50)], "rid int, a double, b double, c double, d double") \
        .select("rid", F.struct(F.col("a").alias("xmin"), F.col("b").alias("ymin"), F.col("c").alias("xmax"),
                                F.col("d").alias("ymax")).alias("rb"))
    got = {(r["lid"], r["rid"]) for r in spatial.bbox_candidates(left, right, "lb", "rb", 0.05).select("lid", "rid").collect()}
    L = {r["lid"]: r["lb"] for r in left.collect()}
    R = {r["rid"]: r["rb"] for r in right.collect()}
    want = {(i, j) for i, a in L.items() for j, b in R.items()
            if a["xmin"] <= b["xmax"] and b["xmin"] <= a["xmax"] and a["ymin"] <= b["ymax"] and b["ymin"] <= a["ymax"]}
    assert got == want
