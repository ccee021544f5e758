"""Tile expressions, explode and assemble on hand-made tiles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions import tiles as tf
from tessera.operators import windows as win

TILE = "struct<cols:int,rows:int,cell_type:string,nodata:double,cells:array<int>>"
DTILE = "struct<cols:int,rows:int,cell_type:string,nodata:double,cells:array<double>>"


def _tiles(spark, rows, schema=TILE):
    return spark.createDataFrame(rows, f"id int, t {schema}")


def test_sum_max_on_odd_tiles(spark):
    rows = [
        (1, (2, 2, "uint16", 0.0, [0, 0, 0, 0])),        # all NoData
        (2, (2, 1, "uint16", None, [0, 0])),             # zeros are values without a sentinel
        (3, (1, 1, "uint16", 0.0, [7])),                 # 1x1
        (4, None),                                       # NULL tile
        (5, (3, 1, "uint16", 65535.0, [65535, 3, 4])),
    ]
    got = _tiles(spark, rows).select("id", tf.tile_sum("t").alias("s"), tf.tile_max("t").alias("m")).orderBy("id").collect()
    assert [(r["s"], r["m"]) for r in got] == [(0, None), (0, 0), (7, 7), (None, None), (7, 4)]


def test_nan_cells_are_nodata(spark):
    df = _tiles(spark, [(1, (3, 1, "float64", None, [float("nan"), 2.5, 1.0]))], DTILE)
    r = df.select(tf.tile_max("t").alias("m"), tf.valid_count(tf.cell_values("t")).alias("n")).first()
    assert r["m"] == 2.5 and r["n"] == 2


def test_convert_to_uint8(spark):
    df = spark.createDataFrame([([-1.0, 0.0, 1.0, 255.0, 256.0, 1.9, None],)], "v array<double>")
    got = df.select(tf.convert_cells(F.col("v"), "uint8").alias("c")).first()["c"]
    assert got == [None, 0, 1, 255, None, 1, None]


def test_clamp_keeps_nodata(spark):
    df = spark.createDataFrame([([100, None, 5000, 300],)], "v array<int>")
    assert df.select(tf.clamp_cells(F.col("v"), 200, 4000).alias("c")).first()["c"] == [200, None, 4000, 300]


def test_is_in_and_with_nodata(spark):
    df = _tiles(spark, [(1, (3, 1, "uint8", None, [0, 4, 9]))])
    mask = df.select(tf.tile_is_in("t", tf.CLOUD_CODES).alias("m")).first()["m"]
    assert mask == [1.0, 0.0, 1.0]
    nd = df.select(tf.with_nodata(F.transform(tf.tile_is_in("t", tf.CLOUD_CODES), lambda x: x.cast("int")), 1).alias("m"))
    assert nd.first()["m"] == [None, 0, None]


def test_explode_assemble_round_trip_with_gaps(spark):
    # A 5x3 edge window and a 2x2 window; some cells removed before assembly.
    rows = [(1, 0, 0, (5, 3, "uint16", 0.0, list(range(1, 16)))), (1, 1, 0, (2, 2, "uint16", 0.0, [9, 0, 8, 7]))]
    df = spark.createDataFrame(rows, f"scene_id long, tile_col int, tile_row int, b04 {TILE}")
    df = df.withColumns({"cols": F.col("b04.cols"), "rows": F.col("b04.rows")})
    cells = win.explode_cells(df, ["b04"], keep=[*win.WINDOW_KEY, "cols", "rows"])
    assert cells.count() == 19
    kept = cells.filter((F.col("b04") % 3 != 0) | F.col("b04").isNull())
    back = {(r["tile_col"]): r for r in win.assemble_tiles(kept, win.WINDOW_KEY, ["b04"]).collect()}
    want0 = [None if v % 3 == 0 else v for v in range(1, 16)]
    assert back[0]["b04"] == want0 and (back[0]["cols"], back[0]["rows"]) == (5, 3)
    assert back[1]["b04"] == [None, None, 8, 7]


def test_sparse_large_tile_assembles_in_linear_pass(spark):
    n = 256 * 256
    cells = spark.range(0, n, 97).select(
        F.lit(1).cast("long").alias("scene_id"), F.lit(0).alias("tile_col"), F.lit(0).alias("tile_row"),
        (F.col("id") % 256).cast("int").alias("column_index"), (F.col("id") / 256).cast("int").alias("row_index"),
        F.col("id").cast("int").alias("v"), F.lit(256).alias("cols"), F.lit(256).alias("rows"))
    out = win.assemble_tiles(cells, win.WINDOW_KEY, ["v"]).first()["v"]
    assert len(out) == n
    assert all((out[i] == i) if i % 97 == 0 else out[i] is None for i in range(0, n, 13))
    assert math.isclose(sum(x for x in out if x is not None), sum(range(0, n, 97)))
