"""Property tests: explode/assemble inverse, partition-count independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import windows as win
from tessera.plans import labelled

TILE = "struct<cols:int,rows:int,cell_type:string,nodata:double,cells:array<int>>"


@st.composite
def tiles(draw):
    out = []
    for col in range(draw(st.integers(1, 3))):
        cols, rows = draw(st.integers(1, 6)), draw(st.integers(1, 6))
        cells = draw(st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=cols * rows, max_size=cols * rows))
        out.append((7, col, 0, (cols, rows, "uint16", 0.0, cells)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tiles(), drop=st.integers(0, 5))
def test_assemble_inverts_explode(spark, rows, drop):
    df = spark.createDataFrame(rows, f"scene_id long, tile_col int, tile_row int, b04 {TILE}")
    df = df.withColumns({"cols": F.col("b04.cols"), "rows": F.col("b04.rows")})
    cells = win.explode_cells(df, ["b04"], keep=[*win.WINDOW_KEY, "cols", "rows"])
    kept = cells.filter(F.col("b04").isNull() | (F.col("b04") != drop))
    back = {r["tile_col"]: r["b04"] for r in win.assemble_tiles(kept, win.WINDOW_KEY, ["b04"]).collect()}
    for _s, col, _r, (_c, _h, _t, _nd, cells_in) in rows:
        want = [None if v in (None, 0, drop) else v for v in cells_in]
        if col in back:
            assert back[col] == want
        else:
            # Every cell was removed, so the window yields no row.
            assert cells_in and all(v is None or v == drop for v in cells_in) or not cells_in


def test_results_do_not_depend_on_partition_count(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, labelled.class_pixel_summary(spark, sf01).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
