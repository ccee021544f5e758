"""Projection and CRS normalisation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import crs


def _project(spark, lon, lat, zone, south=False):
    df = spark.createDataFrame([(lon, lat, zone, south)], "lon double, lat double, zone int, south boolean")
    return df.select(crs.lonlat_to_utm("lon", "lat", "zone", "south").alias("p")).first()["p"]


def test_known_point_in_zone_17(spark):
    # Longitude -78.5, latitude 38.5 in EPSG:32617, computed separately with
    # the Krüger and Snyder series.
    p = _project(spark, -78.5, 38.5, 17)
    assert p["x"] == pytest.approx(718010.403, abs=1e-3)
    assert p["y"] == pytest.approx(4264255.316, abs=1e-3)


def test_central_meridian_on_equator(spark):
    p = _project(spark, -81.0, 0.0, 17)
    assert p["x"] == pytest.approx(500000.0, abs=1e-6)
    assert p["y"] == pytest.approx(0.0, abs=1e-6)


def test_south_zone_false_northing(spark):
    p = _project(spark, -81.0, -10.0, 17, south=True)
    q = crs.lonlat_to_utm_py(-81.0, -10.0, 17, south=True)
    assert p["x"] == pytest.approx(q[0], abs=1e-6)
    assert p["y"] == pytest.approx(q[1], abs=1e-6)
    assert 8_800_000 < p["y"] < 9_000_000


@pytest.mark.parametrize("lon,lat,zone", [(-84.02, 27.17, 17), (-77.6, 27.18, 18), (-75.0, 60.0, 18),
                                          (-86.9, 10.0, 17), (10.0, -45.0, 32)])
def test_inverse_round_trip(spark, lon, lat, zone):
    df = spark.createDataFrame([(lon, lat, zone)], "lon double, lat double, zone int")
    fwd = df.select("zone", crs.lonlat_to_utm("lon", "lat", "zone").alias("p"))
    back = fwd.select(crs.utm_to_lonlat("p.x", "p.y", "zone").alias("q")).first()["q"]
    assert back["x"] == pytest.approx(lon, abs=1e-9)
    assert back["y"] == pytest.approx(lat, abs=1e-9)


def test_spark_matches_python_series(spark):
    pts = [(-84.3, 27.0), (-78.1, 27.4), (-80.0, 45.0)]
    df = spark.createDataFrame(pts, "lon double, lat double").withColumn("zone", F.lit(17))
    got = df.select(crs.lonlat_to_utm("lon", "lat", "zone").alias("p")).collect()
    for (lon, lat), row in zip(pts, got):
        x, y = crs.lonlat_to_utm_py(lon, lat, 17)
        assert math.isclose(row["p"]["x"], x, abs_tol=1e-6)
        assert math.isclose(row["p"]["y"], y, abs_tol=1e-6)


def test_normalise_crs(spark):
    values = [
        "+proj=utm +zone=17 +datum=WGS84 +units=m +no_defs ",
        "  +units=m +DATUM=wgs84 +zone=18 +proj=utm",
        "+proj=utm +zone=18 +south +datum=WGS84",
        "EPSG:32617", "epsg:32618 ", "urn:ogc:def:crs:OGC:1.3:CRS84", "EPSG:4326",
        "+proj=longlat +datum=WGS84", "+proj=utm +zone=17 +datum=NAD27", None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(crs.normalise_crs(F.col("c"))).collect()]
    assert got == ["EPSG:32617", "EPSG:32618", "EPSG:32718", "EPSG:32617", "EPSG:32618", "EPSG:4326",
                   "EPSG:4326", None, None, None]
