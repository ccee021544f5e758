"""Label features: parse, validate and pick the usable ones.

``label_features`` holds one row per GeoJSON feature: the file it came from,
its position, the class (``id`` property), the CRS the file declares and the
geometry text.  Files are dirty: missing classes, unreadable or open rings,
and files that declare longitude/latitude while holding metres.  This module
gives every feature a reason when it cannot be used, so the same rules drive
training-set construction, the ingest split and the per-file quality report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import crs as crs_fn
from tessera.functions import geometry as geo

FEATURE_KEY = ["file_name", "feature_no"]
REASONS = ("no_class", "no_geometry", "open_ring", "out_of_range")


def parse_features(features: DataFrame) -> DataFrame:
    """Distinct features with parsed geometry, counts and a rejection ``reason``.

    Added columns: ``geom_type``, ``parts``, ``rings``, ``vertices``,
    ``declares_lonlat``, ``epsg`` (normalised declared CRS), ``reason`` (first
    failing rule, NULL when usable) and ``usable``.
    """
    df = geo.with_parsed_geojson(features.dropDuplicates(FEATURE_KEY), "geometry", "g")
    polygonal = F.col("g_type").isin("Polygon", "MultiPolygon")
    df = df.select(
        *features.columns,
        F.col("g_type").alias("geom_type"),
        F.when(polygonal, F.col("g_parts")).alias("parts"),
        crs_fn.is_lonlat(F.col("declared_crs")).alias("declares_lonlat"),
        crs_fn.normalise_crs(F.col("declared_crs")).alias("epsg"),
    )
    closed = geo.rings_closed("parts")
    in_range = geo.lonlat_in_range("parts")
    reason = (
        F.when(F.col("class_id").isNull(), F.lit("no_class"))
        .when(F.col("parts").isNull(), F.lit("no_geometry"))
        .when(~closed, F.lit("open_ring"))
        .when(F.col("declares_lonlat") & ~in_range, F.lit("out_of_range"))
    )
    return df.withColumns(
        {
            "rings": F.when(F.col("parts").isNotNull(), geo.ring_count("parts")),
            "vertices": F.when(F.col("parts").isNotNull(), geo.vertex_count("parts")),
            "reason": reason,
        }
    ).withColumns({
        "usable": F.col("reason").isNull(),
        "out_of_range_coords": F.col("parts").isNotNull() & ~in_range,
    })


def usable_features(features: DataFrame) -> DataFrame:
    """Usable features placed for spatial work.

    Longitude/latitude features keep their coordinates; features declared in a
    UTM zone carry ``zone``/``south`` and only meet windows of that zone.
    Features in any other CRS cannot be placed and are left out.  Adds
    ``bbox_ll``, a longitude/latitude box used to find candidate windows.
    """
    parsed = parse_features(features).filter(F.col("usable"))
    zone = crs_fn.utm_zone_of(F.col("epsg"))
    south = crs_fn.utm_south_of(F.col("epsg"))
    placed = parsed.withColumns({"f_zone": zone, "f_south": south}).filter(
        F.col("declares_lonlat") | F.col("f_zone").isNotNull()
    )
    placed = placed.withColumn("_box", geo.bbox("parts"))
    from tessera.operators.spatial import with_lonlat_bbox  # local import avoids a cycle

    placed = with_lonlat_bbox(placed, "_box", "f_zone", "f_south", "_box_ll")
    bbox_ll = F.when(F.col("declares_lonlat"), F.col("_box")).otherwise(F.col("_box_ll"))
    return placed.withColumn("bbox_ll", bbox_ll).select(
        "file_name", "feature_no", "class_id", "declared_crs", "declares_lonlat", "f_zone", "f_south",
        "parts", "bbox_ll",
    )


def label_ingest_report(features: DataFrame) -> DataFrame:
    """One row per feature with its validation outcome."""
    p = parse_features(features)
    return p.select(
        "file_name", "feature_no", "class_id", "geom_type",
        F.col("rings").cast("int").alias("rings"),
        F.col("vertices").cast("int").alias("vertices"),
        "usable", "reason",
    )


def label_quality_report(features: DataFrame) -> DataFrame:
    """Per-file counts of usable features and of each rejection reason.

    ``crs_mismatch`` flags files that declare longitude/latitude while at least
    one readable geometry lies outside the longitude/latitude range, the
    signature of metre coordinates under a wrong declaration.
    """
    p = parse_features(features)
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
    return p.groupBy("file_name").agg(
        F.min("declared_crs").alias("declared_crs"),
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        *counts,
        F.max(F.col("declares_lonlat") & F.col("out_of_range_coords")).alias("crs_mismatch"),
    ).select(
        "file_name", "declared_crs", "features", "usable", *REASONS,
        F.coalesce(F.col("crs_mismatch"), F.lit(False)).alias("crs_mismatch"),
    )
