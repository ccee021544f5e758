"""Reading GeoJSON FeatureCollection files into feature rows.

Each file is one JSON document, so Spark reads it whole (``multiLine``); files
are spread over tasks.  ``geometry`` and ``properties`` are read as raw JSON
text, because geometry nesting depends on its type; geometry is then parsed
with :func:`tessera.functions.geometry.with_parsed_geojson`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as geo

_COLLECTION_T = (
    "type string, crs struct<type:string, properties:struct<name:string>>,"
    " features array<struct<type:string, properties:string, geometry:string>>"
)


def read_feature_collections(spark: SparkSession, paths: list[str] | str, root: str | None = None) -> DataFrame:
    """One row per feature: ``file_name``, ``feature_no``, ``properties`` (JSON
    text), ``declared_crs``, ``geometry`` (JSON text).

    ``file_name`` is the file's path relative to ``root`` when given.
    """
    df = spark.read.schema(_COLLECTION_T).option("multiLine", True).option("recursiveFileLookup", True).json(paths)
    name = F.url_decode(F.input_file_name())
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, r"^(file:)?/*", "/")
        name = F.when(F.instr(name, prefix) > 0,
                      F.substring_index(name, prefix, -1)).otherwise(name)
    df = df.select(name.alias("file_name"), F.col("crs.properties.name").alias("declared_crs"),
                   F.posexplode("features").alias("feature_no", "f"))
    return df.select("file_name", F.col("feature_no").cast("int").alias("feature_no"), "declared_crs",
                     F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))


def describe_features(features: DataFrame) -> DataFrame:
    """Add the ``id`` property, geometry type, polygon count and vertex count."""
    d = geo.with_parsed_geojson(features, "geometry", "g")
    return d.select(
        "file_name", "feature_no",
        F.get_json_object("properties", "$.id").cast("bigint").alias("id"),
        "declared_crs",
        F.col("g_type").alias("geom_type"),
        F.when(F.col("g_type") == "Point", F.lit(None).cast("int")).otherwise(F.size("g_parts")).cast("int").alias("parts"),
        F.when(F.col("g_parts").isNotNull(), geo.vertex_count("g_parts")).cast("int").alias("vertices"),
    )
