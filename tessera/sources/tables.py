"""Loading the input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``scene_index``, ``scene_tiles``,
``label_features``, ``sites``, ``land_classes`` and ``igbp_classes``.  Every job
takes the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "scene_index",
    "scene_tiles",
    "label_features",
    "sites",
    "land_classes",
    "igbp_classes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; Parquet pushdown and pruning apply to it."""
    return spark.read.parquet(table_path(data_dir, name))


def scene_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_tiles")


def scene_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_index")


def label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_features")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def land_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_classes")


def igbp_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "igbp_classes")
