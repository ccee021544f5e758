"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir, ship_package

DOCUMENTS = "documents"


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a result as Parquet and read it back.

    This cuts its lineage, so a lost executor costs no recomputation, and tells
    the planner its true size, by which it may broadcast it.
    """
    path = f"{new_work_dir(frame.sparkSession, purpose)}/table.parquet"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table; also makes this package importable on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
