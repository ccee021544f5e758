"""Continuous tile ingest with Structured Streaming.

Tile files are read as an append-only stream.  Repeated windows are dropped
with streaming deduplication on the window key (its state lives in the
checkpoint, so a copy arriving much later is still recognised), each new
window is reduced to its count of clear pixels, and per-scene totals are kept
by a streaming aggregation.  Every micro-batch replaces the result table with
the complete aggregate, so replaying a batch after a failure writes the same
table.  Progress and state sit in the checkpoint folder: stopping and
restarting neither loses nor repeats rows.

State is keyed by window and by scene; the RocksDB state store keeps it on
disk when it outgrows memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import tiles as tf
from tessera.operators.windows import WINDOW_KEY
from tessera.session import stable_work_dir, tune

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def clear_pixel_count() -> F.Column:
    """Cells whose classification is not masked and whose red value is valid."""
    n = F.col("scl.cols") * F.col("scl.rows")
    return F.size(F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: ~F.coalesce(tf.cloud_flag(F.get(F.col("scl.cells"), i)), F.lit(False))
        & tf.cell_at("b04", i).isNotNull(),
    )).cast("long")


def start_tile_stream(spark: SparkSession, source: str, schema, result_dir: str, checkpoint_dir: str,
                      bytes_per_trigger: int = 1 << 30, available_now: bool = True):
    """Start the ingest query; returns the running ``StreamingQuery``.

    A batch takes files up to ``bytes_per_trigger``, since each batch costs the
    same time for its state and result table, however little it reads.  Pixels
    are counted before repeats are dropped, so no tile is shuffled.
    """
    tune(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    tiles = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
             .parquet(source).select(*WINDOW_KEY, clear_pixel_count().alias("clear")))
    windows = tiles.dropDuplicates(WINDOW_KEY)
    per_scene = windows.groupBy("scene_id").agg(F.count(F.lit(1)).alias("windows"),
                                                F.sum("clear").alias("clear_pixels"))

    def replace_table(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = per_scene.writeStream.outputMode("complete").foreachBatch(replace_table) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scene_ingest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest over all delivered tile files and return per-scene counts.

    The checkpoint and result table live in a folder fixed by the input (or
    ``work_dir``), so running again resumes where the last run stopped.

    ``grid_id`` and ``acquired`` come from the static catalog (NULL when the
    scene is unknown to it).
    """
    tune(spark)
    work = work_dir or stable_work_dir(spark, "tile-stream", data_dir)
    source = f"{data_dir.rstrip('/')}/scene_tiles*.parquet"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/scene_tiles.parquet").schema
    query = start_tile_stream(spark, source, schema, f"{work}/result", f"{work}/checkpoint")
    query.awaitTermination()
    result = spark.read.parquet(f"{work}/result")
    catalog = spark.read.parquet(f"{data_dir.rstrip('/')}/scene_index.parquet").select("scene_id", "grid_id", "acquired")
    return result.join(catalog, "scene_id", "left").select(
        "scene_id", "grid_id", "acquired", "windows", F.coalesce("clear_pixels", F.lit(0).cast("long")).alias("clear_pixels"))
