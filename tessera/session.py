"""Session settings and shared storage locations.

Jobs never create their own cluster session; callers pass one in.  This module
only tunes SQL settings that the jobs rely on and finds the shared folder used
for checkpoints, saved models and written files.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC timestamps) or for a
# sane plan at any scale (adaptive execution with skew handling).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Polygons and windows are few bytes but much work: without this, all of
    # them end in one task, since partitions of less than 1 MB are merged.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Rows handed to Python may hold tiles or chips of thousands of cells, and
    # by default a worker is given up to ten thousand of them at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Geometry and projection formulas are large expressions; inferring
    # constraints over their aliases grows without bound in the optimizer.
    "spark.sql.constraintPropagation.enabled": "false",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` and make the package importable on workers."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to Python workers once per Spark context.

    Executor-side stages import it, and a worker's import path need not contain
    the caller's working directory.  Spark copies the archive from the driver
    to every executor itself, so a folder on the driver's machine is enough.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tessera_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-package-"), "tessera.zip")
    with open(target, "wb") as out:
        out.write(packed.getvalue())
    sc.addPyFile(target)
    sc._tessera_shipped = True


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor: the session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    A session that runs on this machine alone gets a fresh temporary folder if
    it has neither; on a cluster that is an error, since executors would not
    see such a folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return _made(f"{shared_dir(spark)}/tessera/{purpose}-{uuid.uuid4().hex[:12]}")


def stable_work_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the shared folder that is the same for every run with ``key``.

    Jobs that maintain tables (ingest, upserts, streaming checkpoints) use it,
    so running them again on the same input finds and updates the same tables.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return _made(f"{shared_dir(spark)}/tessera/{purpose}-{digest}")


def local_path(path: str) -> str | None:
    """The path on a mounted file system that a folder names, or None for other stores.

    ``/data``, ``file:/data`` and ``file:///data`` name the same folder;
    ``hdfs://``, ``s3a://`` and the like have no such path.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme != "file":
        return None
    return "/" + rest.lstrip("/")


def _made(path: str) -> str:
    """Create the folder where it can be created directly; other stores make folders on writing."""
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path
