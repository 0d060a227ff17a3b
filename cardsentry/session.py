"""Session helpers: where jobs may write intermediate and output tables.

Jobs that persist tables write below the shared folder that the cluster names
in ``spark.checkpoint.dir``.  The setting is read from the session; only when
it is unset on a local master (tests, a laptop) does the library set one, in a
fresh temporary folder, because on a local master that machine is the cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster master when the setting is missing, since a
    machine-local folder would not be visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="cardsentry-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/cardsentry/{job}/{uuid.uuid4().hex}"
    local = (spark.sparkContext.master or "").startswith("local")
    if local and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Writes ``df`` as a Parquet table in a new folder under the shared folder and reads it back.

    Used where a plan reads the same derived rows several times (a fit, then
    a transform; counts, then ranks): the rows are computed once and the
    lineage is cut, so a lost executor re-reads stored files instead of
    recomputing the shuffle that produced them.  Parquet (rather than an RDD
    checkpoint) keeps the later reads columnar, so each reader scans only the
    columns it needs.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'stored')}/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)
