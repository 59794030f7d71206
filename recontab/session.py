"""Session helpers: where intermediate tables go, and size-checked broadcasts.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, reliable location), never to a machine-local
temporary folder, so a lost executor costs a recomputation of its tasks only.
"""
from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides of a join with at most this many rows are broadcast; larger ones are
# shuffled.  Rows here are narrow (ids, counts, short option values).
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from the session.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local-mode
    session without one, as in tests, gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recontab-checkpoints-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/recontab/{app}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage (later failures recompute from the written table)
    and lets several queries share one computation.  Hex digests, a large part of many of
    these tables, shrink by half with zstd and not at all with Spark's default codec.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


_SMALL: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The rows are counted, up to ``max_rows + 1``.  The answer holds for the same
    plan over the same files only, so a table that has got new files is counted
    again.  Larger tables are returned unmarked and the planner shuffles them.
    """
    plan = df._jdf.queryExecution().analyzed().semanticHash()
    key = df.sparkSession.sparkContext.applicationId, plan, df.schema.simpleString(), max_rows, *sorted(df.inputFiles())
    if key not in _SMALL:
        _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _SMALL[key] else df


def broadcast_once(df: DataFrame, name: str) -> DataFrame:
    """Write a small table that is derived from a large one, and mark it for broadcast if it is small.

    Counting and joining would otherwise each derive it anew.
    """
    return broadcast_if_small(materialize(df, name))


def new_run(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None = None) -> str:
    """A new folder for the output of one run of a job; folders sort by time.

    Each run writes the whole result to a folder of its own, so that nothing of an
    earlier run can be taken for part of it.  ``out_dir`` defaults to a place under the checkpoint
    folder that belongs to the job and the tables it reads.
    """
    if out_dir is None:
        tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        out_dir = f"{checkpoint_root(spark)}/recontab-output/{tables}/{job}"
    return f"{out_dir.rstrip('/')}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


FINISHED = "_FINISHED"


def _hadoop(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark the output folder of a run as whole, after its last write."""
    where, fs = _hadoop(spark, f"{run}/{FINISHED}")
    fs.create(where, False).close()


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the last run that wrote all its output to ``out_dir``; None if there is none."""
    where, fs = _hadoop(spark, out_dir)
    runs = [str(f.getPath()) for f in fs.listStatus(where) if f.getPath().getName().startswith("run-")] if fs.exists(where) else []
    whole = (run for run in sorted(runs, reverse=True) if fs.exists(_hadoop(spark, f"{run}/{FINISHED}")[0]))
    return next(whole, None)


def write_keyed_parquet(df: DataFrame, path: str, key: str) -> str:
    """Write ``df`` partitioned by ``key``, replacing only the keys present in ``df``.

    Rows of a key are brought together first; else each task would write a file for each key.
    """
    (df.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))
    return path
