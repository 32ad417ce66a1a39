"""Reading tables by name, and the shared folder where jobs write their tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared column types.

    The declared schema means no footer sampling on the driver and lets the
    scan read only the columns and row groups a plan needs.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table if the folder has it, else None (for sources a site may not keep). A table that is broken is an error."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and tables that cut lineage.

    It is the session's ``spark.checkpoint.dir``. Only a local session that has
    none gets a fresh folder of its own; a cluster session without the setting
    is an error, since a machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termwise-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its named output table inside the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def run_name() -> str:
    """A fresh name for one run's output; later runs sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(base: str, run: str) -> str:
    """Where the rows of one run lie: beside the table's folder, so no reader mixes runs."""
    return f"{base.rstrip('/')}.runs/{run}"


def save_table(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``base``, replacing what readers of it get, and return the stored rows.

    The rows go to a folder of this run. Only when they are complete, the run's name is added to ``base``, and
    ``read_latest`` reads the newest run named there: so a rerun replaces the table, an unfinished run is never
    read, and no earlier file is removed. A partitioned write is first rebalanced on the partition
    columns: adaptive execution splits a hot partition (one term holding a large share of rows) over
    several tasks and merges small ones, so each folder gets few, evenly sized files.
    """
    spark, run = df.sparkSession, run_name()
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run_path(base, run))
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(base)
    return spark.read.schema(df.schema).parquet(run_path(base, run)).select(*df.columns)


def read_latest(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """The table that ``save_table`` wrote to ``base``: the rows of its newest complete run."""
    latest = spark.read.schema("run string").parquet(base).agg(F.max("run")).first()[0]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(run_path(base, latest))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Used for a small intermediate that many later joins read (such as a cohort),
    so its lineage is neither recomputed per use nor lost with an executor.
    """
    spark = df.sparkSession
    root = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return df.checkpoint(eager=True)
