"""Reading the input tables of a folder, and the shared working folder of a session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its files."""
    return spark.read.parquet(path)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of ``tables_dir``."""
    return read_parquet(spark, table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). The
    library never picks a machine-local folder itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = current.get() if current.isDefined() else None
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's lake under the shared folder; ``fresh`` adds a unique suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_dir(spark)}/scoutlake/{job}{suffix}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage so later steps that read the rows more than once do not
    recompute them; the written table survives the loss of any executor.
    """
    path = f"{job_dir(df.sparkSession, 'materialized')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
