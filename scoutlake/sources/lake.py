"""The Parquet lake: snapshot writes, table versions and catalog registration.

A snapshot replaces its location, so a rerun never appends. Tables of the lake are kept as
versions: each write makes a new folder, and the table moves to it once all rows are there. A
failed write leaves the table as it was, and what is being read is never overwritten.
External tables name a location in the catalog without copying data; dropping one keeps its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scoutlake.sources.tables import job_dir


def qualified_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString()).rstrip("/")


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent + "/")


def ensure_folder(spark: SparkSession, path: str) -> str:
    """``path``, made if it is missing: a part of a table without rows has no folder of its own."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def source_folders(df: DataFrame) -> set[str]:
    """Every location whose files ``df`` reads, also through a cache or a subquery."""
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan, *_elements(plan.subqueriesAll())]
    leaves = [leaf for p in plans for leaf in _elements(p.collectLeaves()) if leaf.getClass().getSimpleName() == "LogicalRelation"]
    relations = [leaf.relation() for leaf in leaves]
    return {str(path.toString()).rstrip("/") for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
            for path in _elements(r.location().rootPaths())}


def _elements(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads files that lie under ``path``."""
    target = qualified_path(df.sparkSession, path)
    for source in {*source_folders(df), *df.inputFiles()}:
        if _inside(qualified_path(df.sparkSession, source), target):
            raise ValueError(f"refusing to overwrite {path}: the snapshot reads from it")


class Versions:
    """The versions of one table under ``root``, each a folder of Parquet files.

    Publishing adds an empty marker to ``root/_published``, named by a growing number and the
    version's folder. The last marker names the current version, so the change takes effect at once and as
    a whole, and an earlier version can be published again. A version may also be one part of such a folder, such as
    a day's. Nothing is deleted here.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def history(self) -> list[str]:
        """The folders published so far, the current one last."""
        path, fs = self._path("_published")
        names = sorted(str(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []
        return [f"{self.root}/{name.partition('.')[2].replace('.', '/')}" for name in names]

    def current(self) -> str | None:
        return (self.history() or [None])[-1]

    def write(self, df: DataFrame, files: int | None = None, partition_by: Sequence[str] = ()) -> str:
        """Write the rows of ``df`` as a new version, not yet published; returns its folder."""
        refuse_own_input(df, self.root)
        folder = f"{self.root}/{uuid.uuid4().hex}"
        (df if files is None else df.repartition(files)).write.partitionBy(*partition_by).parquet(folder)
        return folder

    def publish(self, folder: str) -> None:
        """Make the version in ``folder`` the current one."""
        path, fs = self._path(f"_published/{len(self.history()) + 1:09d}.{folder.removeprefix(self.root + '/').replace('/', '.')}")
        fs.create(path, False).close()


def write_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace ``path`` with the rows of ``df`` as Parquet.

    ``files`` bounds the number of data files with a hash repartition, which keeps
    the upstream stage parallel (a coalesce would pull it into ``files`` tasks);
    None leaves one file per task. Writing onto a location that ``df`` reads from
    is refused before anything is deleted.

    The rows are first written aside, in the shared folder, and replace the old ones
    only once all of them exist: a failing computation leaves the old snapshot as it was,
    and an input that is only read through a cache or a subquery is never lost.
    """
    spark = df.sparkSession
    refuse_own_input(df, path)
    aside = job_dir(spark, "snapshots", fresh=True)
    df.write.parquet(aside)
    rows = spark.read.schema(df.schema).parquet(aside)
    (rows if files is None else rows.repartition(files)).write.mode("overwrite").parquet(path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(aside)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet data files under ``path``."""
    return list(spark.read.parquet(path).inputFiles())


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the catalog namespace if it is missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    glob: str | None = None,
    namespace_location: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Register Parquet at ``path`` as the external table ``name`` (``namespace.table``).

    With ``glob`` only files whose name matches it are read (``part*.parquet`` keeps
    stray files out). A rerun replaces an earlier external registration of the
    same name; a managed table of that name is never dropped. With ``schema``, a table that already has
    these columns is moved to ``path`` in one step, so that it can be read at any time.
    """
    namespace, _, _table = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace, namespace_location)
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind.lower()} table; not replacing it")
        if schema is not None and spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{qualified_path(spark, path)}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    options = {"pathGlobFilter": glob} if glob else {}
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, **options)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the session view ``name``, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
