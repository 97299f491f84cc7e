"""Table sinks: replace, load, append and the environment that names the tables.

Replace writes the rows to a new folder and then points the catalog table at
it, so readers see either the old rows or the new ones, never a mix. A derived
table takes its new rows even when there are none. Loading a raw batch is the
one case in which an empty batch leaves the stored rows as they are. Append adds
files to the table folder and reports the rows written, counted in the same pass
through an ``Observation``.

A table may be stored in parts, one folder for each value of an expression over
its rows. A part can then be replaced alone, and readers can pick parts, while
the rows read are the same as without parts. Parts are swapped one after the
other, so a reader may see new rows of one part beside old rows of another;
jobs therefore only replace parts with results that a repeated run gives again.

Folder names carry the time of writing, so an environment opened later on the
same root finds each table's current rows without the former session's catalog.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir, new_run_id


PART = "stored_part"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_counted(df: DataFrame, path: str, mode: str, options: dict[str, str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path``, with the writer's ``options``, and return the number of rows written."""
    obs = Observation(f"rows_{new_run_id()[:8]}")
    in_parts = PART in df.columns
    rows = df.hint("rebalance", PART) if in_parts else df
    writer = rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**options or {}).mode(mode)
    if in_parts:
        writer = writer.partitionBy(PART).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def create_table(spark: SparkSession, table: str, path: str, df: DataFrame) -> None:
    """Add the rows stored at ``path`` to the catalog as ``table``, with the columns of ``df``.

    Parts are found by listing the folder, so that new ones need no further step.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({PART})" if PART in df.columns else ""
    tracked = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(tracked)
    spark.conf.set(tracked, "false")
    try:
        spark.sql(f"CREATE TABLE {_quote(table)} ({columns}) USING parquet {parts} LOCATION '{path}'")
    finally:
        spark.conf.set(tracked, before)


def replace_table(spark: SparkSession, df: DataFrame, table: str, location: str, keep_if_empty: bool = False,
                  options: dict[str, str] | None = None) -> int:
    """Replace the contents of catalog table ``table`` with ``df`` in one switch; returns the rows written.

    With ``keep_if_empty``, a batch without rows leaves an existing table as it is.
    """
    version = f"{location}/v_{time.time_ns():020d}_{new_run_id()}"
    exists = spark.catalog.tableExists(table)
    if keep_if_empty and exists and df.isEmpty():
        return 0
    n = write_counted(df, version, "errorifexists", options)
    if exists and (PART in df.columns) == (PART in spark.table(table).columns):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        # The rows of a table with a given location stay where they are when its name is dropped.
        spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
        create_table(spark, table, version, df)
    return n


def stored_version(spark: SparkSession, location: str) -> str | None:
    """The folder with the current rows of the table stored at ``location``; None if nothing was written there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    versions = sorted(v for v in names if v.startswith("v_"))
    complete = [v for v in versions if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{v}/_SUCCESS"))]
    if complete:
        return f"{location}/{complete[-1]}"
    return location if any(n.startswith("part-") for n in names) else None


def append_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> int:
    """Append ``df`` to catalog table ``table`` stored at ``location``; returns rows appended."""
    n = write_counted(df, location, "append")
    if not spark.catalog.tableExists(table):
        if n == 0:
            return 0
        spark.catalog.createTable(table, path=location, source="parquet")
    else:
        spark.catalog.refreshTable(table)
    return n


class Warehouse:
    """The tables of one environment: a catalog database over a shared folder.

    Table names follow the layers of the ELT: raw tables, staging views
    (session views over raw), mart tables and the analytics tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.run_id = new_run_id()
        self.root = (root or new_run_dir(spark, "warehouse", self.run_id)).rstrip("/")
        self.database = database or f"quarry_{self.run_id[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_db'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table has been written, by this environment or an earlier one on the same root."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        version = stored_version(self.spark, self.location(table))
        if version is None:
            return False
        create_table(self.spark, self.name(table), version, self.spark.read.parquet(version))
        return True

    def read(self, table: str, parts: Sequence | None = None) -> DataFrame:
        """The rows of ``table``, or of the given ``parts`` of a table stored in parts."""
        self.exists(table)
        df = self.spark.table(self.name(table))
        if parts is not None:
            wanted = F.col(PART).isin([p for p in parts if p is not None])
            df = df.filter(wanted | F.col(PART).isNull() if None in parts else wanted)
        return df.drop(PART)

    def replace(self, table: str, df: DataFrame, part: Column | None = None, options: dict[str, str] | None = None) -> int:
        """Replace a derived table with ``df``, also when that has no rows; with ``part`` it is stored in parts.

        ``options`` are passed on to the Parquet writer.
        """
        self.exists(table)
        rows = df if part is None else df.withColumn(PART, part)
        return replace_table(self.spark, rows, self.name(table), self.location(table), options=options)

    def replace_parts(self, table: str, df: DataFrame, part: Column) -> int:
        """Replace those parts of ``table`` that ``df`` has rows of and leave the others; returns the rows written.

        ``df`` may be made from the old rows of the same parts. A table stored without parts is rewritten once.
        """
        if not self.exists(table):
            return self.replace(table, df, part)
        if PART not in self.spark.table(self.name(table)).columns:
            self.replace(table, self.read(table), part)
        n = write_counted(df.withColumn(PART, part), stored_version(self.spark, self.location(table)), "overwrite")
        self.spark.catalog.refreshTable(self.name(table))
        return n

    def load(self, table: str, df: DataFrame) -> int:
        """Replace a raw table with a batch; a batch without rows leaves stored rows as they are."""
        self.exists(table)
        return replace_table(self.spark, df, self.name(table), self.location(table), keep_if_empty=True)

    def append(self, table: str, df: DataFrame) -> int:
        self.exists(table)
        return append_table(self.spark, df, self.name(table), self.location(table))

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the session view ``name`` and return the view."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
