"""Table scans by name from a data folder, and the optional-table read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet table at ``path`` with its declared columns.

    A table that does not exist reads as zero rows of ``schema``. Any other
    failure, such as a declared column missing from the stored table, raises.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table_or_empty(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Catalog variant of :func:`read_table_or_empty`."""
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], schema)
    df = spark.table(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, asked of the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
