"""Intermediate tables in the job folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_run_dir


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared job folder and read it back.

    The stored rows cut the lineage, so lost executors cost no recomputation,
    and the planner knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
