"""Sinks: Parquet datasets and named tables.

Named tables are external Parquet tables whose data lives in a new folder per
write, below ``{warehouse}/touchline/{name}/``.  Replacing a table therefore
never overwrites files that a running plan (or the plan being written) reads,
and it works with any session catalog.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.session import warehouse_root, work_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write Snappy Parquet; optionally partitioned and sorted within files.

    Sorting within partitions clusters rows for min/max skipping on the sort
    columns without a global sort.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: everything that
    starts from the result sees the same rows, also after executors are lost."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the data and schema at ``path`` and return the stored rows."""
    df.write.format(fmt).mode("overwrite").option("compression", "snappy").save(path)
    return df.sparkSession.read.format(fmt).load(path)


def _version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def save_table(df: DataFrame, name: str, root: str | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the named table ``name`` and return it as stored.

    The rows are written to a fresh version folder first; only then does the
    table name move to it, so readers of the previous version are unaffected.
    While its columns stay the same, the name is never missing in between, so
    running streams can look it up at any time.
    """
    spark = df.sparkSession
    base = (root or warehouse_root(spark)).rstrip("/")
    path = f"{base}/{name}/v={_version()}"
    write_parquet(df, path, partition_by=partition_by)
    if not partition_by and spark.catalog.tableExists(name) and _plain_columns(spark, name) == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def _plain_columns(spark: SparkSession, name: str) -> list[tuple[str, str]] | None:
    """(name, type) of a table's columns, or None if it is partitioned."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        return None
    return spark.table(name).dtypes


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a named table as it was last saved, by this or another session."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, types and table metadata, as ``DESCRIBE TABLE EXTENDED``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
