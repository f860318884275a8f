"""Parquet readers and writers, and the store that materializes job stages."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.session import require_checkpoint_root


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; with ``columns`` only those are scanned."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


read_columns = read_table


def read_matching(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read every Parquet file under ``root`` whose name matches a glob, as one table."""
    return spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).parquet(root)


def read_partitions(
    spark: SparkSession,
    path: str,
    filters: dict[str, list],
    schema=None,
) -> DataFrame:
    """Read a partitioned dataset keeping only the listed partition values.

    The filters are on partition columns, so Spark prunes directories instead
    of reading and discarding rows.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for column, values in filters.items():
        df = df.filter(F.col(column).isin(values))
    return df


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write Parquet partitioned by ``by``, replacing the whole earlier dataset.

    The rebalance hint lets AQE cut a large partition value (one state can
    hold a third of the rows) into several files written by several tasks,
    instead of one task writing it all.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a small value, such as fitted parameters, as one line of JSON."""
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first()["value"])


class StageStore:
    """Writes job stages as Parquet under one folder and reads them back.

    Reading a written stage cuts the lineage, so a lost executor costs one
    stage rather than the whole chain, and later steps reuse the result
    instead of recomputing it. The folder defaults to a fresh one under the
    session's ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """``root`` is used as given (a rerun replaces its tables); without
        it a fresh folder is made under ``spark.checkpoint.dir``."""
        self.spark = spark
        if root:
            self.root = root.rstrip("/")
        else:
            self.root = f"{require_checkpoint_root(spark).rstrip('/')}/vinyard-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        if partition_by:
            write_partitioned(df, path, partition_by)
        else:
            write_table(df, path)
        return self.load(name, df)

    def load(self, name: str, like: DataFrame) -> DataFrame:
        """Read a saved stage with the schema and column order of ``like``."""
        return self.spark.read.schema(like.schema).parquet(self.path(name)).select(*like.columns)
