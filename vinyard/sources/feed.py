"""Readers for the raw dealer listing feed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinyard.presets import FEED_SCHEMA


#: Stands for a missing value while a file is parsed, so that an empty text
#: (a quoted field) is not taken for one.
_MISSING = "\x00"


def _headers(spark: SparkSession, path: str, reader: DataFrameReader) -> dict[tuple[str, ...], list[str]]:
    """The files that match ``path``, by their header. Each header takes a small
    job that reads the beginning of one file; several run at a time."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").orderBy("path").collect()]
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, header in zip(files, pool.map(lambda f: tuple(reader.csv(f).columns), files)):
            if header:
                found.setdefault(header, []).append(file)
    return found


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read the columns of ``schema`` from headed CSV files, gzipped or not.

    Quotes inside quoted text are doubled, and quoted text may hold line breaks,
    so a file is read by one task. An empty field is NULL, a quoted empty one the
    empty string. Columns are found by name in each file's own header: files may
    order them differently and hold others too, and a column that a file lacks
    is NULL.
    """
    reader = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
        .option("mode", "PERMISSIVE").option("nullValue", _MISSING).option("emptyValue", "")
    )
    types = {f.name: f.dataType for f in schema}
    out = None
    for header, files in _headers(spark, path, reader).items():
        in_file = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        part = reader.schema(in_file).csv(files).select(
            *[F.col(f"`{c}`") if c in header else F.lit(None).cast(t).alias(c) for c, t in types.items()])
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def read_gzip_csv(
    spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA, partitions: int | None = None
) -> DataFrame:
    """Read a gzipped CSV feed directly, without a separate decompression step.

    A gzip file cannot be split, so each file lands in one task; spreading the
    rows over ``partitions`` tasks right after the scan keeps later stages
    parallel.
    """
    df = read_typed_csv(spark, path, schema)
    if partitions:
        df = df.repartition(partitions)
    return df


def read_listing_feed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the listing feed with its declared schema: Parquet or CSV, gzipped
    or not; a glob pattern reads all matching files as one feed."""
    fmt = fmt or ("csv" if ".csv" in path.lower() else "parquet")
    if fmt == "csv":
        return read_typed_csv(spark, path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)
