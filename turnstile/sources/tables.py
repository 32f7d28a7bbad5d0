"""Table sources and sinks.

Inputs are Parquet tables named after the entities (``badge_events``,
``auth_users`` ...) in one folder, or any JDBC database holding tables of the
same shape. Outputs are written as new snapshots: a job never overwrites the
path it is reading from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile import schemas


def table_source(spark: SparkSession, location: str, schema: T.StructType | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan one table with a declared schema.

    ``fmt='parquet'`` reads files (filters and projections reach the scan);
    ``fmt='jdbc'`` reads ``location`` as a table of the database given by the
    ``url`` option, split into parallel range reads when ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` are given.
    """
    opts = dict(options or {})
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("dbtable", location)
        for key, value in opts.items():
            reader = reader.option(key, value)
        df = reader.load()
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in opts.items():
        reader = reader.option(key, value)
    return reader.load(location)


def table_sink(df: DataFrame, location: str, mode: str = "errorifexists",
               partition_by: list[str] | None = None, fmt: str = "parquet",
               options: dict | None = None) -> None:
    """Persist ``df``. Parquet by default; ``fmt='jdbc'`` appends to a database table."""
    if fmt == "jdbc":
        writer = df.write.format("jdbc").option("dbtable", location).mode(mode)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    if partition_by:
        # Rebalance on the partition columns: adaptive execution merges small
        # partitions and splits a skewed one, so each folder gets a few
        # well-sized files instead of one file per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(location)


def write_snapshot(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new path and return the written table read back.

    Reading back cuts the lineage, so later steps and retries start from the
    stored rows instead of recomputing the whole plan.
    """
    table_sink(df, location, mode="errorifexists", partition_by=partition_by)
    spark = df.sparkSession
    reader = spark.read
    if partition_by:
        # Keep partition columns typed as written, never inferred.
        reader = reader.schema(df.schema).option("basePath", location)
    out = reader.parquet(location)
    return out.select(*df.columns)


class Tables:
    """The input tables of one data set: a folder holding ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return table_source(self.spark, f"{self.folder}/{name}.parquet", schemas.INPUTS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return self.read(name)
        raise AttributeError(name)
