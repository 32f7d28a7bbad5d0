"""Seed manifests: JSON files that list group names and a default superuser."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def seed_source(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Read a folder of manifests, one row per file: ``(file_name, modified_at, content)``.

    Each file is read whole (``wholetext``), so a manifest spread over many
    lines stays one record. A missing folder fails the read. Spark reads no rows from
    empty files; they are added by name, without ``modified_at``.
    """
    df = spark.read.text(path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
    read = df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content"))
    listed = spark.createDataFrame([(name.replace(":///", ":/", 1),) for name in df.inputFiles()], "file_name string")
    empty = listed.join(read.select("file_name"), "file_name", "left_anti")
    return read.unionByName(empty.select("file_name", F.lit(None).cast("timestamp").alias("modified_at"), F.lit("").alias("content")))


def name_within(file_name: Column, folder: str) -> Column:
    """The path of a file below ``folder``, from the address that ``seed_source`` gives."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(root, path) + len(root), F.length(path))
