"""Delivery folder listings: pairing files by quarter and checking arrivals.

A listing has one row per delivered file: ``path``, ``bytes`` and the
``arrived`` timestamp.  Only names containing ``.txt`` are data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.functions.paths import checked_quarter, folder_of, is_data_file, name_of, role_of


def data_files(listing: DataFrame) -> DataFrame:
    """Data files of a listing with folder, quarter and role."""
    return (
        listing.filter(is_data_file(name_of(F.col("path"))))
        .withColumn("folder", folder_of(F.col("path")))
        .withColumn("quarter", checked_quarter(F.col("path")))
        .withColumn("role", role_of(name_of(F.col("path"))))
    )


def file_manifest(listing: DataFrame) -> DataFrame:
    """One row per folder and quarter with its origination and performance file.

    The missing role is null.  Two files of one folder, quarter and role fail
    the job, as does a data file whose name holds no quarter.
    """
    files = data_files(listing)
    grouped = files.groupBy("folder", "quarter").agg(
        F.count_if(F.col("role") == "static").alias("_n_static"),
        F.count_if(F.col("role") == "monthly").alias("_n_monthly"),
        F.max(F.when(F.col("role") == "static", F.col("path"))).alias("static_path"),
        F.max(F.when(F.col("role") == "monthly", F.col("path"))).alias("monthly_path"),
    )
    dup = (F.col("_n_static") > 1) | (F.col("_n_monthly") > 1)
    return grouped.select(
        "folder",
        "quarter",
        F.when(
            dup,
            F.raise_error(F.concat(F.lit("two files of one role for quarter "), F.col("quarter"), F.lit(" in "), F.col("folder"))),
        )
        .otherwise(F.col("static_path"))
        .alias("static_path"),
        "monthly_path",
    )


def unpaired_quarters(manifest: DataFrame) -> DataFrame:
    """Quarters that lack one of their two files; such a folder must not load."""
    return manifest.filter(F.col("static_path").isNull() | F.col("monthly_path").isNull()).select(
        "folder",
        "quarter",
        F.when(F.col("static_path").isNull(), F.lit("static")).otherwise(F.lit("monthly")).alias("missing"),
        F.coalesce("static_path", "monthly_path").alias("present_path"),
    )


def new_files_since(listing: DataFrame, since, loaded: DataFrame | None = None) -> DataFrame:
    """Data files that arrived strictly after ``since`` and are not yet loaded.

    ``loaded`` is a one-column DataFrame of already loaded paths; it is
    removed with an anti join, so it may be as large as the listing.
    """
    files = data_files(listing).filter(F.col("arrived") > F.lit(since).cast("timestamp"))
    if loaded is not None:
        files = files.join(loaded.select(F.col(loaded.columns[0]).alias("path")), "path", "left_anti")
    return files.select("path", "folder", "quarter", "role", "bytes", "arrived")


def file_completeness(listing: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Compare each listed data file's size with the bytes of its received lines.

    Line bytes are aggregated per path before the join, so the join sees one
    row per file on both sides.
    """
    lines = None
    for t in line_tables:
        part = t.select("path", "line")
        lines = part if lines is None else lines.unionByName(part)
    received = lines.groupBy("path").agg(
        F.count("*").alias("received_lines"),
        F.sum(F.octet_length("line") + 1).alias("received_bytes"),
    )
    files = listing.filter(is_data_file(name_of(F.col("path")))).select("path", F.col("bytes").alias("listed_bytes"))
    out = files.join(received, "path", "left").select(
        "path",
        F.col("listed_bytes").cast("bigint").alias("listed_bytes"),
        F.coalesce("received_lines", F.lit(0)).cast("bigint").alias("received_lines"),
        F.coalesce("received_bytes", F.lit(0)).cast("bigint").alias("received_bytes"),
    )
    return out.withColumn("complete", F.col("listed_bytes") == F.col("received_bytes"))


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a real delivery tree: path, bytes and arrival (modification) time.

    File contents are not read: only the listing columns are selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("arrived"))
    )
