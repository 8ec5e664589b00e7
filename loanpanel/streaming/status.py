"""Incremental jobs over performance files as they land.

Delivered performance files arrive as Parquet files of lines (``path``,
``line_no``, ``line``) in a landing folder.  Structured Streaming's file
source picks up new files in modification-time order and records in its
checkpoint which files it has processed, so a restarted job neither loses nor
repeats a file.  Each micro-batch is scanned and validated exactly like the
batch load.

State lives in Spark's state store (a streaming aggregation in ``update``
mode).  Every micro-batch writes the groups it changed to its own folder of
a change table (``batch=<id>``, overwritten when a batch is replayed), and
the current result is a ``max``/``min`` over that table, so it does not
depend on how the stream was cut into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanpanel.functions.loan import FAILED_MONTH
from loanpanel.operators.validate import validate
from loanpanel.rules import Layout
from loanpanel.sources import lines

LINE_SCHEMA = "path string, line_no bigint, line string"


def performance_stream(
    spark: SparkSession, landing_dir: str, perf: Layout, as_of: dt.date, max_files_per_trigger: int = 1
) -> DataFrame:
    """Validated performance rows of files as they land in ``landing_dir``."""
    raw = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")  # a late file keeps its old modification time and still counts
        .parquet(landing_dir)
    )
    return validate(lines.scan(raw, perf), perf, as_of)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    return write


# -- latest reported status per loan ---------------------------------------------

STATUS_FIELDS = ["month", "arrived", "path", "line_no", "upb", "dq", "reo", "zb"]


def start_latest_status(
    spark: SparkSession,
    landing_dir: str,
    listing: DataFrame,
    perf: Layout,
    as_of: dt.date,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Keep each loan's report with the greatest month.

    Ties go to the file that arrived later, then the greater path, then the
    greater line number; the arrival time comes from a stream-static join
    with the folder listing.
    """
    rows = performance_stream(spark, landing_dir, perf, as_of, max_files_per_trigger)
    rows = rows.join(listing.select("path", "arrived"), "path", "left")
    latest = rows.groupBy("lnId").agg(F.max(F.struct(*[F.col(c) for c in STATUS_FIELDS])).alias("s"))
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(out_dir))
        .trigger(availableNow=True)
        .start()
    )


def latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: one row per loan with its latest report."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    best = changes.groupBy("lnId").agg(F.max("s").alias("s"))
    return best.select(
        "lnId",
        F.col("s.month").alias("month"),
        F.col("s.upb").alias("upb"),
        F.col("s.dq").alias("dq"),
        F.col("s.reo").alias("reo"),
        F.col("s.zb").alias("zb"),
        F.col("s.path").alias("path"),
        F.col("s.line_no").alias("line_no"),
    )


# -- first serious delinquency alerts ------------------------------------------------


def _alert_writer(spark: SparkSession, out_dir: str):
    """Write the batch's changed groups and the alerts they raise.

    A loan raises an alert the first time it is seen, and again only when a
    late row moves its first serious month earlier.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changes_dir = f"{out_dir}/changes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(changes_dir)
        # Read back, as a second use of the batch would scan its files and update its state again.
        changed = spark.read.schema(batch.schema).parquet(changes_dir)
        alerts_dir = f"{out_dir}/alerts"
        try:
            earlier = spark.read.parquet(alerts_dir).filter(F.col("batch") < batch_id)
            prev = earlier.groupBy("fileMonthly", "lnId").agg(F.min("first_month").alias("_prev"))
        except AnalysisException:
            prev = None  # no alert has been written yet
        fresh = changed.filter("first_month is not null").select("fileMonthly", "lnId", "first_month")
        if prev is not None:
            fresh = fresh.join(prev, ["fileMonthly", "lnId"], "left").filter(
                F.col("_prev").isNull() | (F.col("first_month") < F.col("_prev"))
            ).drop("_prev")
        fresh.write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return write


def start_serious_delinquency(
    spark: SparkSession,
    landing_dir: str,
    perf: Layout,
    as_of: dt.date,
    out_dir: str,
    checkpoint_dir: str,
    folders_like: str = r"/(std|excl)/[^/]*$",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Track, per loan of the regular deliveries, its first month three or more months behind.

    Rows whose month failed count as serious rows but give no month.
    """
    rows = performance_stream(spark, landing_dir, perf, as_of, max_files_per_trigger)
    regular = rows.filter(F.col("path").rlike(folders_like))
    serious = lines.computed_once(regular, "fileMonthly", "lnId", "month", "dq").filter("dq >= 3")
    state = serious.groupBy("fileMonthly", "lnId").agg(
        F.min(F.when(F.col("month") != F.lit(FAILED_MONTH), F.col("month"))).alias("first_month"),
        F.count("*").alias("n_serious_rows"),
    )
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_alert_writer(spark, out_dir))
        .trigger(availableNow=True)
        .start()
    )


def serious_delinquency(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: first serious month and serious row count per loan that has such a month."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    return changes.groupBy("fileMonthly", "lnId").agg(
        F.min("first_month").alias("first_month"), F.max("n_serious_rows").cast("bigint").alias("n_serious_rows")
    ).filter("first_month is not null")


def serious_delinquency_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised, with the batch that raised it."""
    return spark.read.parquet(f"{out_dir}/alerts")
