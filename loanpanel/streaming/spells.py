"""Delinquency spells of loans, kept up to date as performance files land.

A month of a loan is delinquent if any of its rows says so, and its worst
status is a maximum, so rows may come in any order, late or twice. Each
micro-batch therefore only reduces its own rows to one per loan and month and
writes them to its own folder, overwritten when the batch is replayed; no
state has to be held between batches. Spells are runs of delinquent months in
the maximum over all batches. A late row can start, lengthen or join them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanpanel.functions.loan import FAILED_MONTH, months_between_firsts
from loanpanel.rules import Layout
from loanpanel.sources.lines import computed_once
from loanpanel.streaming.status import performance_stream


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lnId", "month").agg(F.max("dq").alias("dq"), F.max("delinquent").alias("delinquent"))


def start_delinquency_spells(
    spark: SparkSession, landing_dir: str, perf: Layout, as_of: dt.date, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Process the files that have landed since the last start, each once."""
    rows = computed_once(performance_stream(spark, landing_dir, perf, as_of, max_files_per_trigger), "lnId", "month", "dq", "reo")
    delinquent = (F.col("dq") >= 1) | (F.col("reo") == "Y")
    reports = rows.filter(F.col("month") != F.lit(FAILED_MONTH)).select("lnId", "month", "dq", delinquent.alias("delinquent"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _by_month(batch).write.mode("overwrite").parquet(f"{out_dir}/months/batch={batch_id}")

    return reports.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).trigger(availableNow=True).start()


def spells_of(months: DataFrame) -> DataFrame:
    """Runs of delinquent calendar months, from (lnId, month, dq, delinquent) with one row per loan and month.

    A month that is current or missing ends a run. ``ongoing`` runs reach the
    loan's last reported month.
    """
    of_loan = Window.partitionBy("lnId")
    behind = months.withColumn("last_month", F.max("month").over(of_loan)).filter("delinquent")
    # Within a run the month's number and its rank grow together.
    number = months_between_firsts(F.lit(FAILED_MONTH), F.col("month"))
    runs = behind.withColumn("run", number - F.row_number().over(of_loan.orderBy("month")))
    out = runs.groupBy("lnId", "run").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count("*").cast("int").alias("n_months"), F.max("dq").alias("max_dq"), F.max("last_month").alias("last_month")
    )
    return out.select("lnId", "start_month", "end_month", "n_months", "max_dq", (F.col("end_month") == F.col("last_month")).alias("ongoing"))


def delinquency_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every loan's spells by the files processed so far."""
    return spells_of(_by_month(spark.read.parquet(f"{out_dir}/months")))
