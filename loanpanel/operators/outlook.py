"""What the active book will pay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.operators.history import history_struct
from loanpanel.plans.book import LOAN, MONTHLY_LOAN, Book


def cash_flow_projection(book: Book, month: dt.date, yearly_prepayment: float) -> DataFrame:
    """Monthly interest and principal of the loans active in ``month`` until the last one matures.

    Loans pay level instalments at their current rate, and each month a fixed
    share of what is then left is prepaid. Payments are in proportion to the
    balance, so loans of equal rate and remaining term are projected as one,
    and the work does not grow with the number of loans. For the same reason a
    month's opening balance has a closed form: what the instalments alone would
    have left, times what prepayment has spared.
    """
    reports = book.monthly.filter(F.col("month") == F.lit(month)).groupBy(*MONTHLY_LOAN).agg(F.max(history_struct()).alias("r"))
    active = (F.col("r.zb") == "00") & (F.col("r.upb") > 0) & (F.col("r.curRate") != -1) & (F.col("r.rTermLgl") > 0)
    pools = (
        reports.filter(active)
        .join(book.multiplicity(), LOAN)
        .groupBy(F.col("r.curRate").alias("rate"), F.col("r.rTermLgl").alias("n"))
        .agg(F.sum("mult").alias("loans"), F.sum(F.col("r.upb").cast("double") * F.col("mult")).alias("upb"))
    )
    spared = (1 - yearly_prepayment) ** (1 / 12)
    i, n, t = F.col("rate").cast("double") / 1200, F.col("n"), F.col("t")
    growth = lambda months: F.pow(1 + i, months)
    left = F.when(i == 0, (n - t + 1) / n).otherwise((growth(n) - growth(t - 1)) / (growth(n) - 1))
    share = F.when(i == 0, 1 / (n - t + 1)).otherwise(i / (growth(n - t + 1) - 1))
    months = pools.withColumn("t", F.explode(F.sequence(F.lit(1), n))).withColumn("i", i)
    paid = months.withColumn("opening", F.col("upb") * left * F.pow(F.lit(spared), t - 1)).withColumn("scheduled", F.col("opening") * share)
    sums = {
        "opening": F.col("opening"),
        "interest": F.col("opening") * F.col("i"),
        "scheduled": F.col("scheduled"),
        "prepaid": (1 - spared) * (F.col("opening") - F.col("scheduled")),
    }
    out = paid.groupBy("t").agg(F.sum("loans").alias("n_loans"), *[F.round(F.sum(v), 2).alias(k) for k, v in sums.items()])
    return out.select(F.add_months(F.lit(month), t).alias("month"), "n_loans", *sums)
