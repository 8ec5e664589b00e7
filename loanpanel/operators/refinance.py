"""Refinancing: which paid-off loan a new one replaced, and how prepayment responds to rates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.loan import FAILED_MONTH, zip3
from loanpanel.plans.book import LOAN, MONTHLY_LOAN, Book

# Purposes of loans that replace another one: cash-out, no-cash-out and any other refinance.
REFINANCES = ("C", "N", "R")
PREPAID = "01"


def _balance_band(balance: Column, width: float) -> Column:
    """Number of the band that a balance lies in; bands are equally wide in proportion."""
    return F.floor(F.log(balance) / math.log(width)).cast("int")


def refinance_matches(book: Book, months: int = 3, low: float = 0.8, high: float = 1.5) -> DataFrame:
    """For refinances that name no earlier loan, the paid-off loan that each most likely replaced.

    Candidates lie in the same postal prefix, were paid off in the first
    payment month or up to ``months`` before, and left a balance of which the
    new one is ``low`` to ``high`` times. Both ranges become equal keys: a
    refinance looks into each of its months and into the two or so balance
    bands that can hold its range, and a paid-off loan has one of each.
    """
    static = book.static.select(*LOAN, "path", "line_no", "fpDt", "opb", "purpose", "preHarpLnId", zip3(F.col("zip")).alias("zip3"))
    payoff = F.max(F.when((F.col("zb") == PREPAID) & (F.col("month") != F.lit(FAILED_MONTH)), F.col("month"))).alias("payoff_month")
    loans = book.monthly.groupBy(*LOAN).agg(F.max("zbUpb").alias("zbUpb"), payoff)
    rows = static.join(loans, LOAN)

    # A loan delivered several times is one candidate.
    paid = rows.filter((F.col("zbUpb") > 0) & F.col("payoff_month").isNotNull())
    old_upb = F.col("old_upb").cast("double")
    paid = paid.select("zip3", "payoff_month", F.col("lnId").alias("old_lnId"), F.col("zbUpb").alias("old_upb")).distinct()
    paid = paid.withColumn("band", _balance_band(old_upb, high / low))

    unnamed = F.col("purpose").isin(*REFINANCES) & (F.col("preHarpLnId") == "")
    known = (F.col("fpDt") != F.lit(FAILED_MONTH)) & (F.col("opb") > 0) & (F.col("zip3") != "000")
    opb = F.col("opb").cast("double")
    new = rows.filter(unnamed & known).select("path", "line_no", "lnId", "fpDt", "opb", "zip3")
    # One band more on either side, so that rounding in the logarithm loses none.
    bands = F.sequence(_balance_band(opb / high, high / low) - 1, _balance_band(opb / low, high / low) + 1)
    sought = new.withColumn("band", F.explode(bands)).withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(months))))
    sought = sought.withColumn("payoff_month", F.add_months("fpDt", -F.col("back")))

    pairs = sought.join(paid, ["zip3", "payoff_month", "band"]).filter((F.col("lnId") != F.col("old_lnId")) & opb.between(low * old_upb, high * old_upb))
    closeness = F.struct(F.abs(opb - old_upb), F.datediff(F.lit(FAILED_MONTH), "payoff_month"), F.col("old_lnId"), F.col("payoff_month"), F.col("old_upb"))
    row = ["path", "line_no", "lnId", "fpDt", "opb"]
    by_old = pairs.groupBy(*row, "old_lnId").agg(F.min(closeness).alias("best"))
    best = by_old.groupBy(*row).agg(F.count("*").alias("n_matches"), F.min("best").alias("best"))
    return best.select(F.col("path").alias("fileStatic"), "lnId", "fpDt", "opb", "n_matches", "best.old_lnId", "best.payoff_month", "best.old_upb")


def refinance_incentive_curve(book: Book, step: float = 0.25) -> DataFrame:
    """Monthly prepayment by the rate that a borrower could save, in steps of ``step`` percent.

    A month's market rate is the balance-weighted rate of the loans whose first
    payment falls into it. Reports are first counted by month and rate, so the
    market rates join a small table.
    """
    dated = book.multiplicity("fpDt", "rate", "opb")
    # The market rate is that of loan rows, so loans without history are left out.
    with_history = dated.join(book.monthly.select(*LOAN).distinct(), LOAN, "left_semi")
    weight = F.col("opb").cast("double") * F.col("mult")
    market = (
        with_history.filter((F.col("rate") != -1) & (F.col("opb") != -1) & (F.col("fpDt") != F.lit(FAILED_MONTH)))
        .groupBy(F.col("fpDt").alias("month"))
        .agg((F.sum(F.col("rate").cast("double") * weight) / F.sum(weight)).alias("market"))
    )
    of_loan = Window.partitionBy(*MONTHLY_LOAN).orderBy("month")
    following = F.lead(F.struct("month", F.col("report.zb").alias("zb"))).over(of_loan)
    reports = book.months.select(*MONTHLY_LOAN, "month", "report", following.alias("next"))
    active = (F.col("report.zb") == "00") & (F.col("report.upb") > 0) & (F.col("report.curRate") != -1)
    at_risk = reports.filter(active & (F.col("next.month") == F.add_months("month", 1)))
    counted = (
        at_risk.join(book.multiplicity(), LOAN)
        .groupBy("month", F.col("report.curRate").alias("rate"))
        .agg(F.sum("mult").alias("n_at_risk"), F.sum(F.when(F.col("next.zb") == PREPAID, F.col("mult")).otherwise(0)).alias("n_prepaid"))
    )
    incentive = (F.floor((F.col("rate").cast("double") - F.col("market")) / step) * (100 * step)).cast("int")
    out = counted.join(market, "month").groupBy(incentive.alias("incentive")).agg(F.sum("n_at_risk").alias("n_at_risk"), F.sum("n_prepaid").alias("n_prepaid"))
    smm = F.col("n_prepaid") / F.col("n_at_risk")
    return out.select("incentive", "n_at_risk", "n_prepaid", smm.alias("smm"), (1 - F.pow(1 - smm, 12)).alias("cpr"))
