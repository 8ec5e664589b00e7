"""The book: the loan table of every regular delivery folder, and its grains.

Book-level analytics are defined on the nested loan table (one row per
origination row of a file pair, holding the loan's monthly history).  They
are computed here without unnesting that table: the same rows are reached
from two flat grains that Spark can aggregate map-side and shuffle evenly,

* ``loans``: one row per (pair, loan) of the monthly rows with per-loan
  aggregates (row count, ever 90 days delinquent, terminal and foreclosure
  values);
* ``months``: one row per (pair, loan, valid month) with that month's report
  (the last history element of the month) and flags over its rows;

each joined to the origination rows on (folder, quarter, lnId).  A loan
delivered on two origination lines therefore counts twice, exactly as the
loan table holds it twice, and a loan with millions of restated rows is
reduced to one row per month before any join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.loan import age_from_first_pay
from loanpanel.operators import history as H
from loanpanel.plans.feed import Feed
from loanpanel.plans.loan_table import loan_table

# Folders of standard and non-standard deliveries; late files lie elsewhere and have no partners.
REGULAR_FOLDERS = r"/(std|excl)/\z"

PAIR = ["folder", "quarter"]
LOAN = ["folder", "quarter", "lnId"]
MONTHLY_LOAN = ["folder", "quarter", "fileMonthly", "lnId"]


class Book:
    """Loan-table views over the chosen folders, by default all regular deliveries.

    A chosen folder that lacks a file stops the load; it is never left out.
    """

    def __init__(self, feed: Feed, folders: list[str] | None = None):
        self.feed = feed
        self.chosen = F.col("folder").rlike(REGULAR_FOLDERS) if folders is None else F.col("folder").isin(*folders)
        feed.check_paired(self.chosen)

    def _in_folders(self, df: DataFrame) -> DataFrame:
        return df.filter(self.chosen)

    @cached_property
    def static(self) -> DataFrame:
        """Validated origination rows of the book's folders."""
        return self._in_folders(self.feed.static)

    @cached_property
    def monthly(self) -> DataFrame:
        """Validated performance rows of the book's folders."""
        return self._in_folders(self.feed.monthly)

    def loan_table(self) -> DataFrame:
        return loan_table(self.static, self.monthly, self.feed.orig, self.feed.perf)

    def history_rows(self) -> DataFrame:
        """The loan table's history, one row per loan row and element."""
        rows = self.static.select(*LOAN, "fileStatic", "fpDt").join(H.numbered_history(self.monthly, MONTHLY_LOAN), LOAN)
        at = H.HISTORY_FIELDS.index("eLtv")
        age = age_from_first_pay(F.col("fpDt"), F.col("month")).alias("ageFpDt")
        return rows.select("lnId", "fileStatic", "fileMonthly", "pos", *H.HISTORY_FIELDS[:at], age, *H.HISTORY_FIELDS[at:])

    # -- grains --------------------------------------------------------------
    @cached_property
    def loans(self) -> DataFrame:
        """One row per (pair, loan) with history: counts, terminal and event values."""
        return self.monthly.groupBy(*MONTHLY_LOAN).agg(
            F.count("*").cast("int").alias("n_rows"),
            F.max((F.col("dq") >= 3).cast("int")).alias("ever_90"),
            F.min(F.when((F.col("dq") >= 3) | (F.col("reo") == "Y"), F.col("month"))).alias("first_serious_month"),
            F.max("month").alias("last_month"),
            *H.terminal_aggs(),
            H.foreclosure_agg(),
        ).select(
            *MONTHLY_LOAN, "n_rows", "ever_90", "first_serious_month", "last_month",
            *H.TERMINAL_FIELDS, *H.foreclosure_columns(),
        )

    @cached_property
    def months(self) -> DataFrame:
        """One row per (pair, loan, valid month) with the month's report and flags."""
        return H.loan_months(self.monthly, MONTHLY_LOAN)

    def loan_rows(self, *static_cols: str) -> DataFrame:
        """Rows of the loan table: origination columns joined to per-loan values."""
        s = self.static.select(*LOAN, "path", "line_no", *[c for c in static_cols if c not in LOAN])
        return s.join(self.loans, LOAN, "inner")

    def multiplicity(self, *static_cols: str) -> DataFrame:
        """Number of origination rows per loan and value of ``static_cols``.

        Weighting a per-loan fact by it counts every loan row once, repeats
        included, without expanding the facts row by row.
        """
        return self.static.groupBy(*LOAN, *static_cols).agg(F.count("*").alias("mult"))

    def row_months(self, *static_cols: str) -> DataFrame:
        """Valid months of loan rows, weighted by origination multiplicity."""
        return self.months.join(self.multiplicity(*static_cols), LOAN, "inner")
