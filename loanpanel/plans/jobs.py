"""Jobs over a feed stored as Parquet tables under one folder.

Every job takes a Spark session and the folder holding the feed's tables
(``orig_lines``, ``perf_lines``, ``landing_files``, ``field_rules`` and
``field_levels``, each ``<name>.parquet``) and returns a lazy DataFrame; the
caller decides whether to write, show or collect it.  Jobs that validate take
the month that date ceilings refer to as ``as_of``.  Each job works in a
session of its own with ``loanpanel.session.JOB_SETTINGS``; the caller's
settings stay as they are.  Jobs that must store
something (the quarantine of malformed lines, the described loan table)
write it under the shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.functions.loan import EXIT_ZB_CODES, FAILED_MONTH, age_from_first_pay, loan_bucket, standard_flag
from loanpanel.functions.loan import zip3 as zip3_of
from loanpanel.operators import deliveries as D
from loanpanel.operators import feed_checks as C
from loanpanel.operators import history as H
from loanpanel.operators import model as M
from loanpanel.operators import outlook as O
from loanpanel.operators import portfolio as P
from loanpanel.operators import quality as Q
from loanpanel.operators import refinance as R
from loanpanel.operators import validate as V
from loanpanel.plans.book import REGULAR_FOLDERS, Book
from loanpanel.plans.feed import AS_OF, Feed
from loanpanel.plans.loan_table import JOIN_KEYS, loan_table
from loanpanel.plans.sinks import append_table, data_dictionary as describe, read_table, scratch_path, stored, write_table
from loanpanel.session import tuned
from loanpanel.sources import landing, lines

# Default parameters of the parameterised jobs.
SNAPSHOT_MONTH = dt.date(2019, 12, 1)
LAST_MONTH = dt.date(2021, 12, 1)
YEARLY_PREPAYMENT = 0.06
SAMPLE_BUCKETS = (0, 7)
NEW_FILES_SINCE = dt.datetime(2022, 1, 4, tzinfo=dt.timezone.utc)
TOP_K = 10


def feed(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> Feed:
    """The feed under ``root``, read by a session with the job settings."""
    return Feed.from_dir(tuned(spark), root, as_of)


def _load_static_cols(f: Feed) -> list[str]:
    return ["path", "line_no", *f.orig.input_names, "fileStatic", "vintage", "propVal", "qaStatic"]


def _load_monthly_cols(f: Feed) -> list[str]:
    return ["path", "line_no", *f.perf.input_names, "fileMonthly", "dq", "reo", "qaMonthly"]


# -- sources -----------------------------------------------------------------


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).manifest


def unpaired_quarters(spark: SparkSession, root: str) -> DataFrame:
    return landing.unpaired_quarters(feed(spark, root).manifest)


def new_files_since(spark: SparkSession, root: str, since: dt.datetime = NEW_FILES_SINCE, loaded: list[str] | None = None) -> DataFrame:
    f = feed(spark, root)
    done = spark.createDataFrame([(p,) for p in (loaded or [])], "path string")
    return landing.new_files_since(f.listing, since, done)


def file_completeness(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return landing.file_completeness(f.listing, f.orig_lines, f.perf_lines)


def scan_static(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).scanned_static


def scan_monthly(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).scanned_monthly


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines with a wrong field count into their own table and read it back."""
    f = feed(spark, root)
    bad = lines.malformed(f.orig_lines, f.orig).unionByName(lines.malformed(f.perf_lines, f.perf))
    path = scratch_path(spark, "malformed_lines")
    write_table(bad, path, sort_within=["path", "line_no"])
    return read_table(spark, path)


def source_lineage(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return lines.lineage(f.scanned_static, f.orig).unionByName(lines.lineage(f.scanned_monthly, f.perf))


# -- validation ----------------------------------------------------------------


def _both(f: Feed, fn) -> DataFrame:
    return fn(f.scanned_static, f.orig, f.as_of).unionByName(fn(f.scanned_monthly, f.perf, f.as_of))


def typed_columns(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.typed_columns)


def check_numeric_range(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.check_numeric_range)


def check_date_range(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.check_date_range)


def check_levels(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.check_levels)


def fill_defaults(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.fill_defaults)


def fill_missing(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _both(feed(spark, root, as_of), V.fill_missing)


def row_qa_flags(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return V.row_qa_flags(f.static, f.orig).unionByName(V.row_qa_flags(f.monthly, f.perf))


def load_static(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return f.static.select(*_load_static_cols(f))


def load_monthly(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return f.monthly.select(*_load_monthly_cols(f))


# -- derived fields ------------------------------------------------------------


def vintage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return feed(spark, root, as_of).static.select("path", "line_no", "lnId", "fpDt", "vintage")


def property_value(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = feed(spark, root, as_of).static
    return s.select("path", "line_no", "lnId", "opb", "ltv", "propVal", F.array_contains("failed", "propVal").alias("failed"))


def delinquency_months(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    m = feed(spark, root, as_of).monthly
    return m.select("path", "line_no", "lnId", "dqStat", "dq", F.array_contains("failed", "dq").alias("failed"))


def reo_flag(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return feed(spark, root, as_of).monthly.select("path", "line_no", "lnId", "dqStat", "reo")


def zip3(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = feed(spark, root, as_of).static
    return s.select("path", "line_no", "lnId", "zip", zip3_of(F.col("zip")).alias("zip3"))


def loan_bucket_ids(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    ids = feed(spark, root, as_of).scanned_static.select("lnId").distinct()
    return ids.select("lnId", loan_bucket(F.col("lnId")).alias("bucket"))


def standard_flag_paths(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    paths = feed(spark, root, as_of).orig_lines.select("path").distinct()
    return paths.select("path", standard_flag(F.col("path")).alias("standard"))


def age_from_first_pay_rows(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age of every performance row of a joined loan, per origination row."""
    f = feed(spark, root, as_of)
    s = f.static.select(*JOIN_KEYS, "fileStatic", F.col("line_no").alias("static_line_no"), "fpDt")
    m = f.monthly.select(*JOIN_KEYS, F.col("line_no").alias("perf_line_no"), "month")
    return s.join(m, JOIN_KEYS, "inner").select(
        "fileStatic", "static_line_no", "perf_line_no", "lnId", "fpDt", "month",
        age_from_first_pay(F.col("fpDt"), F.col("month")).alias("ageFpDt"),
    )


# -- per-loan history ------------------------------------------------------------


def collect_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return H.collect_history(feed(spark, root, as_of).monthly)


def terminal_values(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return H.terminal_values(feed(spark, root, as_of).monthly)


def foreclosure_resolution(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return H.foreclosure_resolution(feed(spark, root, as_of).monthly)


def modification_events(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return H.modification_events(feed(spark, root, as_of).monthly)


def modification_total_loss(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return H.modification_total_loss(feed(spark, root, as_of).monthly)


# -- quality -----------------------------------------------------------------------


def qa_monthly_counts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return Q.qa_monthly_counts(f.monthly, f.perf)


def qa_static_counts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Q.qa_static_counts(feed(spark, root, as_of).static)


def qa_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return Q.qa_summary(f.static, f.monthly, f.perf)


def attach_qa(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return Q.attach_qa(f.static, f.monthly, f.perf)


def field_failure_rates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return Q.field_failure_rates(f.static, f.monthly, f.orig, f.perf)


def raw_field_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return Q.raw_field_profile(f.scanned_static, f.orig).unionByName(Q.raw_field_profile(f.scanned_monthly, f.perf))


# -- joins and feed checks -----------------------------------------------------------


def join_static_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return C.join_static_history(f.static, f.monthly)


def loans_without_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return C.loans_without_history(f.static, f.monthly)


def history_without_loans(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return C.history_without_loans(f.static, f.monthly)


def duplicate_static_loans(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return C.duplicate_static_loans(f.scanned_static, f.orig.input_names)


def duplicate_history_months(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    return C.duplicate_history_months(f.scanned_monthly, f.perf, f.as_of)


def history_gaps(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.history_gaps(feed(spark, root, as_of).monthly)


def rows_after_payoff(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.rows_after_payoff(feed(spark, root, as_of).monthly)


def harp_refinance_chains(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.harp_refinance_chains(spark, feed(spark, root, as_of).static)


def loan_count_reconciliation(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = feed(spark, root, as_of)
    bad = lines.malformed(f.orig_lines, f.orig).unionByName(lines.malformed(f.perf_lines, f.perf))
    return C.loan_count_reconciliation(f.manifest, f.static, f.monthly, bad)


def restated_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The current report of every loan and month, late restatements included."""
    f = feed(spark, root, as_of)
    return D.restated_history(f.monthly, f.listing)


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each later release of the origination data (``release_lines``) changed."""
    f = feed(spark, root)
    return D.release_changes(f.orig_lines, f.spark.read.parquet(f"{root}/release_lines.parquet"), f.orig)


def servicer_transfer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every move of a loan to another servicer over the releases."""
    f = feed(spark, root)
    return D.servicer_transfers(f.orig_lines, f.spark.read.parquet(f"{root}/release_lines.parquet"), f.orig)


def loan_versions(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each version of the loans' origination data over the releases, with the dates between which it held."""
    f = feed(spark, root, as_of)
    return D.loan_versions(f.orig_lines, f.spark.read.parquet(f"{root}/release_lines.parquet"), f.orig, f.as_of)


# -- the loan table ----------------------------------------------------------------------


def load_directory(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The loan table of every regular delivery folder; a missing file stops it."""
    return Book(feed(spark, root, as_of)).loan_table()


def load_quarter(spark: SparkSession, root: str, folder: str | None = None, quarter: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The loan table of one pair of files, by default the last quarter of the first regular folder."""
    f = feed(spark, root, as_of)
    if folder is None or quarter is None:
        pairs = f.manifest.filter(F.col("folder").rlike(REGULAR_FOLDERS) & F.col("static_path").isNotNull() & F.col("monthly_path").isNotNull())
        last = pairs.agg(F.max_by(F.struct("folder", "quarter"), F.struct("quarter", "folder")).alias("p")).first()["p"]
        folder, quarter = last["folder"], last["quarter"]
    pair = (F.col("folder") == folder) & (F.col("quarter") == quarter)
    f.check_paired(pair)
    return loan_table(f.static.filter(pair), f.monthly.filter(pair), f.orig, f.perf)


def stored_loan_table(spark: SparkSession, root: str, path: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the standard loans' table to the new folder ``path``, append the non-standard loans, and read it back."""
    f = feed(spark, root, as_of)
    path = path or scratch_path(spark, "loan_table")
    table = stored(Book(f).loan_table(), "loan-rows")  # computed once for both writes
    standard = standard_flag(F.col("fileStatic")) == "Y"
    write_table(table.filter(standard), path, mode="errorifexists")
    append_table(table.filter(~standard), path)
    return read_table(spark, path)


def unnest_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The loan table's history as flat rows, built without the nested table."""
    return Book(feed(spark, root, as_of)).history_rows()


def data_dictionary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store one quarter's loan table with its descriptions, then describe the stored table."""
    path = scratch_path(spark, "loan_table")
    write_table(load_quarter(spark, root, as_of=as_of), path)
    return describe(spark, read_table(spark, path))


# -- book analytics --------------------------------------------------------------------------


def _book(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> Book:
    return Book(feed(spark, root, as_of))


def ever_delinquent_by_vintage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.ever_delinquent_by_vintage(_book(spark, root, as_of))


def delinquency_transition_matrix(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.delinquency_transition_matrix(_book(spark, root, as_of))


def vintage_roll_rates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.vintage_roll_rates(_book(spark, root, as_of))


def vintage_default_curve(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.vintage_default_curve(_book(spark, root, as_of))


def prepayment_speed(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.prepayment_speed(_book(spark, root, as_of))


def loss_severity(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.loss_severity(_book(spark, root, as_of))


def dq_distribution_by_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.dq_distribution_by_month(_book(spark, root, as_of))


def cure_rates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.cure_rates(_book(spark, root, as_of))


def zero_balance_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans leaving the book per year and zero-balance reason."""
    m = _book(spark, root, as_of).monthly
    rows = m.filter(F.col("zb").isin(*EXIT_ZB_CODES) & (F.col("month") != F.lit(FAILED_MONTH)))
    return rows.groupBy(F.year("month").alias("year"), "zb").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("fileMonthly", "lnId").alias("n_loans"),
        F.coalesce(F.sum(F.when(F.col("zbUpb") != -1, F.col("zbUpb").cast("double"))), F.lit(0.0)).alias("total_zbupb"),
    )


def forbearance_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.forbearance_summary(_book(spark, root, as_of))


def book_snapshot_as_of(spark: SparkSession, root: str, month: dt.date = SNAPSHOT_MONTH, as_of: dt.date = AS_OF) -> DataFrame:
    return P.book_snapshot_as_of(_book(spark, root, as_of), month)


def weighted_origination_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.weighted_origination_profile(feed(spark, root, as_of).static)


def balance_runoff(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.balance_runoff(_book(spark, root, as_of))


def balance_rollforward(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.balance_rollforward(_book(spark, root, as_of))


def top_servicers_by_balance(spark: SparkSession, root: str, k: int = TOP_K, as_of: dt.date = AS_OF) -> DataFrame:
    return P.top_servicers_by_balance(_book(spark, root, as_of), k)


def modification_redefault(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.modification_redefault(_book(spark, root, as_of))


def survival_by_vintage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.survival_by_vintage(_book(spark, root, as_of))


def fico_quantiles_by_vintage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.fico_quantiles_by_vintage(feed(spark, root, as_of).static)


def approx_active_loans_by_state_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.approx_active_loans_by_state_month(_book(spark, root, as_of))


def delinquency_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.delinquency_forecast(_book(spark, root, as_of))


def servicer_portfolio(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.servicer_portfolio(_book(spark, root, as_of))


def bucket_sample(spark: SparkSession, root: str, buckets: tuple[int, ...] = SAMPLE_BUCKETS, as_of: dt.date = AS_OF) -> DataFrame:
    return P.bucket_sample(_book(spark, root, as_of), list(buckets))


def default_risk_model(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Early-default scores of the 2018-2019 vintages from a model fitted on 2014-2017."""
    return M.default_risk_model(_book(spark, root, as_of))


def portfolio_totals(spark: SparkSession, root: str, month: dt.date = LAST_MONTH, as_of: dt.date = AS_OF) -> DataFrame:
    return P.portfolio_totals(_book(spark, root, as_of), month)


def delinquency_paths(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.delinquency_paths(_book(spark, root, as_of))


def cash_flow_projection(spark: SparkSession, root: str, month: dt.date = LAST_MONTH, yearly_prepayment: float = YEARLY_PREPAYMENT, as_of: dt.date = AS_OF) -> DataFrame:
    return O.cash_flow_projection(_book(spark, root, as_of), month, yearly_prepayment)


def refinance_matches(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.refinance_matches(_book(spark, root, as_of))


def refinance_incentive_curve(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.refinance_incentive_curve(_book(spark, root, as_of))
