"""What changes between deliveries: restated months, releases of the origination data and servicer transfers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.loan import FAILED_MONTH, servicer_key
from loanpanel.operators.validate import validate
from loanpanel.rules import Layout
from loanpanel.sources import lines

REPORT = ["upb", "dq", "reo", "zb"]


def restated_history(monthly: DataFrame, listing: DataFrame) -> DataFrame:
    """One report per loan and month: the one that arrived last, beside what was first reported.

    Reports are ordered by their file's arrival, unlisted files first, then by
    path and line. First and last come from one aggregation, so a month with
    very many restatements is reduced before it is shuffled.
    """
    dated = monthly.filter(F.col("month") != F.lit(FAILED_MONTH)).join(listing.select("path", "arrived"), "path", "left")
    report = F.struct("arrived", "path", "line_no", *REPORT)
    ends = dated.groupBy("lnId", "month").agg(F.max(report).alias("last"), F.min(report).alias("first"), F.count("*").alias("n_reports"))
    same = F.struct(*[F.col(f"last.{c}") for c in REPORT]).eqNullSafe(F.struct(*[F.col(f"first.{c}") for c in REPORT]))
    return ends.select(
        "lnId", "month", *[F.col(f"last.{c}").alias(c) for c in [*REPORT, "path", "line_no"]],
        F.col("first.upb").alias("first_upb"), F.col("first.dq").alias("first_dq"), "n_reports", (~same).alias("restated"),
    )


def _numbered(orig_lines: DataFrame, release_lines: DataFrame, orig: Layout) -> tuple[DataFrame, DataFrame]:
    """Accepted lines of every delivery with its number ``n`` (0 for the first), and each release's date by number."""
    dates = release_lines.select("released").distinct()
    dates = dates.withColumn("n", F.row_number().over(Window.orderBy("released")))  # one row for each release
    first = lines.scan(orig_lines, orig).withColumn("n", F.lit(0))
    later = lines.scan(release_lines, orig, "released").join(F.broadcast(dates), "released").drop("released")
    return first.unionByName(later).filter(F.col("lnId") != ""), dates


def _latest(*columns: str) -> Column:
    """The values of a loan's last line in a delivery, by path and line number."""
    return F.max_by(F.struct(*columns), F.struct("path", "line_no"))


def release_changes(orig_lines: DataFrame, release_lines: DataFrame, orig: Layout) -> DataFrame:
    """Loans added, removed or changed by each release of the origination data, and the changed fields in file order.

    Every delivery is set beside the one before by a grouping on loan and
    delivery number, where a delivery also counts as "before" for the next.
    """
    fields = [f for f in orig.input_names if f != "lnId"]
    rows, dates = _numbered(orig_lines, release_lines, orig)
    state = rows.groupBy("n", "lnId").agg(_latest(*fields).alias("now"))
    none = F.lit(None).cast(state.schema["now"].dataType)
    before = state.select((F.col("n") + 1).alias("n"), "lnId", none.alias("now"), F.col("now").alias("before"))
    both = state.withColumn("before", none).unionByName(before).groupBy("n", "lnId").agg(F.first("now", True).alias("now"), F.first("before", True).alias("before"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"now.{f}") != F.col(f"before.{f}"), F.lit(f)) for f in fields]))
    kind = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.size(changed) > 0, "changed")
    # Joining the dates drops the first delivery and the "before" of a release that is still to come.
    out = both.select("n", "lnId", kind.alias("change"), changed.alias("fields")).filter("change is not null")
    return out.join(F.broadcast(dates), "n").select("released", "lnId", "change", "fields")


def servicer_transfers(orig_lines: DataFrame, release_lines: DataFrame, orig: Layout) -> DataFrame:
    """Every change of a loan's servicer from one delivery that names one to the next, numbered by loan."""
    rows, dates = _numbered(orig_lines, release_lines, orig)
    named = rows.withColumn("key", servicer_key(F.col("servicer"))).filter("key != ''")
    state = named.groupBy("n", "lnId").agg(_latest("key")["key"].alias("to_servicer"))
    by_loan = Window.partitionBy("lnId").orderBy("n")
    moved = state.withColumn("from_servicer", F.lag("to_servicer").over(by_loan)).filter("from_servicer != to_servicer")
    numbered = moved.withColumn("transfer_no", F.row_number().over(by_loan))
    return numbered.join(F.broadcast(dates), "n").select("lnId", "released", "transfer_no", "from_servicer", "to_servicer")


def loan_versions(orig_lines: DataFrame, release_lines: DataFrame, orig: Layout, as_of: dt.date) -> DataFrame:
    """Every version of a loan's validated origination data with the period in which it held.

    A version is a longest run of deliveries that follow each other and hold
    the loan with equal data. It holds from ``valid_from``, null for the first
    delivery, until before ``valid_to``, null for the last. A loan left out of
    a delivery has no version for it.
    """
    fields = [f for f in orig.input_names if f != "lnId"]
    rows, dates = _numbered(orig_lines, release_lines, orig)
    last = rows.groupBy("n", "lnId").agg(_latest("path", "line_no", *fields).alias("d")).select("n", "lnId", "d.*")
    data = validate(last, orig, as_of, "n").select("n", "lnId", F.struct(*fields).alias("data"))
    by_loan = Window.partitionBy("lnId").orderBy("n")
    continues = (F.lag("n").over(by_loan) == F.col("n") - 1) & (F.lag("data").over(by_loan) == F.col("data"))
    numbered = data.withColumn("new", (~F.coalesce(continues, F.lit(False))).cast("int")).withColumn("version", F.sum("new").over(by_loan).cast("int"))
    runs = numbered.groupBy("lnId", "version").agg(F.min("n").alias("start"), (F.max("n") + 1).alias("stop"), F.first("data").alias("data"))
    for number, name in (("start", "valid_from"), ("stop", "valid_to")):
        runs = runs.join(F.broadcast(dates.select(F.col("n").alias(number), F.col("released").alias(name))), number, "left")
    return runs.select("lnId", "version", "valid_from", "valid_to", "data.*")
