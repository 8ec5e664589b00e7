"""The nested loan table: one row per origination row with its whole history.

Plan, for any set of file pairs:

1. the validated performance rows are grouped once by (pair, loan); the same
   aggregation builds the ordered history, the terminal maxima, the last
   foreclosure, the modification events, the last total modification loss
   and the per-field failure counts, all combined map-side;
2. the validated origination rows are joined to that one-row-per-loan result
   on (folder, quarter, lnId); both sides have about a row per loan, so it is a
   plain shuffle join (Spark may broadcast a side it measures as small);
3. one ``select`` lays out the 56 columns, adds the age from the first payment
   month to every history element and attaches a description to every column.

Loans missing on either side of a pair are dropped by the inner join, as are
performance files without an origination partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.loan import age_from_first_pay, loan_bucket, standard_flag, zip3
from loanpanel.operators import history as H
from loanpanel.rules import Layout

PAIR_KEYS = ["folder", "quarter"]
JOIN_KEYS = ["folder", "quarter", "lnId"]

# Descriptions of the loan table's own columns; the others take the rule's text.
OWN_DESCRIPTIONS = {
    "zip3": "first three digits of the property postal code, 000 when the code failed",
    "bucket": "stable bucket 0 to 19 computed from the loan id, for sampling and partitioning",
    "standard": "Y for loans of standard deliveries, N for non-standard (excl) deliveries",
    "monthly.ageFpDt": "loan age in months counted from the first payment month (month before it is 0); -1000 when that month failed",
    "fclMonth": "month of the last foreclosure row, 1970-01-01 when the loan has none",
    "mod.modMonth": "month of a modification event",
    "mod.modCLoss": "modification loss reported in the event month",
    "mod.stepMod": "step modification flag of the event month",
    "qa.field": "name of a field that failed validation",
    "qa.cntFail": "number of rows in which the field failed; 1 for origination fields",
    "allFail": "fields that failed in the origination row, then monthly fields that failed in every monthly row",
}


def failing_fields(layout: Layout) -> list[str]:
    """Fields of a layout that can fail: non-text inputs and ruled derived fields."""
    out = [r.name for r in layout.inputs if r.kind != "text"]
    out += [r.name for r in layout.derived if r.has_range]
    return out


def history_by_loan(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Every per-loan aggregate of the loan table in one grouping of the monthly rows."""
    return monthly.groupBy(*keys).agg(
        H.history_agg(),
        *H.terminal_aggs(),
        H.foreclosure_agg(),
        H.modification_agg(),
        H.modification_total_agg(),
        F.count("*").cast("int").alias("n_rows"),
        H.failed_names_agg(),
    ).select(
        *keys,
        "monthly",
        *H.TERMINAL_FIELDS,
        *H.foreclosure_columns(),
        H.modification_total_column(),
        "mod",
        "n_rows",
        H.failed_names_column(),
    )


def _describe(name: str, descr: dict[str, str]) -> dict:
    return {"comment": descr.get(name, "")}


def descriptions(orig: Layout, perf: Layout) -> dict[str, str]:
    """Description of every leaf column, keyed by name or ``group.field``."""
    base: dict[str, str] = {}
    for layout in (perf, orig):
        for r in layout.rules:
            base[r.name] = r.descr
    out = dict(base)
    for f in H.HISTORY_FIELDS:
        out[f"monthly.{f}"] = base.get(f, "")
    out.update(OWN_DESCRIPTIONS)
    return out


def assemble(static: DataFrame, hist: DataFrame, orig: Layout, perf: Layout) -> DataFrame:
    """Join origination rows to their loan's history and lay out the loan table."""
    d = descriptions(orig, perf)
    j = static.join(hist, JOIN_KEYS, "inner")

    def c(name: str, expr: Column | None = None) -> Column:
        return (expr if expr is not None else F.col(name)).alias(name, metadata=_describe(name, d))

    names = orig.input_names
    head = names[: names.index("zip")]
    tail = names[names.index("lnId") + 1:]

    def element(e: Column) -> Column:
        parts = []
        for f in H.HISTORY_FIELDS:
            if f == "eLtv":
                parts.append(
                    age_from_first_pay(F.col("fpDt"), e["month"]).alias(
                        "ageFpDt", metadata=_describe("monthly.ageFpDt", d)
                    )
                )
            parts.append(e[f].alias(f, metadata=_describe(f"monthly.{f}", d)))
        return F.struct(*parts)

    def mod_struct(e: Column) -> Column:
        return F.struct(
            *[e[f].alias(f, metadata=_describe(f"mod.{f}", d)) for f in ("modMonth", "modCLoss", "stepMod")]
        )

    qa, all_fail = H.quality_lists()
    qa_named = F.transform(
        qa,
        lambda q: F.struct(
            q["field"].alias("field", metadata=_describe("qa.field", d)),
            q["cntFail"].alias("cntFail", metadata=_describe("qa.cntFail", d)),
        ),
    )
    return j.select(
        *[c(n) for n in head],
        c("zip3", zip3(F.col("zip"))),
        c("lnId"),
        c("bucket", loan_bucket(F.col("lnId"))),
        *[c(n) for n in tail],
        c("fileStatic"),
        c("vintage"),
        c("propVal"),
        c("standard", standard_flag(F.col("fileStatic"))),
        c("monthly", F.transform("monthly", element)),
        *[c(n) for n in H.TERMINAL_FIELDS],
        c("fileMonthly"),
        c("fclMonth"),
        *[c(n) for n in H.FCL_AMOUNTS],
        c("modTLoss"),
        c("mod", F.transform("mod", mod_struct)),
        c("qa", qa_named),
        c("allFail", all_fail),
    )


def loan_table(static: DataFrame, monthly: DataFrame, orig: Layout, perf: Layout) -> DataFrame:
    """The loan table of the file pairs present in both inputs.

    ``static`` and ``monthly`` are validated rows carrying ``folder``,
    ``quarter`` and ``failed``.
    """
    hist = history_by_loan(monthly, [*PAIR_KEYS, "fileMonthly", "lnId"])
    return assemble(static, hist, orig, perf)
