"""Field validation and value repair, driven by the declared rules.

For each field of an accepted line:

1. a blank text (empty after trimming) with a declared default takes the
   default and passes;
2. otherwise the text must parse as the field's kind and lie within its
   inclusive limits (``int``, ``float``, ``month``), or equal one of its codes
   exactly (``code``); ``text`` fields always pass and a blank stays ``''``;
3. a failing field takes its sentinel value and is flagged.

Validation never drops a row.  One wide ``select`` computes every field, so
the whole table is validated in a single pass inside generated code; the
per-field reports (parses, ranges, levels, defaults, sentinels) are built from
the same expressions and unfolded into one row per line and field.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.loan import vintage
from loanpanel.functions.parse import parse_kind
from loanpanel.rules import FieldRule, Layout, month_limit, typed_literal


@dataclass(frozen=True)
class Check:
    """Column expressions that validate one input field."""

    rule: FieldRule
    text: Column
    blank: Column
    parsed: Column  # typed value when the text has the kind's shape, else null
    in_range: Column  # limits or code set passed, given that it parsed
    ok: Column  # final pass flag, defaults included
    value: Column  # repaired, typed value


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_levels(name: str, levels: tuple[str, ...]) -> Column:
    """Exact-text membership in a code set, as one SQL ``IN`` expression."""
    if not levels:
        return F.lit(False)
    return F.expr(f"`{name}` IN ({', '.join(_sql_string(c) for c in levels)})")


def range_test(rule: FieldRule, value: Column, as_of: dt.date) -> Column:
    if not rule.has_range:
        return F.lit(True)
    if rule.kind == "month":
        return value.between(month_limit(rule.lo, as_of), month_limit(rule.hi, as_of))
    if rule.kind == "int":
        return value.between(int(rule.lo), int(rule.hi))
    return value.cast("double").between(float(rule.lo), float(rule.hi))


def check_field(rule: FieldRule, as_of: dt.date) -> Check:
    text = F.col(rule.name)
    blank = text == ""
    parsed = parse_kind(rule.kind, text)
    if rule.kind == "code":
        in_range = in_levels(rule.name, rule.levels)
    elif rule.kind == "text":
        in_range = F.lit(True)
    else:
        in_range = range_test(rule, parsed, as_of)
    if rule.kind == "text":
        ok = F.lit(True)
    else:
        ok = parsed.isNotNull() & F.coalesce(in_range, F.lit(False))
        if rule.dflt is not None:
            ok = blank | ok
    if rule.kind == "text":
        value = text
    else:
        good = F.when(ok, parsed).otherwise(typed_literal(rule, rule.missing))
        value = (
            F.when(blank, typed_literal(rule, rule.dflt)).otherwise(good) if rule.dflt is not None else good
        )
    return Check(rule, text, blank, parsed, in_range, ok, value.cast(rule.spark_type))


def _flag_text(failed: Column) -> Column:
    return F.when(F.size(failed) > 0, F.concat(F.lit(":"), F.array_join(failed, ":"), F.lit(":"))).otherwise(
        F.lit("")
    )


def names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order.

    Built with ``concat_ws``, ``split`` and ``array_remove`` rather than an
    array filter, so that the projection stays inside generated code and each
    condition appears twice in the plan. Names are joined and split only where
    a condition holds, as in most rows none does.
    """
    none = F.array().cast("array<string>")
    if not pairs:
        return none
    joined = F.concat_ws(",", *[F.when(cond, F.lit(n)) for n, cond in pairs])
    return F.when(reduce(or_, [cond for _, cond in pairs]), F.array_remove(F.split(joined, ","), "")).otherwise(none)


def validate(scanned: DataFrame, layout: Layout, as_of: dt.date, *keep: str) -> DataFrame:
    """Validated, typed rows of one layout.

    Columns: path, line_no, the columns ``keep``, the input fields, the layout's derived fields and
    ``failed``, the failed field names (derived ones included) in field order.

    The work is laid out as a chain of narrow projections (parse, check,
    repair, derive).  Each step reads the previous step's columns more than
    once, so the optimizer keeps the steps apart instead of copying every
    parse into every test; the plan stays small and each step's generated
    code stays within the JVM's method limits.
    """
    rules = list(layout.inputs)
    # 1. parse: typed value (or null) of numeric and month fields, code-set test of codes.
    parsed = scanned.select(
        "path",
        "line_no",
        *keep,
        *[F.col(r.name) for r in rules],
        *[parse_kind(r.kind, F.col(r.name)).alias(f"_p_{r.name}") for r in rules if r.kind in _PARSED],
        *[in_levels(r.name, r.levels).alias(f"_l_{r.name}") for r in rules if r.kind == "code"],
    )

    # 2. check: pass flag of every field.
    def ok_expr(r: FieldRule) -> Column:
        if r.kind == "text":
            return F.lit(True)
        if r.kind == "code":
            good = F.col(f"_l_{r.name}")
        else:
            p = F.col(f"_p_{r.name}")
            good = p.isNotNull() & F.coalesce(range_test(r, p, as_of), F.lit(False))
        if r.dflt is not None:
            good = (F.col(r.name) == "") | good
        return good

    checked = parsed.select(
        "path",
        "line_no",
        *keep,
        *[F.col(r.name) for r in rules],
        *[F.col(f"_p_{r.name}") for r in rules if r.kind in _PARSED],
        *[ok_expr(r).alias(f"_ok_{r.name}") for r in rules],
    )

    # 3. repair: defaults, parsed values or sentinels, and the failed inputs.
    def value_expr(r: FieldRule) -> Column:
        if r.kind == "text":
            return F.col(r.name)
        good = F.col(f"_p_{r.name}") if r.kind in _PARSED else F.col(r.name)
        v = F.when(F.col(f"_ok_{r.name}"), good).otherwise(typed_literal(r, r.missing))
        if r.dflt is not None:
            v = F.when(F.col(r.name) == "", typed_literal(r, r.dflt)).otherwise(v)
        return v.cast(r.spark_type)

    needed = [n for n in _DERIVED_INPUTS if n in layout.input_names]
    failed_inputs = names_where([(r.name, ~F.col(f"_ok_{r.name}")) for r in rules if r.kind != "text"])
    typed = checked.select(
        "path",
        "line_no",
        *keep,
        *[value_expr(r).alias(r.name) for r in rules],
        *[F.col(f"_ok_{n}") for n in needed],
        failed_inputs.alias("_failed_inputs"),
    )

    # 4. derive.
    derived_cols, derived_ok = _derived(layout, as_of)
    derived_failed = [(r.name, ~derived_ok[r.name]) for r in layout.derived if r.name in derived_ok]
    failed = (
        F.concat(F.col("_failed_inputs"), names_where(derived_failed)) if derived_failed else F.col("_failed_inputs")
    )
    out = typed.select(
        "path",
        "line_no",
        *keep,
        *layout.input_names,
        *[expr.alias(n) for n, expr in derived_cols.items()],
        failed.alias("failed"),
    )
    flag_name = [r.name for r in layout.derived if r.name.startswith("qa")]
    if flag_name:
        cols = [c for c in out.columns if c != "failed"]
        out = out.select(*cols, _flag_text(F.col("failed")).alias(flag_name[0]), "failed")
    return out


_PARSED = ("int", "float", "month")


# Input fields whose pass flags derived fields read.
_DERIVED_INPUTS = ("opb", "ltv", "dqStat")


def _derived(layout: Layout, as_of: dt.date) -> tuple[dict[str, Column], dict[str, Column]]:
    """Derived field values and, for those with rules of their own, pass flags."""
    names = {r.name for r in layout.derived}
    values: dict[str, Column] = {}
    oks: dict[str, Column] = {}
    if "fileStatic" in names:
        values["fileStatic"] = F.col("path")
    if "fileMonthly" in names:
        values["fileMonthly"] = F.col("path")
    if "vintage" in names:
        values["vintage"] = vintage(F.col("fpDt"))
    if "propVal" in names:
        rule = layout.rule("propVal")
        raw = F.when(
            F.col("_ok_opb") & F.col("_ok_ltv"),
            (F.col("opb") / (F.col("ltv") / 100).cast("float")).cast("float"),
        )
        ok = raw.isNotNull() & range_test(rule, raw, as_of)
        values["propVal"] = F.when(ok, raw).otherwise(typed_literal(rule, rule.missing)).cast("float")
        oks["propVal"] = ok
    if "dq" in names:
        rule = layout.rule("dq")
        raw = F.when(F.col("_ok_dqStat"), F.col("dqStat").try_cast("int"))
        ok = raw.isNotNull() & range_test(rule, raw, as_of)
        values["dq"] = F.when(ok, raw).otherwise(typed_literal(rule, rule.missing)).cast("int")
        oks["dq"] = ok
    if "reo" in names:
        values["reo"] = F.when(F.col("dqStat") == "RA", F.lit("Y")).otherwise(F.lit("N"))
    ordered = {r.name: values[r.name] for r in layout.derived if r.name in values}
    return ordered, oks


# ---------------------------------------------------------------------------
# Per-field reports: one row per line and field.


def _staged(scanned: DataFrame, rules: list[FieldRule], as_of: dt.date) -> tuple[DataFrame, dict[str, Check]]:
    """Parse every field once in its own projection; checks then read the parsed columns."""
    staged = scanned.select(
        "path",
        "line_no",
        *[F.col(r.name) for r in rules],
        *[parse_kind(r.kind, F.col(r.name)).alias(f"_p_{r.name}") for r in rules if r.kind in _PARSED],
        *[in_levels(r.name, r.levels).alias(f"_l_{r.name}") for r in rules if r.kind == "code"],
    )
    checks = {}
    for r in rules:
        text = F.col(r.name)
        blank = text == ""
        if r.kind in _PARSED:
            parsed = F.col(f"_p_{r.name}")
            in_range = range_test(r, parsed, as_of)
            ok = parsed.isNotNull() & F.coalesce(in_range, F.lit(False))
        elif r.kind == "code":
            parsed, in_range = text, F.col(f"_l_{r.name}")
            ok = in_range
        else:
            parsed, in_range, ok = text, F.lit(True), F.lit(True)
        if r.dflt is not None and r.kind != "text":
            ok = blank | ok
        checks[r.name] = Check(r, text, blank, parsed, in_range, ok, parsed)
    return staged, checks


def _unfold(scanned: DataFrame, layout: Layout, rules: list[FieldRule], as_of: dt.date, make, keep) -> DataFrame:
    """Build one struct per field with ``make`` and unfold them into rows.

    ``keep(check)`` decides, per field, whether a line yields a row.
    """
    if not rules:
        raise ValueError(f"layout {layout.name} has no field of the requested kinds")
    staged, checks = _staged(scanned, rules, as_of)
    items = [F.when(keep(checks[r.name]), F.struct(F.lit(r.name).alias("field"), *make(checks[r.name]))) for r in rules]
    return (
        staged.select(F.lit(layout.name).alias("layout"), "path", "line_no", F.explode(F.array(*items)).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .select("layout", "path", "line_no", "_c.*")
    )


def typed_columns(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Whether each non-blank numeric or month text parses as its kind."""
    rules = [r for r in layout.inputs if r.kind in ("int", "float", "month")]
    return _unfold(
        scanned,
        layout,
        rules,
        as_of,
        lambda c: [c.text.alias("text"), c.parsed.isNotNull().alias("parses")],
        lambda c: ~c.blank,
    )


def check_numeric_range(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Parsed integer and decimal values tested against their limits."""
    rules = [r for r in layout.inputs if r.kind in ("int", "float")]
    return _unfold(
        scanned,
        layout,
        rules,
        as_of,
        lambda c: [c.parsed.cast("double").alias("value"), F.coalesce(c.in_range, F.lit(False)).alias("in_range")],
        lambda c: c.parsed.isNotNull(),
    )


def check_date_range(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Parsed months tested against their floor and ceiling."""
    rules = [r for r in layout.inputs if r.kind == "month"]
    return _unfold(
        scanned,
        layout,
        rules,
        as_of,
        lambda c: [c.parsed.alias("value"), F.coalesce(c.in_range, F.lit(False)).alias("in_range")],
        lambda c: c.parsed.isNotNull(),
    )


def check_levels(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Non-blank coded texts tested against their code sets."""
    rules = [r for r in layout.inputs if r.kind == "code"]
    return _unfold(
        scanned,
        layout,
        rules,
        as_of,
        lambda c: [c.text.alias("text"), c.in_range.alias("legal")],
        lambda c: ~c.blank,
    )


def fill_defaults(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Blank fields that take their declared default (and pass)."""
    rules = [r for r in layout.inputs if r.dflt is not None]
    return _unfold(
        scanned,
        layout,
        rules,
        as_of,
        lambda c: [F.lit(c.rule.dflt).alias("value")],
        lambda c: c.blank,
    )


def fill_missing(scanned: DataFrame, layout: Layout, as_of: dt.date) -> DataFrame:
    """Failed input fields with their text and the sentinel that replaces it."""
    return _unfold(
        scanned,
        layout,
        list(layout.inputs),
        as_of,
        lambda c: [c.text.alias("text"), F.lit(c.rule.missing).alias("value")],
        lambda c: ~c.ok,
    )


def row_qa_flags(validated: DataFrame, layout: Layout) -> DataFrame:
    """Failed field names of each validated row as ``:a:b:`` text, with a count."""
    return validated.select(
        F.lit(layout.name).alias("layout"),
        "path",
        "line_no",
        "lnId",
        _flag_text(F.col("failed")).alias("qa"),
        F.size("failed").cast("int").alias("n_failed"),
    )
