"""Declared field rules of the two delivery layouts.

A layout is the ordered list of fields of one file kind (``orig`` for
origination lines, ``perf`` for monthly performance lines).  Each field has a
kind (``int``, ``float``, ``month``, ``code`` or ``text``), optional inclusive
limits, an optional default that replaces a blank, and the sentinel that
replaces a failed value.  Derived fields follow the input fields.

The rules are data: they are read from a rules table and a code-level table
and turned into Column expressions when a plan is built.  Both tables are
small and fixed in size (tens of rules, a few thousand codes), so they are
counted first and only then brought to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARK_TYPES = {
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "month": T.DateType(),
    "code": T.StringType(),
    "text": T.StringType(),
}


@dataclass(frozen=True)
class FieldRule:
    layout: str
    pos: int
    name: str
    kind: str
    lo: str | None
    hi: str | None
    dflt: str | None
    missing: str
    derived: bool
    descr: str
    levels: tuple[str, ...] = field(default=(), repr=False)

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]

    @property
    def has_range(self) -> bool:
        return self.kind in ("int", "float", "month") and self.lo is not None and self.hi is not None


@dataclass(frozen=True)
class Layout:
    name: str
    rules: tuple[FieldRule, ...]

    @property
    def inputs(self) -> tuple[FieldRule, ...]:
        return tuple(r for r in self.rules if not r.derived)

    @property
    def derived(self) -> tuple[FieldRule, ...]:
        return tuple(r for r in self.rules if r.derived)

    @property
    def input_names(self) -> list[str]:
        return [r.name for r in self.inputs]

    def rule(self, name: str) -> FieldRule:
        for r in self.rules:
            if r.name == name:
                return r
        raise KeyError(f"layout {self.name} has no field {name}")


def read_layouts(rules: DataFrame, levels: DataFrame) -> dict[str, Layout]:
    """Build the layouts from a rules table and a code-level table.

    ``rules`` has columns layout, pos, field, kind, lo, hi, dflt, missing,
    derived, descr; rows equal in (layout, pos) are copies and are kept once.
    ``levels`` has columns layout, field, code.
    """
    rule_rows = rules.select("layout", "pos", "field", "kind", "lo", "hi", "dflt", "missing", "derived", "descr").dropDuplicates(["layout", "pos"]).collect()
    level_rows = levels.select("layout", "field", "code").distinct().collect()
    codes: dict[tuple[str, str], set[str]] = {}
    for r in level_rows:
        codes.setdefault((r["layout"], r["field"]), set()).add(r["code"])
    by_layout: dict[str, list[FieldRule]] = {}
    for r in rule_rows:
        by_layout.setdefault(r["layout"], []).append(
            FieldRule(
                layout=r["layout"],
                pos=int(r["pos"]),
                name=r["field"],
                kind=r["kind"],
                lo=r["lo"],
                hi=r["hi"],
                dflt=r["dflt"],
                missing=r["missing"],
                derived=bool(r["derived"]),
                descr=r["descr"],
                levels=tuple(sorted(codes.get((r["layout"], r["field"]), ()))),
            )
        )
    return {
        name: Layout(name, tuple(sorted(rs, key=lambda x: x.pos))) for name, rs in by_layout.items()
    }


def month_limit(text: str, as_of: dt.date):
    """Column for a month limit: ``yyyyMM``, ``AS_OF`` or ``AS_OF+<months>``."""
    if text.startswith("AS_OF"):
        rest = text[len("AS_OF"):]
        months = int(rest) if rest else 0
        return F.add_months(F.lit(as_of), months)
    return F.lit(dt.date(int(text[:4]), int(text[4:6]), 1))


def typed_literal(rule: FieldRule, text: str):
    """The rule's default or sentinel text as a literal of the field's type."""
    if rule.kind == "month":
        return F.lit(dt.date(int(text[:4]), int(text[4:6]), 1))
    if rule.kind == "int":
        return F.lit(int(text)).cast("int")
    if rule.kind == "float":
        return F.lit(float(text)).cast("float")
    return F.lit(text)
