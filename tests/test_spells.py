"""Delinquency spells from reports that arrive in any order."""

from __future__ import annotations

import datetime as dt

from helpers import AS_OF, lines_frame

from loanpanel.rules import read_layouts
from loanpanel.streaming.spells import delinquency_spells, start_delinquency_spells


def report(loan: str, month: int, status) -> str:
    return f"{loan}|{month}|1000|{status}|1|359|||||4|0" + "|" * 20


def test_late_rows_join_spells_and_restarts_repeat_nothing(spark, rules, tmp_path):
    perf = read_layouts(*rules)["perf"]
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))

    def land(name: str, lines: list[str]) -> set[tuple]:
        lines_frame(spark, {name: lines}).coalesce(1).write.mode("append").parquet(landing)
        start_delinquency_spells(spark, landing, perf, AS_OF, out, checkpoint).awaitTermination()
        return {tuple(r) for r in delinquency_spells(spark, out).collect()}

    m = lambda year, month: dt.date(year, month, 1)
    first = [report("A", 201801, 1), report("A", 201712, 0), report("A", 201803, 2), report("A", 201804, 0), report("B", 201812, "RA"), report("A", 201013, 5), report("C", 201801, 0)]
    assert land("/f/1", first) == {("A", m(2018, 1), m(2018, 1), 1, 1, False), ("A", m(2018, 3), m(2018, 3), 1, 2, False), ("B", m(2018, 12), m(2018, 12), 1, -1, True)}
    # A late row fills February, and a repeated file changes nothing.
    joined = {("A", m(2018, 1), m(2018, 3), 3, 4, False), ("B", m(2018, 12), m(2019, 1), 2, 3, True)}
    assert land("/f/2", [report("A", 201802, 4), report("A", 201802, 0), report("B", 201901, 3)]) == joined
    assert land("/f/3", first) == joined
    assert len(list((tmp_path / "out" / "months").glob("batch=*"))) == 3
