"""Alerts of serious delinquency from performance files as they land."""

from __future__ import annotations

import datetime as dt

from helpers import AS_OF, lines_frame

from loanpanel.rules import read_layouts
from loanpanel.streaming.status import _alert_writer, serious_delinquency, serious_delinquency_alerts, start_serious_delinquency


def report(loan: str, month: int, status) -> str:
    return f"{loan}|{month}|1000|{status}|1|359|||||4|0" + "|" * 20


def test_late_rows_move_the_alert(spark, rules, tmp_path):
    perf = read_layouts(*rules)["perf"]
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))

    def land(name: str, lines: list[str]) -> int:
        lines_frame(spark, {name: lines}).coalesce(1).write.mode("append").parquet(landing)
        query = start_serious_delinquency(spark, landing, perf, AS_OF, out, checkpoint)
        query.awaitTermination()
        return sum(p.numInputRows for p in query.recentProgress)

    path, march, january = "/f/std/1", dt.date(2018, 3, 1), dt.date(2018, 1, 1)
    assert land(path, [report("A", 201803, 3), report("A", 201804, 4), report("B", 201803, 2)]) == 3
    assert [tuple(r) for r in serious_delinquency(spark, out).collect()] == [(path, "A", march, 2)]
    assert land(path, [report("A", 201801, 5), report("A", 201805, 5)]) == 2
    assert [tuple(r) for r in serious_delinquency(spark, out).collect()] == [(path, "A", january, 4)]
    assert sorted(r["first_month"] for r in serious_delinquency_alerts(spark, out).collect()) == [january, march]


def test_a_batch_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    schema = "fileMonthly string, lnId string, first_month date, n_serious_rows bigint"
    rows = [("/f/std/1", loan, dt.date(2018, 1, 1), 1) for loan in "ABC"]
    _alert_writer(spark, str(tmp_path))(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), 0)
    assert computed.value == 3
    assert serious_delinquency_alerts(spark, str(tmp_path)).count() == 3
