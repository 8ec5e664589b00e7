"""What keeps the jobs' work in proportion on large feeds."""

from __future__ import annotations

import re

from helpers import small_feed

from loanpanel.operators.feed_checks import rows_after_payoff
from loanpanel.operators.history import foreclosure_resolution, last_foreclosures, loan_months, numbered_history
from loanpanel.operators.model import labelled_rows
from loanpanel.plans import jobs
from loanpanel.plans.book import MONTHLY_LOAN, Book

LINE = "A|201801|1000|0|1|359|||||4|0" + "|" * 20


ORIG_LINE = "746|201607|N|204606|10420|000|1|P|77|29|200000|80|4.5|R|N|FRM|AO|SF|60400|{}|N|360|02|Bank|Serv X|||9||2|N"


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def monthly(spark, rules):
    return small_feed(spark, rules, {}, {"/f/std/loans_time_2018Q1.txt": [LINE]}).monthly


def test_rows_after_payoff_meet_by_month(spark, rules):
    """Joined by loan alone, one task would get all rows of a loan that is reported very often."""
    joins = re.findall(r"Join Inner.*", plan_of(rows_after_payoff(monthly(spark, rules))))
    assert len(joins) == 1 and re.search(r"\(month#\d+ = month#\d+\)", joins[0])


def test_scan_tasks_take_small_shares_of_a_file(spark, data_dir):
    own = jobs.feed(spark, str(data_dir / "sf0.001")).spark
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_months_are_parsed_before_they_are_filtered_or_joined(spark, rules):
    rows = monthly(spark, rules)
    for df in (loan_months(rows, MONTHLY_LOAN), numbered_history(rows, MONTHLY_LOAN)):
        assert not [line for line in plan_of(df).splitlines() if "Filter" in line and "make_date" in line]


def test_stored_loan_table_computes_its_rows_once(spark, data_dir, monkeypatch):
    computed = spark.sparkContext.accumulator(0)
    loan_table = Book.loan_table

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    def counted_table(book):
        table = loan_table(book)
        return table.mapInArrow(counted, table.schema)

    monkeypatch.setattr(Book, "loan_table", counted_table)
    assert jobs.stored_loan_table(spark, str(data_dir / "sf0.001")).count() == computed.value > 0


def month_line(loan: str, month: str, status: str = "0", disaster: str = "") -> str:
    fields = LINE.split("|")
    fields[0], fields[1], fields[3], fields[28] = loan, month, status, disaster
    return "|".join(fields)


def paired_book(spark, rules, loans: str, months: list[str]) -> Book:
    return Book(small_feed(spark, rules, {"/f/std/loans_2016Q3.txt": [ORIG_LINE.format(x) for x in loans]}, {"/f/std/loans_time_2016Q3.txt": months}))


def test_foreclosures_are_found_without_sorting_whole_histories(spark, rules):
    plan = last_foreclosures(monthly(spark, rules), MONTHLY_LOAN, "zbUpb")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"  # the one next to the scan


def test_every_loan_has_a_foreclosure_outcome(spark, rules):
    assert [(r.lnId, r.fclMonth.year, r.fclLoss) for r in foreclosure_resolution(monthly(spark, rules)).collect()] == [("A", 1970, 0.0)]


def test_early_defaults_are_labelled_in_one_pass_over_the_months(spark, rules):
    months = [month_line("A", "201608", "3"), month_line("A", "201609"), month_line("B", "201901", "3"), month_line("C", "201608"), month_line("E", "201608", "3", "Y"), month_line("F", "201608", "RA")]
    rows = labelled_rows(paired_book(spark, rules, "AABCDEF", months))
    assert sorted((r.lnId, r.label) for r in rows.collect()) == [("A", 1.0), ("A", 1.0), ("B", 0.0), ("C", 0.0), ("E", 0.0), ("F", 1.0)]
    assert len(re.findall(r"(?:LogicalRDD|LocalRelation) \[path#", plan_of(rows))) == 2


def test_loan_table_collects_failed_fields_instead_of_counting_each(spark, rules):
    months = [month_line("A", "201608", "?"), month_line("A", "201609"), month_line("A", "bad", "?")]
    table = paired_book(spark, rules, "A", months).loan_table()
    counts = {q.field: q.cntFail for q in table.first().qa}
    assert (counts["dqStat"], counts["dq"], counts["month"]) == (2, 2, 1)
    assert plan_of(table).count("array_contains(failed") == 0
