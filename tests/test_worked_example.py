"""A hand-worked quarter: four origination lines and ten performance lines.

The loans are made up for the test.  Loan 1 is clean and prepaid, loan 2 is
dirty and foreclosed, loan 3 has a failed first payment month and two
modification events, loan 4 has no history and loan 5 no origination line.
"""

import datetime as dt

import pytest
from helpers import small_feed

from loanpanel.plans.book import Book
from loanpanel.plans.loan_table import loan_table

ORIG = "/feeds/t/std/orig_2010Q1.txt"
PERF = "/feeds/t/std/perf_time_2010Q1.txt"

ORIG_LINES = [
    "760|201003|N|204002|16740|000|1|P|80|35|200000|80|5.25|R|N|FRM|NC|SF|28200|F10Q10000001|P|360|02|Bank A|Servicer A|||9||2|N",
    "9999|201004|9|204003||000|1|I|999|999|150000|999|5.5|B|N|FRM|FL|CO|33100|F10Q10000002|C|360|01|Bank B|Servicer B|||9||9|N",
    "700|201013|Y|204003|16740|25|1|P|95|41|190000|95|5|C|N|FRM|NC|PU|09000|F10Q10000003|P|360|01|Bank A|Servicer A|||H||2|N",
    "720|201003|N|204002|16740|000|1|P|70|30|140000|70|5|R|N|FRM|NC|SF|28200|F10Q10000004|N|360|01|Bank A|Servicer A|||9||2|N",
]

PERF_LINES = [
    "F10Q10000001|201004|0|0|2|358|||01|201004|5.25|0|||||||||||||||199750|||||0",
    "F10Q10000001|201002|200000|0|0|360|||||5.25|0||||||||||||||||||||200000",
    "F10Q10000001|201003|199750|0|1|359|||||5.25|0||||||||||||||||||||199750",
    "F10Q10000002|201004|150000|0|1|359|||||5.5|0||||||||||||||999||||||150000",
    "F10Q10000002|201005|150000|1|2|358|||||5.5|0||||||||||||||999||||||150000",
    "F10Q10000002|201006|0|RA|3|357|||09|201006|5.5|0|201004||100000||-8000|-3000||-5000||-58000||||999|150000|||||0",
    "F10Q10000003|201004|190000|0|1|359|||||5|0||||||||||||||||||||190000",
    "F10Q10000003|201005|190000|2|2|358||Y|||4|0|||||||||||120|Y|||||||120|190000",
    "F10Q10000003|201006|189750|0|3|357||P|||4|0|||||||||||||||||||110|189750",
    "F10Q10000005|201004|90000|0|1|359|||||5|0||||||||||||||||||||90000",
]


@pytest.fixture(scope="module")
def example_rules(spark, rules):
    """The sample's rule tables with the code sets this example assumes.

    The example uses a real metro code and real state codes, and treats the
    postal prefix 090 as unassigned.
    """
    from pyspark.sql import functions as F

    rule_df, level_df = rules
    extra = spark.createDataFrame(
        [("orig", "msaD", "16740"), ("orig", "state", "NC"), ("orig", "state", "FL")], "layout string, field string, code string"
    )
    kept = level_df.filter(~((F.col("field") == "zip") & (F.col("code") == "09000")))
    return rule_df, kept.unionByName(extra)


@pytest.fixture(scope="module")
def feed(spark, example_rules):
    return small_feed(spark, example_rules, {ORIG: ORIG_LINES}, {PERF: PERF_LINES})


@pytest.fixture(scope="module")
def table(feed):
    rows = loan_table(feed.static, feed.monthly, feed.orig, feed.perf).collect()
    return {r["lnId"]: r for r in rows}


def d(y, m):
    return dt.date(y, m, 1)


def test_inner_join_keeps_three_loans(table):
    assert sorted(table) == ["F10Q10000001", "F10Q10000002", "F10Q10000003"]
    assert {r["standard"] for r in table.values()} == {"Y"}


def test_origination_values(table):
    one, two, three = (table[f"F10Q1000000{i}"] for i in (1, 2, 3))
    assert [one.fico, two.fico, three.fico] == [760, -1, 700]
    assert [one.msaD, two.msaD, three.msaD] == ["16740", "00000", "16740"]
    assert [one.vintage, two.vintage, three.vintage] == ["2010Q1", "2010Q2", "1970Q1"]
    assert [one.propVal, two.propVal, three.propVal] == [250000.0, -1.0, 200000.0]
    assert [one.zip3, two.zip3, three.zip3] == ["282", "331", "000"]
    assert [one.bucket, two.bucket, three.bucket] == [16, 17, 13]


def test_history(table):
    one, two, three = (table[f"F10Q1000000{i}"] for i in (1, 2, 3))
    assert [e.month for e in one.monthly] == [d(2010, 2), d(2010, 3), d(2010, 4)]
    assert [e.dq for e in one.monthly] == [0, 0, 0]
    assert [e.ageFpDt for e in one.monthly] == [0, 1, 2]
    assert [e.dq for e in two.monthly] == [0, 1, -1]
    assert [e.reo for e in two.monthly] == ["N", "N", "Y"]
    assert [e.eLtv for e in two.monthly] == [-1, -1, -1]
    assert [e.ageFpDt for e in two.monthly] == [1, 2, 3]
    assert [e.dq for e in three.monthly] == [0, 2, 0]
    assert [e.eLtv for e in three.monthly] == [0, 0, 0]
    assert [e.ageFpDt for e in three.monthly] == [-1000, -1000, -1000]


def test_terminal_and_foreclosure(table):
    one, two, three = (table[f"F10Q1000000{i}"] for i in (1, 2, 3))
    assert (one.zbDt, one.zbUpb) == (d(2010, 4), 199750.0)
    assert (two.zbDt, two.zbUpb) == (d(2010, 6), 150000.0)
    assert (three.zbDt, three.zbUpb) == (d(1970, 1), 0.0)
    assert (one.fclMonth, one.fclProNet, one.fclLoss) == (d(1970, 1), 0.0, 0.0)
    assert (two.fclMonth, two.fclProNet, two.fclLoss) == (d(2010, 6), 100000.0, -58000.0)


def test_modifications(table):
    one, three = table["F10Q10000001"], table["F10Q10000003"]
    assert one.mod == []
    assert [(m.modMonth, m.modCLoss, m.stepMod) for m in three.mod] == [
        (d(2010, 5), 120.0, "Y"),
        (d(2010, 6), 110.0, "N"),
    ]
    assert three.modTLoss == 0.0


def test_quality(table):
    one, two, three = (table[f"F10Q1000000{i}"] for i in (1, 2, 3))
    assert one.qa == [] and one.allFail == []
    assert [(q.field, q.cntFail) for q in two.qa] == [
        ("cltv", 1), ("dti", 1), ("fico", 1), ("firstTime", 1), ("ltv", 1), ("propVal", 1), ("dq", 1), ("eLtv", 3),
    ]
    assert two.allFail == ["cltv", "dti", "fico", "firstTime", "ltv", "propVal", "eLtv"]
    assert [(q.field, q.cntFail) for q in three.qa] == [("fpDt", 1), ("zip", 1)]
    assert three.allFail == ["fpDt", "zip"]


def test_schema_layout(feed):
    t = loan_table(feed.static, feed.monthly, feed.orig, feed.perf)
    assert len(t.columns) == 56
    leaves = sum(len(f.dataType.elementType.fields) if f.dataType.typeName() == "array" and f.dataType.elementType.typeName() == "struct" else 1 for f in t.schema.fields)
    assert leaves == 75
    assert t.columns[18:21] == ["zip3", "lnId", "bucket"]
    assert t.schema["monthly"].dataType.elementType.names[14] == "ageFpDt"


def test_book_counts_each_loan_row(feed):
    from loanpanel.operators import portfolio as P

    book = Book(feed, folders=["/feeds/t/std/"])
    got = {r.vintage: (r.n_loans, r.n_ever_90) for r in P.ever_delinquent_by_vintage(book).collect()}
    assert got == {"2010Q1": (1, 0), "2010Q2": (1, 0), "1970Q1": (1, 0)}


def test_field_reports(feed):
    from loanpanel.operators import validate as V

    def found(report, condition, *columns, layout=feed.orig, scanned=feed.scanned_static):
        return sorted(tuple(r[c] for c in ("line_no", "field", *columns)) for r in report(scanned, layout, feed.as_of).filter(condition).collect())

    assert found(V.typed_columns, "not parses", "text") == [(3, "fpDt", "201013")]
    assert found(V.check_numeric_range, "not in_range", "value") == [(2, "cltv", 999.0), (2, "dti", 999.0), (2, "fico", 9999.0), (2, "ltv", 999.0)]
    assert found(V.check_date_range, "line_no = 1", "value", "in_range") == [(1, "fpDt", d(2010, 3), True), (1, "matDt", d(2040, 2), True)]
    assert found(V.check_levels, "not legal", "text") == [(2, "firstTime", "9"), (3, "zip", "09000")]
    assert found(V.fill_defaults, "field = 'msaD'", "value") == [(2, "msaD", "00000")]
    assert [(n, f) for n, f, _ in found(V.fill_missing, "true", "value")] == [
        (2, "cltv"), (2, "dti"), (2, "fico"), (2, "firstTime"), (2, "ltv"), (3, "fpDt"), (3, "zip"),
    ]
    flags = {r.line_no: (r.qa, r.n_failed) for r in V.row_qa_flags(feed.static, feed.orig).collect()}
    assert flags[1][1] == 0 and flags[3] == (":fpDt:zip:", 2) and flags[2][1] == 6


def test_joins_and_counts(feed):
    from loanpanel.operators import feed_checks as C
    from loanpanel.sources import lines

    joined = sorted((r.line_no, r.lnId, r.n_months) for r in C.join_static_history(feed.static, feed.monthly).collect())
    assert joined == [(i, f"F10Q1000000{i}", 3) for i in (1, 2, 3)]
    assert [r.lnId for r in C.loans_without_history(feed.static, feed.monthly).collect()] == ["F10Q10000004"]
    assert [(r.lnId, r.n_rows) for r in C.history_without_loans(feed.static, feed.monthly).collect()] == [("F10Q10000005", 1)]
    malformed = lines.malformed(feed.orig_lines, feed.orig)
    (row,) = C.loan_count_reconciliation(feed.manifest, feed.static, feed.monthly, malformed).collect()
    assert tuple(row)[2:] == (4, 4, 4, 3, 1, 1, 0)
    after = C.rows_after_payoff(feed.monthly).collect()
    assert after == []
