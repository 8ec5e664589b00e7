"""Line splitting and field rules at their boundaries, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import small_feed

from loanpanel.functions.loan import loan_bucket
from loanpanel.operators.validate import validate
from loanpanel.rules import FieldRule, Layout
from loanpanel.sources import lines

AS_OF = dt.date(2022, 1, 1)


def rule(pos, name, kind, lo=None, hi=None, dflt=None, missing="-1", levels=(), derived=False):
    return FieldRule("t", pos, name, kind, lo, hi, dflt, missing, derived, name, tuple(levels))


TEXT3 = Layout("t", (rule(0, "a", "text"), rule(1, "b", "text"), rule(2, "c", "text")))


def frame(spark, texts):
    return spark.createDataFrame([("/x/t_2020Q1.txt", i + 1, s) for i, s in enumerate(texts)], "path string, line_no bigint, line string")


def test_split_respects_quotes_and_trims(spark):
    df = frame(spark, ['a|"b | c"| d ', ' "q" |x|"', "", "1|2", "1|2|3|4", '"|"|"|"|x'])
    got = {r.line_no: (r.a, r.b, r.c) for r in lines.scan(df, TEXT3).collect()}
    assert got == {1: ("a", "b | c", "d"), 2: ("q", "x", '"'), 6: ("|", "|", "x")}
    bad = {r.line_no: r.n_fields for r in lines.malformed(df, TEXT3).collect()}
    assert bad == {3: 1, 4: 2, 5: 4}


def test_numeric_month_and_code_rules(spark):
    layout = Layout(
        "t",
        (
            rule(0, "n", "int", "1", "4"),
            rule(1, "x", "float", "0", "15"),
            rule(2, "m", "month", "199901", "AS_OF", missing="197001"),
            rule(3, "c", "code", missing="X", levels=("Y", "N")),
            rule(4, "d", "code", dflt="N", missing="X", levels=("Y", "N")),
        ),
    )
    cases = [
        # text of n, x, m, c, d  ->  values, failed names
        (("1", "0", "199901", "Y", ""), (1, 0.0, dt.date(1999, 1, 1), "Y", "N"), []),
        (("4", "15", "202201", "N", "Y"), (4, 15.0, dt.date(2022, 1, 1), "N", "Y"), []),
        (("0", "15.5", "202202", "y", "y"), (-1, -1.0, dt.date(1970, 1, 1), "X", "X"), ["n", "x", "m", "c", "d"]),
        (("5", "1e1", "201013", "", "N"), (-1, -1.0, dt.date(1970, 1, 1), "X", "N"), ["n", "x", "m", "c"]),
        (("12.6", "-0", "20101", "YY", ""), (-1, 0.0, dt.date(1970, 1, 1), "X", "N"), ["n", "m", "c"]),
        (("99999999999", "NaN", "", "N", ""), (-1, -1.0, dt.date(1970, 1, 1), "N", "N"), ["n", "x", "m"]),
    ]
    rows = [("/x/t.txt", i + 1, *c[0]) for i, c in enumerate(cases)]
    scanned = spark.createDataFrame(rows, "path string, line_no bigint, n string, x string, m string, c string, d string")
    got = {r.line_no: r for r in validate(scanned, layout, AS_OF).collect()}
    for i, (_, values, failed) in enumerate(cases):
        r = got[i + 1]
        assert (r.n, r.x, r.m, r.c, r.d) == values, i
        assert r.failed == failed, i


def test_loan_bucket_examples(spark):
    df = spark.createDataFrame([("F10Q10000001",), ("F10Q10000002",), ("F10Q10000003",), ("F1",)], "lnId string")
    got = {r.lnId: r.b for r in df.select("lnId", loan_bucket(F.col("lnId")).alias("b")).collect()}
    assert got == {"F10Q10000001": 16, "F10Q10000002": 17, "F10Q10000003": 13, "F1": 0}


def test_text_files_keep_line_numbers(spark, tmp_path):
    a = tmp_path / "std" / "loans_2020Q1.txt"
    a.parent.mkdir()
    a.write_text("".join(f"{i}|x|y\n" for i in range(1, 2001)), encoding="utf-8")
    b = tmp_path / "std" / "loans_time_2020Q1.txt"
    b.write_text("only|one|line\n\n", encoding="utf-8")
    got = lines.read_line_files(spark, [str(a), str(b)]).collect()
    first = sorted((r.line_no, r.line) for r in got if r.path.endswith("loans_2020Q1.txt"))
    assert first == [(i, f"{i}|x|y") for i in range(1, 2001)]
    second = sorted((r.line_no, r.line) for r in got if r.path.endswith("time_2020Q1.txt"))
    assert second == [(1, "only|one|line"), (2, "")]


def test_odd_characters_neither_pass_nor_stop_a_job(spark):
    layout = Layout("t", (rule(0, "n", "int", "0", "900"), rule(1, "x", "float", "0", "90"), rule(2, "m", "month", "199901", "AS_OF", missing="197001")))
    texts = [f"750{end}|12.5{end}|201003{end}" for end in ("", "\r", "\x85", "\u2028", "\n")]
    rows = validate(lines.scan(frame(spark, texts), layout), layout, AS_OF).collect()
    assert {r.line_no: list(r.failed) for r in rows} == {1: []} | {i: ["n", "x", "m"] for i in range(2, 6)}


def test_quotes_come_off_whatever_they_enclose(spark):
    df = frame(spark, ['"a\u2028b"|"c|\nd"|e', '"a"|\x00|"', '\x00|"|"|b"c', 'a|b"|c', '"a|b"|c"|d'])
    got = {r.line_no: (r.a, r.b, r.c) for r in lines.scan(df, TEXT3).collect()}
    assert got == {1: ("a\u2028b", "c|\nd", "e"), 2: ("a", "\x00", '"'), 3: ("\x00", "|", 'b"c'), 4: ("a", 'b"', "c"), 5: ("a|b", 'c"', "d")}


def test_filters_on_validated_fields_do_not_repeat_the_split(spark, rules):
    feed = small_feed(spark, rules, {}, {"/f/std/loans_time_2018Q1.txt": ["A|201801|1000|3|1|359|||||4|0" + "|" * 20]})
    splits = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("split(")
    rows = feed.monthly.select("lnId", "month", "dq")
    serious = rows.filter("dq >= 3 and month > date'2017-01-01'")
    assert splits(serious) == splits(rows)
    assert serious.count() == 1
