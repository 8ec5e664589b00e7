"""Jobs on a small delivery made up for the test, with every expected row written out.

Loan A1 is prepaid in September and still reported in October; its July report
is repeated and August is missing. A2 stands on two origination lines with
different failures. A3 has no history, A4 no origination line. B1 is a
non-standard loan. A late file has no partner.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lines_frame, listing_frame

from loanpanel.plans import jobs

STD, EXCL = "/feeds/t/std/loans_2016Q2.txt", "/feeds/t/excl/loans_excl_2016Q2.txt"
STD_TIME, EXCL_TIME, LATE = "/feeds/t/std/loans_time_2016Q2.txt", "/feeds/t/excl/loans_excl_time_2016Q2.txt", "/feeds/t/late/loans_time_2017Q3.txt"

ORIG = "fico fpDt firstTime matDt msaD mi units occ cltv dti opb ltv rate channel pPen amType state propType zip lnId purpose term numBorr seller servicer sConform preHarpLnId program harp valMthd io".split()
PERF = "lnId month upb dqStat age rTermLgl defectDt mod zb zbDt curRate defrl lpDt fclProMi fclProNet fclProMw fclExp fclLExp fclPExp fclTaxes fclMExp fclLoss modTLoss stepMod payPl eLtv zbUpb accrInt dqDis bap modCLoss intUpb".split()

CLEAN = dict(zip(ORIG, "746|201607|N|204606|10420|000|1|P|77|29|200000|80|4.5|R|N|FRM|AO|SF|60400|A1|N|360|02|Bank|Serv X|||9||2|N".split("|"), strict=True))
REPORT = dict.fromkeys(PERF, "") | {"dqStat": "0", "age": "1", "rTermLgl": "359", "curRate": "4.5", "defrl": "0"}


def line(base: dict, **changed) -> str:
    return "|".join(str(v) for v in (base | changed).values())


def month(m: int) -> dt.date:
    return dt.date(2016, m, 1)


@pytest.fixture(scope="module")
def root(spark, rules, tmp_path_factory) -> str:
    orig = {
        STD: [
            line(CLEAN),
            line(CLEAN, lnId="A2", fico=9999, ltv=999, opb=100000, rate=5, servicer="serv  x"),
            line(CLEAN, lnId="A2", fico=9999, ltv=50, opb=100000, rate=5, servicer="Other"),
            line(CLEAN, lnId="A3", fico=700, ltv=60, opb=300000, rate=4),
            "x|y",
        ],
        EXCL: [line(CLEAN, lnId="B1", fico=650, ltv=50, opb=50000, rate=6, dti="U", servicer="Other")],
    }
    perf = {
        STD_TIME: [
            line(REPORT, lnId="A1", month=201607, upb=200000),
            line(REPORT, lnId="A1", month=201607, upb=200000),
            line(REPORT, lnId="A1", month=201609, upb=0, zb="01", zbDt=201609, zbUpb=199000),
            line(REPORT, lnId="A1", month=201610, upb=100),
            line(REPORT, lnId="A2", month=201608, upb="U", curRate="junk"),
            line(REPORT, lnId="A2", month=201609, upb=99000, curRate="junk", dqStat=3),
            line(REPORT, lnId="A4", month=201607, upb=1),
            "",
        ],
        EXCL_TIME: [line(REPORT, lnId="B1", month=201607, upb=50000, dqStat=1)],
        LATE: [line(REPORT, lnId="A1", month=201607, upb=5)],
    }
    folder = str(tmp_path_factory.mktemp("feed"))
    rule_table, levels = rules
    tables = {
        "orig_lines": lines_frame(spark, orig),
        "perf_lines": lines_frame(spark, perf),
        "landing_files": listing_frame(spark, [*orig, *perf, "/feeds/t/std/guide.pdf"]),
        "field_rules": rule_table,
        "field_levels": levels,
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def rows(spark, root):
    """The sorted rows of a job as tuples, lists and structs as tuples too."""

    def plain(v):
        return tuple(map(plain, v)) if isinstance(v, (list, tuple)) else v

    return lambda job, **how: sorted((plain(r) for r in job(spark, root, **how).collect()), key=repr)


def test_files_are_paired_by_folder_and_quarter(rows):
    assert rows(jobs.file_manifest) == [
        ("/feeds/t/excl/", "2016Q2", EXCL, EXCL_TIME),
        ("/feeds/t/late/", "2017Q3", None, LATE),
        ("/feeds/t/std/", "2016Q2", STD, STD_TIME),
    ]
    assert rows(jobs.standard_flag_paths) == [(EXCL, "N"), (STD, "Y")]


def test_every_accepted_line_names_its_file(rows):
    accepted = [("orig", STD, "A1 A2 A2 A3"), ("orig", EXCL, "B1"), ("perf", STD_TIME, "A1 A1 A1 A1 A2 A2 A4"), ("perf", EXCL_TIME, "B1"), ("perf", LATE, "A1")]
    want = [(layout, path, n, loan, path) for layout, path, loans in accepted for n, loan in enumerate(loans.split(), 1)]
    assert rows(jobs.source_lineage) == sorted(want, key=repr)


def test_stored_table_describes_each_column(spark, root):
    got = jobs.data_dictionary(spark, root).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 76))
    assert len({r.column_name for r in got}) == 75 and all(r.description for r in got)
    texts = {r.field: r.descr for r in spark.read.parquet(f"{root}/field_rules.parquet").collect()}
    by_name = {r.column_name: (r.data_type, r.description) for r in got}
    assert [r.column_name for r in got][:4] == ["fico", "fpDt", "firstTime", "matDt"]
    assert by_name["fico"] == ("int", texts["fico"])
    assert by_name["monthly.upb"] == ("float", texts["upb"])
    assert by_name["monthly.ageFpDt"][0] == "bigint"
    assert got[-1].column_name == "allFail" and got[-1].data_type == "array<string>"
    own = {"zip3", "bucket", "standard", "monthly.ageFpDt", "fclMonth", "mod.modMonth", "mod.modCLoss", "mod.stepMod", "qa.field", "qa.cntFail", "allFail"}
    assert {n for n, (_, text) in by_name.items() if text != texts.get(n.split(".")[-1])} == own


def test_failures_of_repeated_loans_pool(rows):
    assert rows(jobs.qa_static_counts) == [(EXCL, "B1", "dti", 1), (STD, "A2", "fico", 2), (STD, "A2", "ltv", 1), (STD, "A2", "propVal", 1)]
    assert rows(jobs.qa_monthly_counts) == [(STD_TIME, "A2", "curRate", 2, 2), (STD_TIME, "A2", "upb", 1, 2)]


def test_failures_are_attached_to_loan_rows(rows):
    monthly = (("curRate", 2), ("upb", 1))
    assert rows(jobs.attach_qa) == [
        (EXCL, 1, "B1", ("dti",), ()),
        (STD, 1, "A1", (), ()),
        (STD, 2, "A2", ("fico", "ltv", "propVal"), monthly),
        (STD, 3, "A2", ("fico",), monthly),
    ]
    summary = [
        (EXCL, 1, "B1", (("dti", 1),), ("dti",)),
        (STD, 1, "A1", (), ()),
        (STD, 2, "A2", (("fico", 1), ("ltv", 1), ("propVal", 1), *monthly), ("fico", "ltv", "propVal", "curRate")),
        (STD, 3, "A2", (("fico", 1), *monthly), ("fico", "curRate")),
    ]
    assert rows(jobs.qa_summary) == summary
    table = rows(lambda spark, root: jobs.load_directory(spark, root).select("fileStatic", "lnId", "qa", "allFail"))
    assert table == [(r[0], *r[2:]) for r in (summary[0], summary[1], summary[3], summary[2])]


def test_ages_of_a_loan_on_two_origination_lines(rows):
    july, a2 = month(7), [(5, month(8), 2), (6, month(9), 3)]
    want = [(EXCL, 1, 1, "B1", july, july, 1)]
    want += [(STD, 1, n, "A1", july, m, age) for n, m, age in ((1, july, 1), (2, july, 1), (3, month(9), 3), (4, month(10), 4))]
    want += [(STD, origin, n, "A2", july, m, age) for origin in (2, 3) for n, m, age in a2]
    assert rows(jobs.age_from_first_pay_rows) == sorted(want, key=repr)


def test_failure_rates_and_profiles(rows):
    rates = {r[:3]: r[3:] for r in rows(jobs.field_failure_rates)}
    failed = {k: v for k, v in rates.items() if v[1]}
    assert failed == {
        ("orig", "2016Q2", "fico"): (5, 2, 0.4),
        ("orig", "2016Q2", "ltv"): (5, 1, 0.2),
        ("orig", "2016Q2", "propVal"): (5, 1, 0.2),
        ("orig", "2016Q2", "dti"): (5, 1, 0.2),
        ("perf", "2016Q2", "curRate"): (8, 2, 0.25),
        ("perf", "2016Q2", "upb"): (8, 1, 0.125),
    }
    assert rates["perf", "2017Q3", "upb"] == (1, 0, 0.0) and len(rates) == 35 + 2 * 36
    profile = {r[:2]: r[2:] for r in rows(jobs.raw_field_profile)}
    assert profile["orig", "fico"] == (5, 0, 4, "650", "9999")
    assert profile["orig", "preHarpLnId"] == (5, 5, 0, None, None)
    assert profile["perf", "zb"] == (9, 8, 1, "01", "01")


def test_repeats_gaps_and_rows_after_payoff(rows):
    assert rows(jobs.duplicate_static_loans) == [("A2", 2, 1, 2, False)]
    assert rows(jobs.duplicate_history_months) == [(STD_TIME, "A1", month(7), 2, 1)]
    assert rows(jobs.history_gaps) == [(STD_TIME, "A1", month(7), month(10), 3, 1)]
    assert rows(jobs.rows_after_payoff) == [(STD_TIME, "A1", month(9), STD_TIME, 4, month(10), 100.0)]


def test_balances(rows):
    months = [(7, 250000.0), (8, 0.0), (9, 198000.0), (10, 100.0)]
    assert rows(jobs.balance_runoff) == sorted([("2016Q3", month(m), upb, 450000.0, upb / 450000) for m, upb in months], key=repr)
    assert rows(jobs.zero_balance_summary) == [(2016, "01", 1, 1, 199000.0)]
    ranked = [
        (month(7), 1, "SERV X", 200000.0),
        (month(7), 2, "OTHER", 50000.0),
        (month(9), 1, "OTHER", 99000.0),
        (month(9), 2, "SERV X", 99000.0),
        (month(10), 1, "SERV X", 100.0),
    ]
    assert rows(jobs.top_servicers_by_balance) == sorted(ranked, key=repr)
    assert rows(jobs.top_servicers_by_balance, k=1) == sorted([r for r in ranked if r[1] == 1], key=repr)
    assert rows(jobs.servicer_portfolio) == [("OTHER", 2, 150000.0, 1), ("SERV X", 2, 300000.0, 1)]


def test_origination_profile(rows):
    by_flag = {r[1]: r for r in rows(jobs.weighted_origination_profile)}
    assert by_flag["N"] == ("2016Q3", "N", 1, 50000.0, 6.0, 650.0, 50.0)
    assert by_flag["Y"][:4] == ("2016Q3", "Y", 4, 700000.0)
    assert by_flag["Y"][4:] == pytest.approx((31 / 7, 718.4, 65.0))
    assert rows(jobs.fico_quantiles_by_vintage) == [("2016Q3", 3, 650, 700, 746)]


def test_samples_counts_and_forecast(rows):
    assert rows(jobs.approx_active_loans_by_state_month) == [("AO", month(10), 1), ("AO", month(7), 2), ("AO", month(8), 1), ("AO", month(9), 1)]
    # Ids of fewer than five characters lie in bucket 0.
    assert rows(jobs.bucket_sample) == [(EXCL, "B1", 0, "2016Q3", 1), (STD, "A1", 0, "2016Q3", 4), (STD, "A2", 0, "2016Q3", 2), (STD, "A2", 0, "2016Q3", 2)]
    assert rows(jobs.bucket_sample, buckets=(7,)) == []
    # In October the only loan is current, and current loans have always fallen three months behind.
    assert {(r[1], r[2]) for r in rows(jobs.delinquency_forecast)} == {(s, float(s == "D3")) for s in ("C", "D1", "D2", "D3", "REO", "ZB", "U")}


def test_jobs_leave_the_callers_settings(spark, root):
    before = dict(spark.conf.getAll)
    jobs.file_manifest(spark, root).collect()
    assert dict(spark.conf.getAll) == before
