"""Book analytics checked against plain Python over the collected loan table.

The analytics never unnest the loan table; here the nested table of a small
sample is collected and every figure is recomputed row by row from its
definition.  The sample holds repeated origination lines and restated months.
"""

import datetime as dt
import math
from collections import defaultdict

import pytest

from loanpanel.functions.loan import EXIT_ZB_CODES
from loanpanel.operators import portfolio as P
from loanpanel.plans.book import Book
from loanpanel.plans.feed import Feed

FAILED = dt.date(1970, 1, 1)


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return Book(Feed.from_dir(spark, str(data_dir / "sf0.001"), dt.date(2022, 1, 1)))


@pytest.fixture(scope="module")
def rows(book):
    return book.loan_table().collect()


def reports(row):
    """Month -> last element of that month, failed months left out."""
    out = {}
    for e in row.monthly:
        if e.month != FAILED:
            out[e.month] = e
    return out


def state(e):
    if e.zb in EXIT_ZB_CODES:
        return "ZB"
    if e.reo == "Y":
        return "REO"
    return {0: "C", 1: "D1", 2: "D2"}.get(e.dq, "D3" if e.dq >= 3 else "U")


def next_month(m):
    return dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def test_ever_delinquent(book, rows):
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r.vintage][0] += 1
        want[r.vintage][1] += any(e.dq >= 3 for e in r.monthly)
    got = {g.vintage: [g.n_loans, g.n_ever_90] for g in P.ever_delinquent_by_vintage(book).collect()}
    assert got == dict(want)


def test_dq_distribution(book, rows):
    want = defaultdict(lambda: [0, 0.0])
    for r in rows:
        for m, e in reports(r).items():
            cell = want[(m, state(e))]
            cell[0] += 1
            cell[1] += e.upb if e.upb >= 0 else 0.0
    got = {(g.month, g.state): [g.n_loans, g.upb] for g in P.dq_distribution_by_month(book).collect()}
    assert set(got) == set(want)
    for k, (n, upb) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], upb, rel_tol=1e-9, abs_tol=1e-6)


def test_transitions(book, rows):
    want = defaultdict(int)
    for r in rows:
        rep = reports(r)
        for m, e in rep.items():
            nxt = rep.get(next_month(m))
            if nxt is not None:
                want[(state(e), state(nxt))] += 1
    got = {(g.from_state, g.to_state): g.n for g in P.delinquency_transition_matrix(book).collect()}
    assert got == dict(want)


def test_cure_rates(book, rows):
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        valid = [e for e in r.monthly if e.month != FAILED]
        serious = [e.month for e in valid if e.dq >= 3]
        if not serious:
            continue
        first = min(serious)
        want[r.vintage][0] += 1
        want[r.vintage][1] += any(e.month > first and e.dq == 0 and e.reo == "N" for e in valid)
    got = {g.vintage: [g.n_serious, g.n_cured] for g in P.cure_rates(book).collect()}
    assert got == dict(want)


def test_forbearance(book, rows):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        for m, e in reports(r).items():
            c = want[m]
            f, dis = e.bap == "F", e.dqDis == "Y"
            c[0] += 1
            c[1] += f
            c[2] += dis
            c[3] += f and dis
            c[4] += f and e.dq >= 1
    got = {
        g.month: [g.n_reports, g.n_forbearance, g.n_disaster, g.n_both, g.n_forbearance_delinquent]
        for g in P.forbearance_summary(book).collect()
    }
    assert got == dict(want)


def test_default_curve(book, rows):
    per_vintage = defaultdict(list)
    for r in rows:
        if r.vintage == "1970Q1":
            continue
        ages = [e.ageFpDt for e in r.monthly]
        hits = [e.ageFpDt for e in r.monthly if e.dq >= 3 or e.reo == "Y"]
        per_vintage[r.vintage].append((min(hits) if hits else None, max(ages)))
    want = {}
    for v, items in per_vintage.items():
        top = max(a for _, a in items)
        for age in range(1, top + 1):
            want[(v, age)] = (len(items), sum(1 for h, _ in items if h is not None and h <= age))
    got = {(g.vintage, g.age): (g.n_loans, g.cum_defaults) for g in P.vintage_default_curve(book).collect()}
    assert got == want


def test_survival(book, rows):
    per_vintage = defaultdict(list)
    for r in rows:
        if r.vintage == "1970Q1":
            continue
        valid = [e for e in r.monthly if e.month != FAILED]
        if not valid:
            continue
        events = [e.ageFpDt for e in valid if (e.dq >= 3 or e.reo == "Y") and e.ageFpDt >= 1]
        if events:
            per_vintage[r.vintage].append((min(events), 1))
        else:
            top = max(e.ageFpDt for e in valid)
            if top >= 1:
                per_vintage[r.vintage].append((top, 0))
    want = {}
    for v, items in per_vintage.items():
        surv = 1.0
        for age in range(1, max(a for a, _ in items) + 1):
            at_risk = sum(1 for a, _ in items if a >= age)
            ev = sum(1 for a, e in items if a == age and e)
            if at_risk == 0:
                continue
            surv *= 1 - ev / at_risk
            want[(v, age)] = (at_risk, ev, surv)
    got = {(g.vintage, g.age): (g.at_risk, g.events, g.survival) for g in P.survival_by_vintage(book).collect()}
    assert set(got) == set(want)
    for k, (r, e, s) in want.items():
        assert got[k][:2] == (r, e) and math.isclose(got[k][2], s, rel_tol=1e-12)


def test_snapshot(book, rows):
    month = dt.date(2019, 12, 1)
    want = []
    for r in rows:
        rep = [e for e in r.monthly if e.month != FAILED and e.month <= month]
        if rep:
            e = rep[-1]
            want.append((r.fileStatic, r.lnId, e.month, e.upb, e.dq, e.zb))
    got = [(g.fileStatic, g.lnId, g.report_month, g.upb, g.dq, g.zb) for g in P.book_snapshot_as_of(book, month).collect()]
    assert sorted(got) == sorted(want)


def test_forecast_rows_sum_to_one(book):
    got = P.delinquency_forecast(book).collect()
    assert len(got) == 12 * 7
    for step in range(1, 13):
        assert math.isclose(sum(g.share for g in got if g.step == step), 1.0, rel_tol=1e-9)


def test_balance_rollforward(book, rows):
    want = defaultdict(lambda: defaultdict(float))
    balances = [{m: (max(e.upb, 0.0), e.upb != -1, e.zb) for m, e in reports(r).items()} for r in rows]
    month, last = min(m for b in balances for m in b), max(m for b in balances for m in b)
    before = dt.date(month.year - 1, 12, 1) if month.month == 1 else dt.date(month.year, month.month - 1, 1)
    while month <= last:
        sums = want[month]
        for b in balances:
            old, was_known, _ = b.get(before, (0.0, False, None))
            new, known, zb = b.get(month, (0.0, False, None))
            sums["opening"] += old
            sums["closing"] += new
            if b and month == min(b):
                sums["added"] += new
            elif not (was_known and known):
                sums["gaps"] += new - old
            else:
                sums["paid_off" if zb == "01" else "removed" if zb in ("02", "03", "09", "15", "96") else "principal"] += old - new
        before, month = month, next_month(month)
    got = {g.month: g.asDict() for g in P.balance_rollforward(book).collect()}
    assert set(got) == set(want)
    for m, g in got.items():
        for c in ("opening", "added", "gaps", "paid_off", "removed", "principal", "closing"):
            assert math.isclose(g[c], want[m][c], rel_tol=1e-9, abs_tol=1e-3), (m, c)


def test_prepayment_speed(book, rows):
    active, prepaid = defaultdict(float), defaultdict(float)
    for r in rows:
        for m, e in reports(r).items():
            if e.zb == "00" and e.upb > 0:
                active[next_month(m)] += e.upb
            if e.zb == "01" and r.zbUpb != -1:
                prepaid[m] += r.zbUpb
    got = {g.month: (g.active_upb, g.prepaid_upb, g.smm) for g in P.prepayment_speed(book).collect()}
    assert set(got) == set(active)
    for m, (a, p, smm) in got.items():
        assert math.isclose(a, active[m], rel_tol=1e-9) and math.isclose(p, prepaid[m], rel_tol=1e-9)
        assert math.isclose(smm, prepaid[m] / active[m], rel_tol=1e-9)


def test_modification_redefault(book, rows):
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.mod:
            first = min(e.modMonth for e in r.mod)
            limit = dt.date(first.year + 1, first.month, 1)
            want[r.vintage][0] += 1
            want[r.vintage][1] += any(first < e.month <= limit and (e.dq >= 3 or e.reo == "Y") for e in r.monthly)
    assert {g.vintage: [g.n_modified, g.n_redefault] for g in P.modification_redefault(book).collect()} == dict(want)


def test_loss_severity(book, rows):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for r in rows:
        if r.fclMonth != FAILED:
            for i, x in enumerate((1, r.zbUpb, r.fclLoss)):
                want[r.vintage][i] += x
    got = {g.vintage: [g.n_foreclosed, g.total_zbupb, g.total_loss] for g in P.loss_severity(book).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(a, b, rel_tol=1e-9) for v in got for a, b in zip(got[v], want[v], strict=True))


def test_history_rows_equal_the_nested_history(book, rows):
    want = sorted(repr((r.lnId, r.fileStatic, r.fileMonthly, i, *e)) for r in rows for i, e in enumerate(r.monthly, 1))
    assert sorted(repr(tuple(g)) for g in book.history_rows().collect()) == want
