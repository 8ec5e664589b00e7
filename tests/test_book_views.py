"""Totals, projections, refinancing and courses of the book, recomputed row by row from the collected loan table."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import pytest

from loanpanel.functions.loan import EXIT_ZB_CODES
from loanpanel.operators import outlook, portfolio, refinance
from loanpanel.plans.book import Book
from loanpanel.plans.feed import Feed

FAILED = dt.date(1970, 1, 1)
MONTH = dt.date(2021, 12, 1)


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return Book(Feed.from_dir(spark, str(data_dir / "sf0.01")))


@pytest.fixture(scope="module")
def rows(book):
    return book.loan_table().collect()


def reports(row) -> dict:
    """The last element of every valid month, in order."""
    return dict(sorted({e.month: e for e in row.monthly if e.month != FAILED}.items()))


def shifted(month: dt.date, by: int) -> dt.date:
    n = month.year * 12 + month.month - 1 + by
    return dt.date(n // 12, n % 12 + 1, 1)


def state(e) -> str:
    if e.zb in EXIT_ZB_CODES:
        return "ZB"
    if e.reo == "Y":
        return "REO"
    return {0: "C", 1: "D1", 2: "D2"}.get(e.dq, "D3" if e.dq >= 3 else "U")


def close(got, want) -> bool:
    return all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(b, float) else a == b for a, b in zip(got, want, strict=True))


def test_totals_at_every_level(book, rows):
    want = defaultdict(lambda: [0, 0.0, 0, 0.0, 0, 0.0])
    for r in rows:
        e = reports(r).get(MONTH)
        active = e is not None and e.zb == "00" and e.upb > 0
        figures = [1, r.opb if r.opb != -1 else 0.0, int(active), e.upb if active else 0.0, int(any(x.dq >= 3 for x in r.monthly)), r.fclLoss if r.fclMonth != FAILED else 0.0]
        key = r.vintage, r.state, r.purpose, r.standard
        for size in range(5):
            for kept in combinations(range(4), size):
                cell = want[tuple(v if i in kept else "ALL" for i, v in enumerate(key))]
                for i, x in enumerate(figures):
                    cell[i] += x
    got = {tuple(g)[:4]: tuple(g)[4:] for g in portfolio.portfolio_totals(book, MONTH).collect()}
    assert set(got) == set(want)
    assert all(close(got[k], v) for k, v in want.items())


def test_cash_flows_follow_each_loan(book, rows):
    monthly = 1 - 0.94 ** (1 / 12)
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    for r in rows:
        e = reports(r).get(MONTH)
        if e is None or e.zb != "00" or e.upb <= 0 or e.curRate == -1 or e.rTermLgl <= 0:
            continue
        left, n, i = e.upb, e.rTermLgl, e.curRate / 1200
        for t in range(1, n + 1):
            due = left * i / ((1 + i) ** (n - t + 1) - 1) if i else left / (n - t + 1)
            early = monthly * (left - due)
            for k, x in enumerate((1, left, left * i, due, early)):
                want[shifted(MONTH, t)][k] += x
            left -= due + early
    got = {g.month: tuple(g)[1:] for g in outlook.cash_flow_projection(book, MONTH, 0.06).collect()}
    assert set(got) == set(want) and len(want) > 100
    for month, (n, *sums) in want.items():
        assert got[month][0] == n and all(abs(a - b) < 0.011 for a, b in zip(got[month][1:], sums, strict=True))


def replaced_loans(rows) -> Counter:
    paid = {(r.zip3, max(e.month for e in r.monthly if e.zb == "01"), r.lnId, r.zbUpb) for r in rows if r.zbUpb > 0 and any(e.zb == "01" and e.month != FAILED for e in r.monthly)}
    out = Counter()
    for r in rows:
        if r.purpose not in "CNR" or r.preHarpLnId or r.fpDt == FAILED or r.opb == -1 or r.zip3 == "000":
            continue
        fits = [p for p in paid if p[0] == r.zip3 and p[2] != r.lnId and shifted(r.fpDt, -3) <= p[1] <= r.fpDt and 0.8 * p[3] <= r.opb <= 1.5 * p[3]]
        if fits:
            _, month, old, upb = min(fits, key=lambda p: (abs(r.opb - p[3]), -p[1].toordinal(), p[2].encode()))
            out[r.fileStatic, r.lnId, r.fpDt, r.opb, len({p[2] for p in fits}), old, month, upb] += 1
    return out


def test_refinances_match_the_closest_paid_off_loan(spark, book, rows):
    assert Counter(tuple(g) for g in refinance.refinance_matches(book).collect()) == replaced_loans(rows)

    # Loans made up for the test, many of them in one place and with balances at the ends of the range.
    rng = random.Random(7)
    month = lambda: FAILED if rng.random() < 0.05 else shifted(dt.date(2018, 1, 1), rng.randrange(12))
    made = []
    for i in range(400):
        upb = rng.choice((-1.0, 0.0, 80000.0, 100000.0, 125000.0, 150000.0, float(rng.randrange(50000, 300000))))
        history = [SimpleNamespace(month=month(), zb=rng.choice(("00", "01", "01", "03"))) for _ in range(2)]
        opb = rng.choice((-1.0, 80000.0, 120000.0, 150000.0, float(rng.randrange(50000, 300000))))
        loan = dict(lnId=f"L{i % 390}", fpDt=month(), opb=opb, purpose=rng.choice("CNRP"), preHarpLnId=rng.choice(("", "", "L1")), zip3=rng.choice(("000", "282", "282", "331")))
        made.append(SimpleNamespace(fileStatic=f"/f/{i // 390}", zbUpb=upb, monthly=history, **loan))
    static = [(r.fileStatic, "q", r.lnId, r.fileStatic, i, r.fpDt, r.opb, r.purpose, r.preHarpLnId, r.zip3 + "00") for i, r in enumerate(made)]
    monthly = [(r.fileStatic, "q", r.lnId, r.zbUpb, e.zb, e.month) for r in made for e in r.monthly]
    pair = "folder string, quarter string, lnId string, "
    dense = SimpleNamespace(
        static=spark.createDataFrame(static, pair + "path string, line_no long, fpDt date, opb float, purpose string, preHarpLnId string, zip string"),
        monthly=spark.createDataFrame(monthly, pair + "zbUpb float, zb string, month date"),
    )
    want = replaced_loans(made)
    assert Counter(tuple(g) for g in refinance.refinance_matches(dense).collect()) == want
    assert len(want) > 50


def test_incentive_curve(book, rows):
    weighted = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        if r.rate != -1 and r.opb != -1:
            weighted[r.fpDt][0] += r.rate * r.opb
            weighted[r.fpDt][1] += r.opb
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        of_month = reports(r)
        for month, e in of_month.items():
            after = of_month.get(shifted(month, 1))
            if month in weighted and after and e.zb == "00" and e.upb > 0 and e.curRate != -1:
                step = want[25 * math.floor((e.curRate - weighted[month][0] / weighted[month][1]) / 0.25)]
                step[0] += 1
                step[1] += after.zb == "01"
    got = {g.incentive: tuple(g)[1:] for g in refinance.refinance_incentive_curve(book).collect()}
    assert len(want) > 5 and sum(p for _, p in want.values()) > 0
    assert set(got) == set(want)
    assert all(close(got[k], (n, p, p / n, 1 - (1 - p / n) ** 12)) for k, (n, p) in want.items())


def test_delinquency_paths(book, rows):
    courses = []
    for r in rows:
        states = [state(e) for e in reports(r).values()]
        courses.append([s for s, before in zip(states, [None, *states]) if s != before])

    def holds(course, path) -> bool:
        left = iter(course)
        return all(s in left for s in path)

    want, longer = {}, [()]
    while longer:
        tried = [(*p, s) for p in longer for s in ("C", "D1", "D2", "D3", "REO", "ZB", "U")]
        counts = {p: sum(holds(c, p) for c in courses) for p in tried}
        longer = [p for p, n in counts.items() if 20 * n >= len(rows)]
        want |= {">".join(p): (len(p), counts[p], counts[p] / len(rows)) for p in longer}
    got = {g.path: tuple(g)[1:] for g in portfolio.delinquency_paths(book).collect()}
    assert got == want and max(n for n, *_ in want.values()) > 2
