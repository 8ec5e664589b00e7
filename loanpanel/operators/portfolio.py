"""Book-level credit analytics over the loan table.

All of them work on the grains of :class:`loanpanel.plans.book.Book`: per
(pair, loan) values or per (pair, loan, month) reports, weighted by the number
of origination rows of the loan (``mult``), so every loan row of the loan
table counts once.  A loan's *report* for a month is the last history element
of that month; failed months (1970-01-01) are not reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.loan import (
    DQ_STATES,
    FAILED_MONTH,
    age_from_first_pay,
    dq_state,
    loan_bucket,
    servicer_key,
    standard_flag,
)
from loanpanel.operators.history import HISTORY_FIELDS, foreclosure_agg, history_struct, is_modification, last_foreclosures
from loanpanel.plans.book import LOAN, MONTHLY_LOAN, Book
from loanpanel.plans.sinks import stored

# Zero-balance codes of loans that left the book by a credit event or a repurchase.
CREDIT_REMOVALS = ("02", "03", "09", "15", "96")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _report_state() -> Column:
    return dq_state(F.col("report.zb"), F.col("report.reo"), F.col("report.dq"))


def ever_delinquent_by_vintage(book: Book) -> DataFrame:
    """Loans per vintage and those ever three or more months delinquent."""
    rows = book.loan_rows("vintage")
    return rows.groupBy("vintage").agg(
        F.count("*").alias("n_loans"), F.sum("ever_90").cast("bigint").alias("n_ever_90")
    ).withColumn("share", _ratio(F.col("n_ever_90"), F.col("n_loans")))


def state_months(book: Book) -> DataFrame:
    """Delinquency state of every report, with its loan-row weight."""
    return book.row_months().select(*MONTHLY_LOAN, "month", "mult", "report", _report_state().alias("state"))


def state_moves(book: Book) -> DataFrame:
    """Each report of a loan with its state and that of the next calendar month's report, where there is one."""
    s = book.months.select(*MONTHLY_LOAN, "month", _report_state().alias("state"))
    w = Window.partitionBy(*MONTHLY_LOAN).orderBy("month")
    return s.select(
        *MONTHLY_LOAN,
        "month",
        F.col("state").alias("from_state"),
        F.lead("state").over(w).alias("to_state"),
        (F.lead("month").over(w) == F.add_months("month", 1)).alias("_next"),
    ).filter(F.col("_next"))


def vintage_roll_rates(book: Book) -> DataFrame:
    """Moves between delinquency states per vintage and loan age, with their share of all moves out of a state.

    Loan rows whose first payment month failed have no age and are left out.
    """
    per_month = state_moves(book).join(book.multiplicity("vintage", "fpDt"), LOAN).filter(F.col("fpDt") != F.lit(FAILED_MONTH))
    age = age_from_first_pay(F.col("fpDt"), F.col("month")).cast("int")
    moves = per_month.groupBy("vintage", age.alias("age"), "from_state", "to_state").agg(F.sum("mult").cast("bigint").alias("n"))
    return moves.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("vintage", "age", "from_state")))


def delinquency_transition_matrix(book: Book) -> DataFrame:
    """Month-to-month moves between delinquency states (roll rates).

    Each report is paired with the same loan's next report by ``lead`` over
    the (pair, loan, month) grain, where a loan has at most one row per
    calendar month, so the lines are scanned once and no window holds more
    than a loan's months.  A move counts only when the next report is for the
    next calendar month; loan rows are weighted by origination multiplicity
    after the moves are counted per loan.
    """
    pairs = state_moves(book)
    per_loan = pairs.groupBy(*MONTHLY_LOAN, "from_state", "to_state").agg(F.count("*").alias("_k"))
    moves = (
        per_loan.join(book.multiplicity(), LOAN, "inner")
        .groupBy("from_state", "to_state")
        .agg(F.sum(F.col("_k") * F.col("mult")).cast("bigint").alias("n"))
    )
    out_of = Window.partitionBy("from_state")
    return moves.withColumn("share", F.col("n") / F.sum("n").over(out_of))


def dq_distribution_by_month(book: Book) -> DataFrame:
    """Reports and balance per calendar month and delinquency state."""
    s = state_months(book)
    return s.groupBy("month", "state").agg(
        F.sum("mult").cast("bigint").alias("n_loans"),
        F.coalesce(
            F.sum(F.when(F.col("report.upb") >= 0, F.col("report.upb").cast("double") * F.col("mult"))),
            F.lit(0.0),
        ).alias("upb"),
    )


def forbearance_summary(book: Book) -> DataFrame:
    """Forbearance and disaster-related delinquency reports per month."""
    m = book.row_months()
    f = F.col("report.bap") == "F"
    d = F.col("report.dqDis") == "Y"

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("mult")).otherwise(0)).cast("bigint")

    return m.groupBy("month").agg(
        F.sum("mult").cast("bigint").alias("n_reports"),
        n(f).alias("n_forbearance"),
        n(d).alias("n_disaster"),
        n(f & d).alias("n_both"),
        n(f & (F.col("report.dq") >= 1)).alias("n_forbearance_delinquent"),
    )


def prepayment_speed(book: Book) -> DataFrame:
    """Single monthly mortality and its annual rate over the whole book.

    A month's prepayments are measured against the balance active the month before.
    """
    of_month = book.monthly.groupBy(*MONTHLY_LOAN, "month").agg(F.max(history_struct()).alias("report"), F.max("zbUpb").alias("zbUpb"))
    of_loan = of_month.withColumn("zbUpb", F.max("zbUpb").over(Window.partitionBy(*MONTHLY_LOAN)))
    m = of_loan.filter(F.col("month") != F.lit(FAILED_MONTH)).join(book.multiplicity(), LOAN, "inner")
    active = F.when((F.col("report.zb") == "00") & (F.col("report.upb") > 0), F.col("report.upb").cast("double") * F.col("mult"))
    prepaid = F.when((F.col("report.zb") == "01") & (F.col("zbUpb") != -1), F.col("zbUpb").cast("double") * F.col("mult"))
    none = F.lit(None).cast("double")
    parts = F.array(
        F.struct(F.add_months("month", 1).alias("month"), active.alias("active"), none.alias("prepaid")),
        F.struct(F.col("month"), none.alias("active"), prepaid.alias("prepaid")),
    )
    out = m.select(F.inline(parts)).groupBy("month").agg(
        F.sum("active").alias("active_upb"), F.coalesce(F.sum("prepaid"), F.lit(0.0)).alias("prepaid_upb")
    )
    smm = F.col("prepaid_upb") / F.col("active_upb")
    return out.filter(F.col("active_upb") > 0).select("month", "active_upb", "prepaid_upb", smm.alias("smm"), (1 - F.pow(1 - smm, 12)).alias("cpr"))


def balance_rollforward(book: Book) -> DataFrame:
    """What changed the book's balance in each month, from opening to closing.

    Each loan row's change has one cause: the loan's first report, a gap in its
    reports or balances, or by the month's zero-balance code a payoff, a credit
    removal or, without one, principal.
    """
    causes = ["added", "gaps", "paid_off", "removed", "principal"]
    known = F.col("report.upb") != -1
    balance = F.when(known, F.col("report.upb").cast("double")).otherwise(0.0)
    reports = book.months.select(*MONTHLY_LOAN, "month", F.col("report.zb").alias("zb"), known.alias("known"), balance.alias("balance"))
    of_loan = Window.partitionBy(*MONTHLY_LOAN).orderBy("month")
    last = F.lag(F.struct("month", "known", "balance")).over(of_loan)
    r = reports.withColumns({"last": last, "next": F.lead("month").over(of_loan)}).join(book.multiplicity(), LOAN, "inner")

    follows = F.col("last.month") == F.add_months("month", -1)
    fall = F.when(follows, F.col("last.balance")).otherwise(0.0) - F.col("balance")
    cause = (
        F.when(F.col("last").isNull(), "added")
        .when(~(follows & F.col("known") & F.col("last.known")), "gaps")
        .when(F.col("zb") == "01", "paid_off")
        .when(F.col("zb").isin(*CREDIT_REMOVALS), "removed")
        .otherwise("principal")
    )
    stops = F.coalesce(F.col("next") != F.add_months("month", 1), F.lit(True))

    def entry(month: Column, opening: Column, closing: Column, why: Column, amount: Column, reported: bool) -> Column:
        sums = {"opening": opening, "closing": closing, "amount": amount}
        return F.struct(month.alias("month"), why.alias("cause"), F.lit(reported).alias("reported"), *[(v * F.col("mult")).alias(k) for k, v in sums.items()])

    nothing = F.lit(0.0)
    rises = cause.isin("added", "gaps")
    entries = F.array(
        entry(F.col("month"), nothing, F.col("balance"), cause, F.when(rises, -fall).otherwise(fall), True),
        entry(F.add_months("month", 1), F.col("balance"), nothing, F.lit("gaps"), F.when(stops, -F.col("balance")).otherwise(0.0), False),
    )
    sums = r.select(F.inline(entries)).groupBy("month").agg(
        F.sum("opening").alias("opening"),
        *[F.sum(F.when(F.col("cause") == c, F.col("amount")).otherwise(0.0)).alias(c) for c in causes],
        F.sum("closing").alias("closing"),
        F.max("reported").alias("reported"),
    )
    # One row per calendar month from here on: drop what follows the last report, and fill months without any.
    final = F.max(F.when(F.col("reported"), F.col("month"))).over(Window.partitionBy())
    kept = sums.withColumn("final", final).filter(F.col("month") <= F.col("final"))
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), F.col("month"))
    months = kept.withColumn("until", until).withColumn("m", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    value = lambda c: F.when(F.col("m") == F.col("month"), F.col(c)).otherwise(0.0).alias(c)
    return months.select(F.col("m").alias("month"), *[value(c) for c in ["opening", *causes, "closing"]])


def loss_severity(book: Book) -> DataFrame:
    """Foreclosure loss over balance at zero balance, per vintage."""
    foreclosed = last_foreclosures(book.monthly, MONTHLY_LOAN, "zbUpb").filter(F.col("fclMonth") != F.lit(FAILED_MONTH))
    rows = book.static.select(*LOAN, "vintage").join(foreclosed, LOAN)
    agg = rows.groupBy("vintage").agg(
        F.count("*").alias("n_foreclosed"),
        F.sum(F.col("zbUpb").cast("double")).alias("total_zbupb"),
        F.sum(F.col("fclLoss").cast("double")).alias("total_loss"),
    )
    return agg.withColumn("severity", _ratio(-F.col("total_loss"), F.col("total_zbupb")))


def cure_rates(book: Book) -> DataFrame:
    """Seriously delinquent loans per vintage and those that returned to current."""
    per_loan = book.months.groupBy(*MONTHLY_LOAN).agg(
        F.min(F.when(F.col("any_dq3") == 1, F.col("month"))).alias("first_serious"),
        F.max(F.when(F.col("any_current") == 1, F.col("month"))).alias("last_current"),
    ).filter(F.col("first_serious").isNotNull())
    rows = per_loan.join(book.multiplicity("vintage"), LOAN, "inner")
    cured = F.col("last_current") > F.col("first_serious")
    agg = rows.groupBy("vintage").agg(
        F.sum("mult").cast("bigint").alias("n_serious"),
        F.sum(F.when(cured, F.col("mult")).otherwise(0)).cast("bigint").alias("n_cured"),
    )
    return agg.withColumn("cure_rate", _ratio(F.col("n_cured"), F.col("n_serious")))


def book_snapshot_as_of(book: Book, month: dt.date) -> DataFrame:
    """Each loan row's most recent report on or before ``month``."""
    m = book.monthly.filter((F.col("month") != F.lit(FAILED_MONTH)) & (F.col("month") <= F.lit(month)))
    last = m.groupBy(*MONTHLY_LOAN).agg(F.max(F.struct(*[F.col(c) for c in HISTORY_FIELDS])).alias("r"))
    rows = book.static.select(*LOAN, "fileStatic", "vintage").join(last, LOAN, "inner")
    return rows.select(
        "fileStatic",
        "lnId",
        "vintage",
        F.col("r.month").alias("report_month"),
        F.col("r.upb").alias("upb"),
        F.col("r.dq").alias("dq"),
        F.col("r.reo").alias("reo"),
        F.col("r.zb").alias("zb"),
        (F.col("r.zb") == "00").alias("active"),
    )


def weighted_origination_profile(static: DataFrame) -> DataFrame:
    """Balance-weighted rate, credit score and loan-to-value per vintage and standard."""
    s = static.withColumn("standard", standard_flag(F.col("fileStatic")))
    opb_ok = F.col("opb") != -1
    opb = F.col("opb").cast("double")

    def wa(x: str) -> Column:
        ok = opb_ok & (F.col(x) != -1)
        return F.sum(F.when(ok, opb * F.col(x).cast("double"))) / F.sum(F.when(ok, opb))

    return s.groupBy("vintage", "standard").agg(
        F.count("*").alias("n_loans"),
        F.sum(F.when(opb_ok, opb)).alias("total_opb"),
        wa("rate").alias("wa_rate"),
        wa("fico").alias("wa_fico"),
        wa("ltv").alias("wa_ltv"),
    )


def balance_runoff(book: Book) -> DataFrame:
    """Remaining balance per vintage and month as a share of original balance.

    A loan's original balance counts with the first month of its history, valid or not.
    """
    of_month = book.monthly.groupBy(*MONTHLY_LOAN, "month").agg(F.max(history_struct()).alias("report"))
    is_first = F.col("month") == F.min("month").over(Window.partitionBy(*MONTHLY_LOAN))
    rows = of_month.withColumn("is_first", is_first).join(book.multiplicity("vintage", "opb"), LOAN, "inner")

    def total(condition: Column, balance: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(balance).cast("double") * F.col("mult"))), F.lit(0.0))

    sums = rows.groupBy("vintage", "month").agg(
        total(F.col("report.upb") >= 0, "report.upb").alias("upb"), total(F.col("is_first") & (F.col("opb") != -1), "opb").alias("opb")
    )
    out = sums.withColumn("opb_total", F.sum("opb").over(Window.partitionBy("vintage"))).filter(F.col("month") != F.lit(FAILED_MONTH))
    return out.select("vintage", "month", "upb", "opb_total", _ratio(F.col("upb"), F.col("opb_total")).alias("pool_factor"))


def top_servicers_by_balance(book: Book, k: int = 10) -> DataFrame:
    """Top ``k`` servicers per month by active balance serviced."""
    mult = book.static.withColumn("servicer_key", servicer_key(F.col("servicer"))).groupBy(*LOAN, "servicer_key").agg(
        F.count("*").alias("mult")
    )
    active = book.months.filter((F.col("report.zb") == "00") & (F.col("report.upb") > 0))
    bal = (
        active.join(mult, LOAN, "inner")
        .groupBy("month", "servicer_key")
        .agg(F.sum(F.col("report.upb").cast("double") * F.col("mult")).alias("upb"))
    )
    w = Window.partitionBy("month").orderBy(F.col("upb").desc(), F.col("servicer_key").asc())
    ranked = bal.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("month", "rank", "servicer_key", "upb")


def modification_redefault(book: Book) -> DataFrame:
    """Modified loans per vintage and those seriously delinquent within 12 months."""
    per_month = book.monthly.groupBy(*MONTHLY_LOAN, "month").agg(
        F.max(is_modification().cast("int")).alias("_mod"),
        F.max(((F.col("dq") >= 3) | (F.col("reo") == "Y")).cast("int")).alias("_serious"),
    )
    first = F.min(F.when(F.col("_mod") == 1, F.col("month"))).over(Window.partitionBy(*MONTHLY_LOAN))
    within = (F.col("month") > F.col("first_mod")) & (F.col("month") <= F.add_months("first_mod", 12))
    modified = per_month.withColumn("first_mod", first).filter(F.col("first_mod").isNotNull())
    redefault = F.max((within & (F.col("_serious") == 1)).cast("int")).alias("redefault")
    loans = modified.groupBy(*MONTHLY_LOAN).agg(redefault).join(book.multiplicity("vintage"), LOAN, "inner")
    agg = loans.groupBy("vintage").agg(
        F.sum("mult").cast("bigint").alias("n_modified"),
        F.sum(F.when(F.col("redefault") == 1, F.col("mult")).otherwise(0)).cast("bigint").alias("n_redefault"),
    )
    return agg.withColumn("redefault_rate", _ratio(F.col("n_redefault"), F.col("n_modified")))


def vintage_default_curve(book: Book) -> DataFrame:
    """Cumulative share of loan rows seriously delinquent by loan age, per vintage.

    Ages are counted from the first payment month; age is monotone in the
    month, so a row's default age and greatest age come from its first
    serious month and its last month.
    """
    rows = book.loan_rows("vintage", "fpDt").filter(F.col("vintage") != "1970Q1")
    rows = rows.select(
        "vintage",
        age_from_first_pay(F.col("fpDt"), F.col("first_serious_month")).alias("default_age"),
        age_from_first_pay(F.col("fpDt"), F.col("last_month")).alias("max_age"),
    )
    per_age = rows.filter(F.col("default_age").isNotNull()).groupBy("vintage", "default_age").agg(
        F.count("*").alias("n")
    )
    per_vintage = rows.groupBy("vintage").agg(F.count("*").alias("n_loans"), F.max("max_age").alias("max_age"))
    ages = per_vintage.filter(F.col("max_age") >= 1).select(
        "vintage", "n_loans", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("max_age"))).alias("age")
    )
    # Defaults at ages below 1 count from age 1 on.
    starts = per_age.select("vintage", F.greatest(F.col("default_age"), F.lit(1).cast("bigint")).alias("age"), "n")
    starts = starts.groupBy("vintage", "age").agg(F.sum("n").alias("n"))
    grid = ages.join(starts, ["vintage", "age"], "left")
    cum = Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.withColumn("cum_defaults", F.sum(F.coalesce("n", F.lit(0))).over(cum).cast("bigint"))
    return out.select(
        "vintage",
        F.col("age").cast("int").alias("age"),
        "n_loans",
        "cum_defaults",
        (F.col("cum_defaults") / F.col("n_loans")).alias("cum_default_rate"),
    )


def survival_by_vintage(book: Book) -> DataFrame:
    """Kaplan-Meier share of loan rows free of serious delinquency by age.

    Payoff and the end of data censor a row at its greatest age.  Per vintage
    the ages form a short, bounded series, so the running product is taken
    over one sorted array per vintage.
    """
    s = book.static.filter(F.col("vintage") != "1970Q1").select(*LOAN, "path", "line_no", "vintage", "fpDt")
    m = book.months.select(*LOAN, "month", "any_serious")
    joined = s.join(m, LOAN, "inner").withColumn("a", age_from_first_pay(F.col("fpDt"), F.col("month")))
    per_row = joined.groupBy("path", "line_no", "vintage").agg(
        F.min(F.when((F.col("any_serious") == 1) & (F.col("a") >= 1), F.col("a"))).alias("event_age"),
        F.max("a").alias("max_age"),
    )
    exits = per_row.select(
        "vintage",
        F.coalesce("event_age", "max_age").alias("exit_age"),
        F.col("event_age").isNotNull().cast("int").alias("event"),
    ).filter(F.col("exit_age") >= 1)
    per_age = exits.groupBy("vintage", "exit_age").agg(
        F.count("*").alias("exits"), F.sum("event").alias("events")
    )
    top = per_age.groupBy("vintage").agg(F.max("exit_age").alias("max_age"))
    grid = top.select("vintage", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("max_age"))).alias("exit_age"))
    g = grid.join(per_age, ["vintage", "exit_age"], "left").fillna(0, ["exits", "events"])
    later = Window.partitionBy("vintage").orderBy(F.col("exit_age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("at_risk", F.sum("exits").over(later))
    series = g.groupBy("vintage").agg(
        F.sort_array(F.collect_list(F.struct("exit_age", "at_risk", "events"))).alias("s")
    )

    def step(acc, x):
        surv = F.element_at(acc, -1)["survival"] * (1 - x["events"] / x["at_risk"])
        return F.concat(acc, F.array(F.struct(x["exit_age"].alias("age"), x["at_risk"].alias("at_risk"), x["events"].alias("events"), surv.alias("survival"))))

    start = F.array(
        F.struct(
            F.lit(0).cast("bigint").alias("age"),
            F.lit(0).cast("bigint").alias("at_risk"),
            F.lit(0).cast("bigint").alias("events"),
            F.lit(1.0).alias("survival"),
        )
    )
    curve = series.select("vintage", F.inline(F.slice(F.aggregate("s", start, step), 2, 1 << 30)))
    return curve.filter(F.col("at_risk") > 0).select(
        "vintage", F.col("age").cast("int").alias("age"), F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"), "survival",
    )


def fico_quantiles_by_vintage(static: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th credit-score percentiles per vintage."""
    s = static.filter(F.col("fico") != -1)
    q = F.percentile_approx("fico", [0.1, 0.5, 0.9], accuracy)
    return s.groupBy("vintage").agg(F.count("*").alias("n"), q.alias("q")).select(
        "vintage", "n", F.col("q")[0].cast("int").alias("p10"), F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def approx_active_loans_by_state_month(book: Book, rsd: float = 0.01) -> DataFrame:
    """Distinct active loans per property state and month, by HyperLogLog++."""
    active = book.months.filter(F.col("report.zb") == "00").select(*LOAN, "month")
    states = book.static.select(*LOAN, "state").distinct()
    return active.join(states, LOAN, "inner").groupBy("state", "month").agg(
        F.approx_count_distinct("lnId", rsd).cast("bigint").alias("approx_loans")
    )


def delinquency_forecast(book: Book, steps: int = 12) -> DataFrame:
    """Delinquency-state mix projected ``steps`` months ahead with the observed shares.

    The 7 x 7 transition matrix and the starting mix are gathered into one
    row by a global aggregate; the projection is a higher-order fold over
    that single row, so no data passes through the driver.
    """
    states = list(DQ_STATES)
    book.months = stored(book.months, "months")  # the lines are scanned once for both parts
    trans = delinquency_transition_matrix(book)
    dist = dq_distribution_by_month(book)
    last = dist.agg(F.max("month").alias("month"))
    start = dist.join(last, "month", "inner")
    start = start.withColumn("share", F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy()))
    facts = trans.select(
        F.lit("P").alias("kind"), "from_state", "to_state", "share"
    ).unionByName(start.select(F.lit("x").alias("kind"), F.col("state").alias("from_state"), F.lit(None).cast("string").alias("to_state"), "share"))
    cells = []
    for a in states:
        for b in states:
            cells.append(
                F.sum(F.when((F.col("kind") == "P") & (F.col("from_state") == a) & (F.col("to_state") == b), F.col("share"))).alias(f"p_{a}_{b}")
            )
        cells.append(F.sum(F.when((F.col("kind") == "P") & (F.col("from_state") == a), F.col("share"))).alias(f"out_{a}"))
        cells.append(F.sum(F.when((F.col("kind") == "x") & (F.col("from_state") == a), F.col("share"))).alias(f"x_{a}"))
    one = facts.agg(*cells)
    rows = []
    for a in states:
        has_out = F.coalesce(F.col(f"out_{a}"), F.lit(0.0)) > 0
        rows.append(
            F.array(
                *[
                    F.when(has_out, F.coalesce(F.col(f"p_{a}_{b}"), F.lit(0.0))).otherwise(F.lit(1.0 if a == b else 0.0))
                    for b in states
                ]
            )
        )
    matrix = F.array(*rows)
    x0 = F.array(*[F.coalesce(F.col(f"x_{a}"), F.lit(0.0)) for a in states])
    n = len(states)
    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def advance(hist, _t):
        x = F.element_at(hist, -1)
        nxt = F.transform(
            idx,
            lambda j: F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.element_at(x, i + 1) * F.element_at(F.element_at(F.col("_P"), i + 1), j + 1)),
        )
        return F.concat(hist, F.array(nxt))

    proj = one.select(matrix.alias("_P"), x0.alias("_x0")).select(
        F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array(F.col("_x0")), advance).alias("hist")
    )
    out = proj.select(F.posexplode(F.slice("hist", 2, steps)).alias("s", "xs")).select(
        (F.col("s") + 1).cast("int").alias("step"), F.posexplode("xs").alias("i", "share")
    )
    names = F.array(*[F.lit(s) for s in states])
    return out.select("step", F.element_at(names, F.col("i") + 1).alias("state"), "share")


def servicer_portfolio(book: Book) -> DataFrame:
    """Loans, original balance and serious delinquency per normalised servicer."""
    rows = book.loan_rows("servicer", "opb").withColumn("servicer_key", servicer_key(F.col("servicer")))
    return rows.groupBy("servicer_key").agg(
        F.count("*").alias("n_loans"),
        F.coalesce(F.sum(F.when(F.col("opb") != -1, F.col("opb").cast("double"))), F.lit(0.0)).alias("total_opb"),
        F.sum("ever_90").cast("bigint").alias("n_ever_90"),
    )


def bucket_sample(book: Book, buckets: list[int]) -> DataFrame:
    """Loan rows whose stable bucket is in ``buckets``; the same rows every run."""
    rows = book.loan_rows("fileStatic", "vintage").withColumn("bucket", loan_bucket(F.col("lnId")))
    return rows.filter(F.col("bucket").isin(*buckets)).select(
        "fileStatic", "lnId", "bucket", "vintage", F.col("n_rows").cast("int").alias("n_months")
    )


TOTAL_LEVELS = ["vintage", "state", "purpose", "standard"]


def portfolio_totals(book: Book, month: dt.date) -> DataFrame:
    """Totals of the loan rows at every level of ``TOTAL_LEVELS``, where ALL stands for a column that is summed over.

    Single cells are added up first, so the cube multiplies cells, not loans.
    """
    loans = book.monthly.groupBy(*MONTHLY_LOAN).agg(
        F.max((F.col("dq") >= 3).cast("int")).alias("ever_90"),
        F.max(F.when(F.col("month") == F.lit(month), history_struct())).alias("report"),
        foreclosure_agg(),
    )
    rows = book.static.select(*LOAN, "vintage", "state", "purpose", standard_flag(F.col("fileStatic")).alias("standard"), "opb").join(loans, LOAN)
    active = (F.col("report.zb") == "00") & (F.col("report.upb") > 0)
    figures = {
        "n_loans": F.lit(1),
        "opb": F.when(F.col("opb") != -1, F.col("opb").cast("double")),
        "n_active": F.when(active, 1),
        "active_upb": F.when(active, F.col("report.upb").cast("double")),
        "n_ever_90": F.col("ever_90"),
        "loss": F.when(F.col("_fcl.month") != F.lit(FAILED_MONTH), F.col("_fcl.fclLoss").cast("double")),
    }
    sums = lambda values: [F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in values.items()]
    cells = rows.groupBy(*TOTAL_LEVELS).agg(*sums(figures))
    totals = cells.cube(*TOTAL_LEVELS).agg(*[F.when(F.grouping(c) == 1, "ALL").otherwise(F.col(c)).alias(f"{c} or all") for c in TOTAL_LEVELS], *sums({k: F.col(k) for k in figures}))
    return totals.select(*[F.col(f"{c} or all").alias(c) for c in TOTAL_LEVELS], *figures)


def delinquency_paths(book: Book, one_in: int = 20) -> DataFrame:
    """Sequences of delinquency states that at least one in ``one_in`` loan rows went through, in this order.

    A loan's course has each run of equal states once. Other states may lie
    between those of a path.
    """
    of_loan = Window.partitionBy(*MONTHLY_LOAN).orderBy("month")
    states = book.months.select(*MONTHLY_LOAN, "month", _report_state().alias("state"))
    turns = states.withColumn("before", F.lag("state").over(of_loan)).filter("before is null or before != state")
    # A loan has at most one state for each calendar month.
    courses = turns.groupBy(*MONTHLY_LOAN).agg(F.sort_array(F.collect_list(F.struct("month", "state"))).alias("c"))
    rows = courses.join(book.multiplicity(), LOAN).select(F.transform("c.state", lambda s: F.array(s)).alias("sequence"), F.explode(F.sequence(F.lit(1), F.col("mult"))))
    sequences = stored(rows.select("sequence"), "courses")
    n = book.static.join(book.monthly.select(*LOAN).distinct(), LOAN, "left_semi").count()
    if n == 0:
        return sequences.sparkSession.createDataFrame([], "path string, n_states int, n_loans bigint, share double")
    least = -(-n // one_in)
    # Half a loan less than the least number, so that rounding cannot raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / sequences.count(), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences).filter(F.col("freq") >= least)
    path = F.array_join(F.flatten("sequence"), ">").alias("path")
    return found.select(path, F.size("sequence").alias("n_states"), F.col("freq").alias("n_loans"), (F.col("freq") / n).alias("share"))
