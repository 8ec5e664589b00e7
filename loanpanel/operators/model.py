"""Early-default risk score learned from origination fields.

A loan row is labelled 1 when, within its first 24 months counted from the
first payment month, some history element is three or more months
delinquent or lender-owned without a disaster flag.  Gradient-boosted trees
on origination fields only (credit score, ratios, balance, rate, term,
coded attributes, property value and vintage) is fitted with Spark ML on the
older vintages and scores the newer ones.  Sentinels (-1) are kept as values, so
a failed field informs the score.  The labelled rows are written to the
shared checkpoint folder first, so fitting reads them instead of re-running
the validation for every pass over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.loan import FAILED_MONTH, age_from_first_pay
from loanpanel.plans.book import LOAN, Book
from loanpanel.plans.sinks import lineage_cut
from loanpanel.sources.lines import computed_once

NUMERIC = ["fico", "mi", "units", "cltv", "dti", "opb", "ltv", "rate", "term", "numBorr", "propVal"]
CODED = [
    "firstTime", "occ", "channel", "pPen", "amType", "state", "propType", "purpose",
    "sConform", "program", "harp", "valMthd", "io", "msaD", "vintage",
]
EARLY_MONTHS = 24


def labelled_rows(book: Book) -> DataFrame:
    """Loan rows with origination features and the early-default label."""
    s = book.static.select(*LOAN, "fileStatic", "line_no", "fpDt", *NUMERIC, *CODED)
    m = computed_once(book.monthly, *LOAN, "month", "dq", "reo", "dqDis")
    serious = ((F.col("dq") >= 3) | (F.col("reo") == "Y")) & (F.col("dqDis") != "Y") & (F.col("month") != F.lit(FAILED_MONTH))
    # A loan with history has a row here in any case, with a null month for what is not serious.
    months = lineage_cut(book.feed.spark, m.select(*LOAN, F.when(serious, F.col("month")).alias("month")).distinct())
    hits = (
        s.select(*LOAN, "fileStatic", "line_no", "fpDt")
        .join(months.filter(F.col("month").isNotNull()), LOAN, "inner")
        .withColumn("a", age_from_first_pay(F.col("fpDt"), F.col("month")))
        .filter(F.col("a").between(1, EARLY_MONTHS))
        .select("fileStatic", "line_no")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    with_history = s.join(months.select(*LOAN).distinct(), LOAN, "left_semi")
    return with_history.join(hits, ["fileStatic", "line_no"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )


def _pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=CODED, outputCols=[f"_i_{c}" for c in CODED], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    feats = VectorAssembler(inputCols=[f"_n_{c}" for c in NUMERIC] + [f"_i_{c}" for c in CODED], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=60, stepSize=0.1, maxBins=1024, seed=7)
    return Pipeline(stages=[idx, feats, gbt])


def _numeric_features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_n_{c}") for c in NUMERIC])


def default_risk_model(
    book: Book, train_vintages: tuple[str, str] = ("2014Q1", "2017Q4"), score_vintages: tuple[str, str] = ("2018Q1", "2019Q4")
) -> DataFrame:
    """Scores in [0, 1] for loan rows of the newer vintages; larger is riskier."""
    rows = lineage_cut(book.feed.spark, _numeric_features(labelled_rows(book)))
    train = rows.filter(F.col("vintage").between(*train_vintages))
    model = _pipeline().fit(train)
    scored = model.transform(rows.filter(F.col("vintage").between(*score_vintages)))
    return scored.select("fileStatic", "lnId", vector_to_array("probability")[1].alias("score"))
