"""Corpus operators on empty tables and on tables whose other columns are named like the operators' own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanpanel.llm import byte_bpe, decontaminate, licenses, line_dedup, ngram_join, quality, url_rules

LINE = "this line stands in more than one of these made-up documents"
TEXT = "\n".join(["one two three four five", LINE, "six seven"])
BENCHMARK = "item_id string, text string"

OPERATORS = {
    "lines": (line_dedup.drop_repeated_lines, ["repeated", "repeated in", "owner", "lines", "doc_id_", "n_repeated"]),
    "near duplicates": (ngram_join.keep_one_of_each, ["group", "n", "key", "n_ngrams", "root"]),
    "quality": (quality.keep_good, ["kept", "n_words", "q"]),
    "tokens": (byte_bpe.with_tokens, ["ids", "pieces"]),
    "benchmark": (lambda docs: decontaminate.drop_contaminated(docs, docs.sparkSession.createDataFrame([("a", "w " * 13)], BENCHMARK)), ["n_hit", "spans", "contaminated", "found"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_and_empty_tables(spark, name):
    operator, names = OPERATORS[name]
    plain = spark.createDataFrame([(1, TEXT), (2, TEXT + " eight"), (3, None), (4, "")], "doc_id long, text string")
    odd = plain.withColumns({n: F.lit(i) for i, n in enumerate(names)})
    want = {r.doc_id: r.text for r in operator(plain).collect()}
    got = operator(odd)
    assert got.columns[: len(odd.columns)] == odd.columns
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert all(r[n] == i for r in got.collect() for i, n in enumerate(names))
    assert operator(odd.limit(0)).count() == 0


def test_urls_with_clashing_columns_and_many_hosts_of_one_domain(spark):
    urls = spark.range(100_000).select(F.concat(F.lit("http://h"), "id", F.lit(".com/en/")).alias("url"), F.lit(1).alias("best"), F.lit(2).alias("path start"), F.lit(3).alias("key"))
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = url_rules.judge(urls, rules)
    assert got.groupBy("best", "path start", "key", "rule", "verdict").count().collect() == [(1, 2, 3, "com/", "allow", 100_000)]
    assert url_rules.judge(urls.limit(0), rules).count() == 0


def test_license_scan_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.license_report(spark, str(tmp_path)).count() == 0
