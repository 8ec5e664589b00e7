"""The filter audit against a simulation of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from loanpanel.llm.filter_audit import _marks, _possible_copies, audit_filters, common_filters, failed_filters

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def failures(rows) -> dict:
    """The letters that each document fails, by its id."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for i, text, _ in rows:
        t = text or ""
        words = WORD.findall(t)
        capitals = len(re.findall("[A-Z]", t))
        tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(t), bool(re.search(r"[#$%&*|]", t)), first[t] < i
        out[i] = {letter for letter, fails in zip("ABCDE", tests, strict=True) if fails}
    return out


def simulated(rows, good, toxic) -> dict:
    """Run the filters in every order, document by document."""
    fails, out, shapley = failures(rows), {}, Counter()
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                redundant = sum(letter in fails[i] for i in ids if i not in left)
                left -= gone
                shapley[part, letter] += len(gone)
                alone = sum(fails[i] == {letter} for i in ids)
                out[part, order, step] = [len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic)]
    return {k: tuple(v + [shapley[k[0], k[1][k[2] - 1]]]) for k, v in out.items()}


def audited(spark, rows, labels) -> dict:
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, hash string, mask int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(docs, marks, common_filters(), "E").collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got}


def test_audit_matches_a_simulation_of_every_order(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", " #", "ÄÖ" * 500]
    for _ in range(120):
        words = [f"w{rng.randrange(rng.choice((50, 5000)))}" for _ in range(rng.choice((3, 150, 199, 200, 400)))]
        if rng.random() < 0.4:
            words = [w.upper() if rng.random() < 0.3 else w for w in words]
        texts.append(rng.choice((" ", "\n", " \x0b")).join(words) + rng.choice(("", "", "", "#", "|")))
    rows = [(i * 3 - 50, rng.choice(texts) if rng.random() < 0.5 else texts[i % len(texts)], rng.choice((None, "", "a", "a", "b"))) for i in range(400)]
    rows.append((9999, "word " + " ".join(map(str, range(10**5))), "clean"))
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i, _, _ in rows if rng.random() < 0.5] + [(-1000, 1, 1)]
    labels += labels[:20]
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    got = audited(spark, rows, labels)
    assert got == simulated(rows, good, toxic)
    assert got["clean", "ABCDE", 5] == (1, 0, 0, 0, 0, 0, 0)


def test_prepass_clears_most_unique_texts_and_no_copy(spark):
    hashes = spark.range(20000).select(F.xxhash64(F.greatest("id", F.lit(500))).alias("hash"))
    left = _possible_copies(hashes, _marks(hashes, 1 << 18), 1 << 18)
    copied = hashes.where(F.col("hash") == F.xxhash64(F.lit(500).cast("long")))
    assert left.join(copied.distinct(), "hash", "left_semi").count() == 501
    assert left.count() < 3000


def test_empty_tables_and_rows_without_an_id(spark):
    assert audited(spark, [], []) == {}
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, part string")
    assert sorted((str(r.doc_id), r.mask) for r in failed_filters(docs, {}).collect()) == [("1", 0), ("2", 1), ("None", 0), ("None", 0)]


def test_sample_matches_a_simulation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()]
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    assert audited(spark, rows, labels) == simulated(rows, good, toxic)
