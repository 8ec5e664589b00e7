"""Operators that compare or store many rows, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha1
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanpanel.llm import line_dedup, ngram_join, token_counts, token_files, url_rules, warc
from loanpanel.llm.components import components
from loanpanel.llm.edit_distance import _plain, within_edits
from loanpanel.plans.sinks import scratch_path


def grouped(nodes, linked) -> dict:
    """The smallest node that links reach, for each node."""
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5001), (5001, 5000), (7, 7), (None, 3)]
    root = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(root) == 301 + 200 + 2
    assert [len({root[n] for n in part}) for part in (range(301), range(1000, 1200), (5000, 5001))] == [1, 1, 1]
    assert len(set(root.values())) == 3
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "One two", "one TWO", "three"]
    for size in (30, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 2, 3, 4, 6):
                copy = list(base)
                for _ in range(edits * size // 60 + (edits > 0)):
                    copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
                texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    words = [re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()) for t in texts]
    sets = [{tuple(q[i : i + 5]) for i in range(max(1, len(q) - 4))} if q else set() for q in words]
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = grouped(range(len(texts)), alike)
    got = ngram_join.similar_groups(docs).collect()
    assert {r.doc_id: (r.n_ngrams, r.group) for r in got} == {i: (len(sets[i]), g) for i, g in want.items()}
    assert len(set(want.values())) < len(texts)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_edit_distance_against_the_full_matrix():
    rng = random.Random(3)
    for most in (1, 2, 4):
        left, right = [], []
        for _ in range(1500):
            a = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 25)))
            b = list(a)
            for _ in range(rng.randint(0, most + 2)):
                at = rng.randint(0, len(b))
                b[at : at + rng.randint(0, 1)] = [rng.choice(b"abc")] * rng.randint(0, 1)
            left.append(a)
            right.append(bytes(b))
        assert within_edits(left, right, most).tolist() == [_plain(a, b) <= most for a, b in zip(left, right, strict=True)]


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choice("abcdefgh é") for _ in range(n)) for n in (38, 40, 45, 60, 300)]
    rows = [(1000, None, 0), (1001, "", 0), (1002, "\n\n", 2)]
    for doc in range(25):
        lines = []
        for base in rng.sample(bases, 3):
            line = list(base)
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
            lines.append("".join(line))
        text = "\n".join([*lines, "short", "".join(rng.choice("klmnop") for _ in range(50))])
        rows.append((doc, text, len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    places = [(d, i, x.encode()) for d, t, _ in rows for i, x in enumerate((t or "").split("\n")) if x]
    alike = lambda a, b: a == b or min(len(a), len(b)) >= 40 and _plain(a, b) <= 2
    want = {d: [] for d, _, _ in rows}
    for k, (d, i, line) in enumerate(sorted(places)):
        if any(alike(line, x) for _, _, x in sorted(places)[:k]):
            want[d].append(i)
    assert {r.doc_id: r.repeated for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for d, t, n in rows:
        kept = t if not want[d] else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in want[d])
        assert (left[d].text, left[d].n_chars) == (kept, len(kept) if want[d] else n)


def test_short_lines_are_repeated_if_they_are_equal(spark):
    texts = ["Home | About\n\nfirst text", "Home | About\nsecond text\nHome | About", "Home | about\n\nthird text\n}", "Home | About\n}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_lines, r.repeated_bytes, r.repeated) for r in line_dedup.repeated_lines(docs).collect()} == {0: (2, 0, []), 1: (3, 24, [0, 2]), 2: (3, 0, []), 3: (2, 13, [0, 1])}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {0: texts[0], 1: "second text", 2: texts[2]}


def test_lines_are_repeated_only_after_a_similar_one(spark):
    start = "Entry of the daily register, number "
    docs = spark.createDataFrame([(i, start + n) for i, n in enumerate(("0000", "1111", "0011", "2222", "2211", "0000"))], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).where("n_repeated > 0").collect()} == {2, 4, 5}


def test_archives_give_back_every_page(spark):
    big = "WARC/1.1\r\n\r\n<é日>" * 4000
    pages = [(1, "http://x/\r\nWARC", big), (3, None, big), (2, "u", big), (4, "u", "short"), (5, "u", "short"), (6, None, None), (7, "u", "x" * 16_384)]
    folder = scratch_path(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    read = {r.page_id: (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archive(spark, folder).collect()}
    want = {p: ("response", None, (h or "").encode() and h or b"") for p, _, h in pages} | {1: ("revisit", 3, None), 2: ("revisit", 3, None)}
    assert read == want
    records = warc.read_records(spark, folder)
    lost = warc.reassemble(records.where("number != 2")).where("not complete")
    assert {r.id for r in lost.collect()} == {"<urn:page:3>", "<urn:page:7>"}
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc")
    assert warc.payload_of(b"HTTP/1.1 200 OK\r\n\r\nas it is") == b"as it is"


def test_archived_pages_of_the_sample(spark, data_dir):
    """Sizes, digests and revisits of every page, those of revisits taken from the page that they refer to."""
    root = f"{data_dir}/sf0.001"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    holder = {}
    for page, payload in pages.items():
        holder[payload] = max(page, holder.get(payload, page))
    want = {}
    for page, payload in pages.items():
        revisit = len(payload) >= 1000 and holder[payload] != page
        want[page] = (len(payload), sha1(payload).hexdigest(), "revisit" if revisit else "response", holder[payload] if revisit else None)
    assert {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(spark, root).collect()} == want


def test_url_rules_against_every_rule(spark):
    rules = [*url_rules.RULES, ("net", "/es/a", "allow"), ("a.net", "", "block"), ("net", "/es/a/b", "block"), ("", "/", "block")]
    hosts = ["com", "a.com", "example.com", "www.example.com", "WWW.Example.com", "x.www.example.com", "badexample.com", "net", "a.net", "b.a.net", "anet", "", "a..net", "net:80"]
    paths = ["", "/", "/en/", "/en", "/es/", "/es/a", "/es/a/b/c", "/es/b?x=/es/a", "/fr/#y", "?/es/", "/日"]
    urls = [None, "", "com/en/", "mailto:a@com", *[f"http://{h}{p}" for h in hosts for p in paths]]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for own in (rules, []):
        got = url_rules.judge(table, spark.createDataFrame(own, "host string, path string, verdict string"))
        for r in got.collect():
            rest = (urls[r.page_id] or "").partition("://")[2]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host) :])[0]
            host = host.lower()
            fits = [(len(h + p), len(h), h + p, v) for h, p, v in own if (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow"))), urls[r.page_id]


def test_token_files_lay_documents_out_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    texts = {5: "Hello,  World's 12 <|endoftext|> É İ, \ufb2a. a\x1cb\xa0c", 3: None, -2: "", 9: "x y " * 5000, 4: "tab\tand\nline", None: "no id"}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string").repartition(3)
    folder = scratch_path(spark, "tokens")
    parts = token_files.write_token_files(docs, folder, path)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -2, 3, 4, 5, 5, 9]
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        assert crc32(r.ids) == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert sum(r.n_tokens for r in parts.collect()) == start


def test_totals_follow_signed_changes_and_ignore_repeated_commits(spark):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "de", "v1", 7), ("b", "en", "v1", None)], schema)
    ledger = scratch_path(spark, "ledger")
    token_counts.commit(token_counts.inserts(first), ledger, "load")
    token_counts.commit(token_counts.deletes(first.where("n_tokens = 5")), ledger, "removal")
    after = spark.createDataFrame([(None, "de", "v2", 6)], schema)
    for _ in range(2):
        token_counts.commit(token_counts.revisions(first.where("lang = 'de'"), after), ledger, "recount")
    got = {(r.source, r.lang, r.tokenizer): (r.n_docs, r.n_tokens) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {("a", "en", "v1"): (1, 10), ("b", "en", "v1"): (1, 0), (None, "de", "v2"): (1, 6)}
    # A batch committed with other changes, or none, replaces what it was.
    token_counts.commit(token_counts.revisions(first.where("lang = 'de'"), after.withColumn("n_tokens", F.lit(9))), ledger, "recount")
    token_counts.commit(token_counts.deletes(first.limit(0)), ledger, "removal")
    got = {(r.source, r.lang, r.tokenizer): (r.n_docs, r.n_tokens) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {("a", "en", "v1"): (2, 15), ("b", "en", "v1"): (1, 0), (None, "de", "v2"): (1, 9)}
