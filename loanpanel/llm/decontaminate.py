"""Benchmark decontamination: find test passages in training texts through an FM-index of each shard.

A shard is a batch of documents. Words that no benchmark item contains cannot
be part of a passage, so a shard's index holds only runs of benchmark words
long enough for the shortest passage. Every passage is searched backward in
the index, and the places found are merged into spans of words to remove.
Training texts are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.fm_index import GAP, FMIndex
from loanpanel.plans.sinks import stored

#: Neighbouring words of an item that count as its passage; a shorter item is one passage.
WINDOW = 13
#: A document is contaminated if at least one word in so many is in a passage.
SHARE = 20
#: Characters of benchmark text that a task searches for at once; a larger benchmark is taken in several blocks.
BLOCK_CHARS = 8_000_000

FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>, rest: string>"
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string())), ("rest", pa.string())])


class Passages(NamedTuple):
    """Passages of a block of benchmark items as symbols: places in the sorted vocabulary, from 1."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    length: np.ndarray
    item: np.ndarray
    items: list[str]


def passages_of(ids: list[str], texts: pa.Array, window: int = WINDOW) -> Passages:
    words = w.find_words(*w.text_bytes(texts), w.LETTERS_AND_DIGITS)
    vocabulary = np.unique(words.hash)
    symbol = np.r_[np.searchsorted(vocabulary, words.hash) + 1, np.full(window, GAP)]
    n_words = np.diff(words.first)
    times = np.where(n_words > 0, np.maximum(n_words - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(ids)), times)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(times) - times, times)
    length = np.minimum(window, n_words[item])
    place = np.arange(window)
    symbols = np.where(place < length[:, None], symbol[start[:, None] + place], GAP)
    return Passages(vocabulary, symbols, length, item, ids)


def _runs(symbol: np.ndarray, text_of: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of benchmark words within one text that can hold the shortest passage."""
    known = symbol != GAP
    joined = known[1:] & known[:-1] & (text_of[1:] == text_of[:-1])
    start = np.flatnonzero(known & ~np.r_[False, joined])
    end = np.flatnonzero(known & ~np.r_[joined, False]) + 1
    long = end - start >= shortest
    return start[long], end[long]


def _find(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and for each place of a passage: text, first word, last word and item."""
    vocabulary, n_words, kept = passages.vocabulary, [], []
    shortest, done = int(passages.length.min(initial=1 << 40)), 0
    low = np.zeros(1 << 16, bool)
    low[vocabulary & np.uint64(0xFFFF)] = True
    for part in w.pieces_of(texts):
        words = w.find_words(*w.text_bytes(part), w.LETTERS_AND_DIGITS)
        n_words.append(np.diff(words.first))
        symbol = np.zeros(len(words.hash), np.int64)
        maybe = np.flatnonzero(low[words.hash & np.uint64(0xFFFF)])
        at = np.searchsorted(vocabulary, words.hash[maybe])
        at[at == len(vocabulary)] = 0
        hit = vocabulary[at] == words.hash[maybe] if len(vocabulary) else np.zeros(0, bool)
        symbol[maybe[hit]] = at[hit] + 1
        text_of = np.repeat(np.arange(len(part)), n_words[-1])
        for a, b in zip(*_runs(symbol, text_of, shortest), strict=True):
            kept.append((symbol[a:b], done + text_of[a], a - words.first[text_of[a]]))
        done += len(part)
    nothing = np.zeros(0, np.int64)
    counts = np.concatenate(n_words) if n_words else nothing
    if not kept:
        return counts, nothing, nothing, nothing, nothing
    sequence = np.concatenate([np.r_[s, GAP] for s, _, _ in kept])
    starts = np.r_[0, np.cumsum([len(s) + 1 for s, _, _ in kept])[:-1]]
    index = FMIndex(sequence, starts)
    from_row, to_row = index.search(passages.symbols, passages.length)
    times = to_row - from_row
    which = np.repeat(np.arange(len(times)), times)
    position = index.locate(np.repeat(from_row, times) + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times))
    run = np.searchsorted(starts, position, "right") - 1
    text = np.array([t for _, t, _ in kept])[run]
    first = np.array([f for _, _, f in kept])[run] + position - starts[run]
    return counts, text, first, first + passages.length[which] - 1, passages.item[which]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words, both ends included, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def stored_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[str]:
    """Benchmark items (item_id, text) as files of about `block_chars` in the shared folder, written by Spark."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = items.repartition(max(1, -(-chars // block_chars)))
    return sorted(stored(blocks, "benchmark-blocks").inputFiles())


_IN_HAND: dict[str, Passages] = {}


def _block(file: str) -> Passages:
    """Passages of one stored block; a worker holds one block at a time."""
    if file not in _IN_HAND:
        _IN_HAND.clear()
        store, path = fs.FileSystem.from_uri(file)
        items = pq.read_table(path, filesystem=store).combine_chunks()
        _IN_HAND[file] = passages_of(items["item_id"].to_pylist(), pa.concat_arrays([pa.array([], pa.string()), *items["text"].chunks]))
    return _IN_HAND[file]


def _without(text: pa.Array, spans: list[tuple[int, int]]) -> str:
    """The one text of an array without these spans of words; what stands between other words stays."""
    words = w.find_words(*w.text_bytes(text), w.LETTERS_AND_DIGITS)
    raw, left, at = text[0].as_py().encode(), [], 0
    for first, last in spans:
        left.append(raw[at : words.start[first]])
        at = words.end[last]
    return b"".join([*left, raw[at:]]).decode()


def search_blocks(files: list[str], text: Column, cut: bool = False) -> Column:
    """What a text column holds of the benchmark items in these files.

    With `cut`, `rest` is the text without these passages where it has any.
    Searching and cutting are one step, as Spark would keep a Python process
    for each of two steps in every task.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        spans: dict[int, set] = {}
        items: dict[int, set] = {}
        for file in files:
            passages = _block(file)
            counts, at, first, last, item = _find(texts, passages)
            for t, a, b, i in zip(at.tolist(), first.tolist(), last.tolist(), item.tolist(), strict=True):
                spans.setdefault(t, set()).add((a, b))
                items.setdefault(t, set()).add(passages.items[i])
        rows = []
        for t, n in enumerate(counts.tolist()):
            merged = merge_spans(list(spans.get(t, ())))
            rest = _without(texts.slice(t, 1), merged) if cut and merged else None
            rows.append({"n_words": n, "spans": [{"first": a, "last": b} for a, b in merged], "items": sorted(items.get(t, ())), "rest": rest})
        return pa.array(rows, _FOUND)

    return found.asNondeterministic()(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "found", block_chars: int = BLOCK_CHARS, cut: bool = False) -> DataFrame:
    """`docs` and a struct column `name`: words of the text, merged spans of passages, their items and, with `cut`, the rest of the text.

    Null and empty texts and items have no words. Repeated items count once,
    items without an id not at all. An empty benchmark finds nothing. The
    benchmark may be of any size: tasks read one block of it after another.
    """
    return docs.withColumn(name, search_blocks(stored_blocks(benchmark, block_chars), F.col(text), cut))


def hit_words(found: str) -> Column:
    """Words inside the spans of the struct column `found`."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contaminated(found: str) -> Column:
    n_hit = hit_words(found)
    return (n_hit > 0) & (SHARE * n_hit >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without contaminated rows, and without the benchmark passages in the texts of all others.

    All columns stay; `n_chars`, where there is one, is counted anew for texts that changed.
    """
    own = "passages in " + text
    rest = F.col(f"`{own}`.rest")
    out = find_passages(docs, benchmark, text, own, cut=True).where(~contaminated(f"`{own}`")).withColumn(text, F.coalesce(rest, F.col(text)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(rest.isNotNull(), F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select([F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        hit_words("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated("found").alias("contaminated"),
    )
