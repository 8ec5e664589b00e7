"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Each text is measured on its own. Rolling hashes of several run lengths find
the word runs that a text holds more than once, and the characters inside them
are counted once however many runs cover them. Nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w

#: Largest share of a text's word characters inside runs of so many words that the text repeats.
RUN_LIMITS = {5: 0.35, 10: 0.30, 20: 0.25}
#: Largest share of a text's word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Most symbols for each word; prose has next to none, broken markup and tables several for each word.
SYMBOL_LIMIT = 0.25
BASE_RUN = 8
SYMBOLS = b"#*$%&|<>"

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words")
MEASURES = ", ".join(f"{f}: long" for f in _FIELDS) + ", repeat_chars: array<long>"

_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[0x0A] = False
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeated(key: np.ndarray) -> np.ndarray:
    """Which values stand in `key` more than once."""
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    mask = np.zeros(len(key), bool)
    if len(twice):
        low = np.zeros(1 << 16, bool)
        low[twice & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(low[key & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(twice, key[maybe]), len(twice) - 1)
        mask[maybe[twice[at] == key[maybe]]] = True
    return mask


def _in_repeated_runs(words: w.Words, text_of: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a run of `width` words that their text holds more than once."""
    run = w.hash_windows(words.hash, width)
    whole = np.flatnonzero(text_of[: len(run)] == text_of[width - 1 :]) if len(run) else np.zeros(0, np.int64)
    again = whole[_repeated(run[whole] + w.mix(text_of[whole].astype(np.uint64)))]
    cover = np.zeros(len(words.hash) + 1, np.int32)
    cover[again] += 1
    cover[again + width] -= 1
    return np.cumsum(cover[:-1]) > 0


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    raw, offsets = w.text_bytes(column)
    words = w.find_words(raw, offsets, lower=False)
    text_of = np.repeat(np.arange(len(column)), np.diff(words.first))
    characters = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=characters[1:])
    chars = characters[words.end] - characters[words.start]

    lines = w.find_words(raw, offsets, _NOT_NEWLINE, lower=False)
    a, b = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    line_text = np.repeat(np.arange(len(column)), np.diff(lines.first))
    key = lines.hash + w.mix(line_text.astype(np.uint64))
    later = np.ones(len(key), bool)
    later[np.unique(key, return_index=True)[1]] = False
    later &= b > a
    before = np.r_[0, np.cumsum(chars)]
    out = {
        "n_words": np.diff(words.first),
        "word_chars": w.sum_by_text(chars, words.first),
        "n_symbols": w.sum_by_text(_IS_SYMBOL[raw], offsets),
        "n_dup_lines": w.sum_by_text(later, lines.first),
        "dup_line_chars": w.sum_by_text(np.where(later, before[b] - before[a], 0), lines.first),
        "n_repeat_words": w.sum_by_text(_in_repeated_runs(words, text_of, BASE_RUN), words.first),
    }
    runs = [w.sum_by_text(np.where(_in_repeated_runs(words, text_of, n), chars, 0), words.first) for n in RUN_LIMITS]
    return out | {"repeat_chars": np.stack(runs, 1)}


def measure(text: Column) -> Column:
    """Repetition measures of a text column as one struct, see `MEASURES`; a null text counts as empty."""

    @F.arrow_udf(f"struct<{MEASURES}>")
    def measures(texts: pa.Array) -> pa.Array:
        parts = [_measure(x) for x in w.pieces_of(texts)]
        arrays = [pa.array(np.concatenate([p[f] for p in parts]) if parts else [], pa.int64()) for f in _FIELDS]
        runs = np.concatenate([p["repeat_chars"].ravel() for p in parts]) if parts else np.zeros(0, np.int64)
        at = pa.array(np.arange(len(texts) + 1) * len(RUN_LIMITS), pa.int32())
        return pa.StructArray.from_arrays([*arrays, pa.ListArray.from_arrays(at, pa.array(runs, pa.int64()))], [*_FIELDS, "repeat_chars"])

    return measures.asNondeterministic()(text)  # so that a filter on the result does not measure again


def verdict(m: str) -> tuple[Column, Column]:
    """From the struct column named `m`: whether the base rule fails, and whether the text is kept."""
    n, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")
    base_failed = (n < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * n)
    repeats = [F.col(f"{m}.repeat_chars")[i] <= limit * chars for i, limit in enumerate(RUN_LIMITS.values())]
    kept = ~base_failed & (F.col(f"{m}.dup_line_chars") <= LINE_LIMIT * chars) & (F.col(f"{m}.n_symbols") <= SYMBOL_LIMIT * n)
    for within in repeats:
        kept = kept & within
    return base_failed, kept


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text passes every rule, with all their columns.

    Null, empty and blank texts have no words and are rejected. Every row is
    judged alone, so repeated rows share one verdict and an empty table gives
    an empty table.
    """
    own = "measures of " + text  # no column of a table that has `text` is likely to have this name
    measured = docs.withColumn(own, measure(F.col(text)))
    return measured.where(verdict(f"`{own}`")[1]).select([F.col(f"`{c}`") for c in docs.columns])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's repetition measures and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    base_failed, kept = verdict("m")
    measured = docs.select("doc_id", measure(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", base_failed.alias("base_failed"), kept.alias("kept"))
