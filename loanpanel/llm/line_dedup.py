"""Repeated lines across a corpus, found even if a few characters differ.

Short lines, such as menus and notices, are repeated if they are equal. For
longer ones a few edits do not matter. Two lines within `EDITS` edits agree in at least one of `EDITS + 1` segments, as
each edit damages one segment at most. Every line is therefore indexed by its
segments and looked up by the substrings that could be such a segment of a
line of its own length or slightly less. A small signature of character pairs
rules out most false candidates where they meet; the rest is decided by a
banded edit distance. Lines are compared with the earliest line of each meeting
first. Only those that no earlier line is known for are then compared with the
others, so many versions of one line do not make all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.edit_distance import within_edits
from loanpanel.llm.marks import unused
from loanpanel.plans.sinks import stored

#: Most inserted, deleted or replaced bytes between two lines that count as one.
EDITS = 2
#: Shorter lines, in bytes, must be equal: a few edits can make another line of them.
SHORTEST = 40

_BASE = 0x5851F42D4C957F2D
_LINE = np.ones(256, bool)
_LINE[0x0A] = False
_ENTRY = pa.schema([("key", pa.int64()), ("line", pa.int64()), ("signature", pa.int64()), ("indexed", pa.bool_())])
ENTRY = "key long, line long, signature long, indexed boolean"


def _lines(texts: pa.Array) -> tuple[w.Words, np.ndarray]:
    """Lines of texts as if they were words, and which of them are long enough."""
    lines = w.find_words(*w.text_bytes(texts), _LINE, lower=False)
    return lines, lines.end - lines.start >= SHORTEST


def all_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, lines) with the number in its text, hash and size of every line; empty lines are not counted."""

    @F.arrow_udf("struct<n_lines: long, lines: array<struct<line_no: int, line: long, size: int>>>")
    def found(texts: pa.Array) -> pa.Array:
        counts, numbers, hashes, sizes, first = [], [], [], [], [np.zeros(1, np.int64)]
        for part in w.pieces_of(texts):
            lines, _ = _lines(part)
            raw, offsets = w.text_bytes(part)
            breaks = np.flatnonzero(raw == 0x0A)
            text_of = np.repeat(np.arange(len(part)), np.diff(lines.first))
            number = np.searchsorted(breaks, lines.start) - np.searchsorted(breaks, offsets[text_of])
            counts.append(np.diff(lines.first))
            numbers.append(number)
            hashes.append(lines.hash)
            sizes.append(lines.end - lines.start)
            first.append(counts[-1])
        join = lambda parts, kind: pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(kind))
        rows = pa.StructArray.from_arrays([join(numbers, np.int32), pa.array(np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)), join(sizes, np.int32)], ["line_no", "line", "size"])
        at = pa.array(np.cumsum(np.concatenate(first)), pa.int32())
        return pa.StructArray.from_arrays([join(counts, np.int64), pa.ListArray.from_arrays(at, rows)], ["n_lines", "lines"])

    return docs.select("doc_id", found.asNondeterministic()("text").alias("f")).select("doc_id", "f.*")


def _segment(length: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of segment `i` in lines of these lengths; later segments take the remainder."""
    size, longer = length // (EDITS + 1), length % (EDITS + 1)
    before = np.maximum(0, i - (EDITS + 1 - longer))
    return i * size + before, size + (i >= EDITS + 1 - longer)


def _entries(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Index entries and look-ups of the distinct long lines in these texts."""
    lines, long = _lines(texts)
    line, at = np.unique(lines.hash[long], return_index=True)
    start, end = lines.start[long][at], lines.end[long][at]
    length = end - start
    data = lines.data
    # Rolling hash: the sum over a range, moved back to where the range starts.
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    back = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    back = np.cumprod(back)
    total = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:-1])]
    two = (data[:-1].astype(np.uint64) << np.uint64(8)) | data[1:]
    bits = np.uint64(1) << (w.mix(two + np.uint64(1)) >> np.uint64(58))
    flips = np.r_[np.uint64(0), np.bitwise_xor.accumulate(bits)]
    signature = (flips[end - 1] ^ flips[start]).view(np.int64)

    def entries(indexed_length: np.ndarray, i: int, shift: int, rows: np.ndarray, indexed: bool) -> pa.RecordBatch:
        own, size = _segment(indexed_length, i)
        a = start[rows] + own + shift
        part = (total[a + size] - total[a]) * back[a]
        key = w.mix(part ^ w.mix((indexed_length * (EDITS + 1) + i).astype(np.uint64)))
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(line[rows].view(np.int64)), pa.array(signature[rows]), pa.array(np.full(len(rows), indexed))], schema=_ENTRY)

    everyone = np.arange(len(line))
    for i in range(EDITS + 1):
        yield entries(length, i, 0, everyone, True)
        for less in range(EDITS + 1):
            shorter = length - less
            rows = everyone[shorter >= SHORTEST]
            # The segment has moved by at most the edits before it, and by at most those after it from the other end.
            for shift in range(max(-i, less - (EDITS - i)), min(i, less + (EDITS - i)) + 1):
                if less or shift:
                    own, size = _segment(shorter[rows], i)
                    fits = (own + shift >= 0) & (own + shift + size <= length[rows])
                    yield entries(shorter[rows[fits]], i, shift, rows[fits], False)


def _keep_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by key, index entries first, those whose key stands with more than one line.

    The line that a key comes with first is represented by its first entry alone.
    """
    key_now, line_now, first_now, met = None, None, None, False  # the run that the last batch ended in
    for batch in batches:
        if not batch.num_rows:
            continue
        key, line = np.array(batch["key"]), np.array(batch["line"])
        begins = np.r_[key[0] != key_now, key[1:] != key[:-1]]
        run = np.cumsum(begins)
        firsts = np.flatnonzero(begins)
        leader = np.r_[line_now if line_now is not None else 0, line[firsts]][run]
        differs = line != leader
        several = np.zeros(run[-1] + 1, bool)
        several[0] = met
        several[run[differs]] = True
        late = several[0] and not met and first_now is not None
        keep = several[run] & (differs | begins)
        if late:
            yield first_now
        yield batch.filter(pa.array(keep))
        if len(firsts):
            first_now = batch.slice(int(firsts[-1]), 1)
            line_now = line[firsts[-1]]
        key_now, met = key[-1], bool(several[run[-1]])
        if met and len(firsts):
            first_now = None


def meetings(docs: DataFrame) -> DataFrame:
    """Entries (key, line, signature, indexed) of lines that meet another line at a key."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.pieces_of(batch[0]):
                yield from _entries(part)

    return docs.select("text").mapInArrow(entries, ENTRY).repartition("key").sortWithinPartitions("key", F.desc("indexed")).mapInArrow(_keep_meetings, ENTRY).distinct()


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, content) of the `wanted` lines."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.pieces_of(batch[0], 1 << 22):
                lines, long = _lines(part)
                line, at = np.unique(lines.hash[long], return_index=True)
                spans = zip(lines.start[long][at].tolist(), lines.end[long][at].tolist(), strict=True)
                data = lines.data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array([data[a:b] for a, b in spans], pa.binary())], ["line", "content"])

    texts = docs.select("text").mapInArrow(contents, "line long, content binary")
    return texts.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def _within(a: Column, b: Column) -> Column:
    @F.arrow_udf("boolean")
    def within(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(within_edits(left.to_pylist(), right.to_pylist(), EDITS))

    return within.asNondeterministic()(a, b)


def _alike(a: str, b: str) -> Column:
    """Whether signatures allow so few edits; one edit changes at most four character pairs."""
    return F.bit_count(F.col(f"{a}.signature").bitwiseXOR(F.col(f"{b}.signature"))) <= 4 * EDITS


def after_similar(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(line) for long lines with a similar one before their first place; `firsts` has the first place of each line."""
    met = stored(meetings(docs), "line-meetings")
    texts = stored(_line_texts(docs, met.select("line").distinct()), "line-texts")
    placed = stored(met.join(firsts.select("line", "first"), "line"), "placed-lines")

    def verified(joined: DataFrame) -> DataFrame:
        """Of joined lines `x` and `y`, the later ones of similar pairs."""
        x_later = F.col("x.first") > F.col("y.first")
        pairs = joined.select(F.when(x_later, F.col("x.line")).otherwise(F.col("y.line")).alias("a"), F.when(x_later, F.col("y.line")).otherwise(F.col("x.line")).alias("b")).distinct()
        side = lambda end: texts.select(F.col("line").alias(end), F.col("content").alias(f"text {end}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(_within(F.col("text a"), F.col("text b"))).select(F.col("a").alias("line")).distinct()

    centre = placed.where("indexed").groupBy("key").agg(F.min(F.struct("first", "line", "signature")).alias("c")).select("key", "c.*")
    same_key = F.col("x.key") == F.col("y.key")
    apart = same_key & (F.col("x.first") != F.col("y.first")) & _alike("x", "y")
    known = stored(verified(placed.alias("x").join(centre.alias("y"), apart)), "later-lines")
    others = stored(placed.join(centre.select("key", F.col("line").alias("centre")), "key").where("line != centre").drop("centre"), "other-lines")
    before = same_key & (F.col("x.first") > F.col("y.first")) & (F.col("x.indexed") | F.col("y.indexed")) & _alike("x", "y")
    more = verified(others.join(known, "line", "left_anti").alias("x").join(others.alias("y"), before))
    return known.unionByName(more)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_repeated, repeated_bytes, repeated) for each row of `docs` (doc_id, text).

    A line is repeated if an equal line stands before it, in order of document
    id and line, or a similar one if both have at least `SHORTEST` bytes.
    `repeated` lists such lines by their number in the text, from 0. Null and
    empty texts have no lines. Ids should be distinct: rows that share an id count as copies of
    one document, and rows without an id come first.
    """
    docs = docs.select("doc_id", "text")
    found = stored(all_lines(docs), "lines")
    lines = found.select("doc_id", F.explode("lines").alias("l")).select("doc_id", "l.*")
    place = F.struct("doc_id", "line_no")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = stored(firsts.select("line", "first", (F.col("first") != F.col("last")).alias("again")), "first-places")
    similar = after_similar(docs, firsts).withColumn("similar", F.lit(True))
    marked = firsts.join(similar, "line", "left").where("again or similar")
    later = lines.join(marked, "line").where(F.col("similar").isNotNull() | (place != F.col("first"))).select("doc_id", "line_no", "size").distinct()
    by_doc = later.groupBy("doc_id").agg(F.sum("size").alias("bytes"), F.array_sort(F.collect_list("line_no")).alias("numbers"))
    joined = found.alias("f").join(by_doc.alias("r"), F.col("f.doc_id").eqNullSafe(F.col("r.doc_id")), "left")
    numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    return joined.select("f.doc_id", "n_lines", F.size(numbers).cast("long").alias("n_repeated"), F.coalesce("bytes", F.lit(0)).alias("repeated_bytes"), numbers.alias("repeated"))


def _without(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers; where `numbers` is null, the text as it is."""

    @F.arrow_udf("string")
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for t, n in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
            left_out = set(n or ())
            out.append("\n".join(x for i, x in enumerate(t.split("\n")) if i not in left_out) if left_out else t)
        return pa.array(out, pa.string())

    return without.asNondeterministic()(text, numbers)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and without rows of which nothing is left.

    All columns stay; `n_chars`, where there is one, is counted anew for texts
    that changed. Null and empty texts stay as they are. Of rows that share an
    id the same lines go, and an empty table stays empty.
    """
    owner, lines = unused(docs, "owner"), unused(docs, "lines")
    repeated = repeated_lines(docs).where("n_repeated > 0").select(F.col("doc_id").alias(owner), F.col("repeated").alias(lines)).dropDuplicates([owner])
    joined = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col(owner)), "left")
    changed = F.col(lines).isNotNull()
    out = joined.withColumn("text", _without(F.col("text"), F.col(lines))).where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select([F.col(f"`{c}`") for c in docs.columns])


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document repeats from earlier ones, and which."""
    return repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
