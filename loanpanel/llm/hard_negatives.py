"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

Anchors are a chosen part of the vectors and are compared with all of them.
They are stored once as a table; every task keeps a slab of its vectors in
memory and reads the anchors past it tile by tile, so no vector is shuffled
and memory does not depend on the number of anchors. A tile's scores are one
exact integer matrix product. What a slab contributes to an anchor is a short
heap of its best vectors, and Spark merges the heaps of all slabs.

The first pass finds each anchor's positives, and their scores set the windows
in which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.llm.strassen import inner_products
from loanpanel.llm.words import sum_by_text
from loanpanel.plans.sinks import scratch_path

#: Vectors held by a task while the anchors pass, in bytes.
SLAB_BYTES = 1 << 25
#: Anchors and vectors in one product.
TILE = 256, 2048
#: Squared lengths up to this keep every score, times a hundred, within 64 bits.
LONGEST = 2.0**56

_NONE = np.iinfo(np.int64).min


class Vectors(NamedTuple):
    """Vectors of whole numbers with their ids and labels."""

    id: np.ndarray
    label: np.ndarray
    values: np.ndarray

    def at(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(x[rows] for x in self))


class Heap(NamedTuple):
    """The best entries of several groups: group, score and id of each."""

    group: np.ndarray
    score: np.ndarray
    id: np.ndarray

    def merged(self, other: Heap, most: int) -> Heap:
        """The first `most` entries of each group in both, by falling score, then by id."""
        group, score, id_ = (np.concatenate(x) for x in zip(self, other, strict=True))
        order = np.lexsort((id_, -score, group))
        group = group[order]
        new = np.r_[True, group[1:] != group[:-1]] if len(group) else np.zeros(0, bool)
        place = np.arange(len(group)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        keep = order[place < most]
        return Heap(group[place < most], score[keep], id_[keep])


EMPTY = Heap(*(np.zeros(0, np.int64) for _ in range(3)))


def whole_numbers(batch: pa.RecordBatch, scale: int) -> tuple[Vectors, np.ndarray]:
    """A batch's usable vectors, each component times `scale` rounded down, and the rows they stand in.

    Shorter vectors are filled up with zeros.
    """
    size = np.asarray(batch["embedding"].value_lengths(), np.int64)
    first = np.r_[0, np.cumsum(size)]
    values = np.floor(scale * batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    bad = sum_by_text(~np.isfinite(values), first) > 0
    filled = np.zeros((len(size), max(size, default=0)))
    filled[np.repeat(np.arange(len(size)), size), np.arange(len(values)) - np.repeat(first[:-1], size)] = values
    with np.errstate(over="ignore", invalid="ignore"):
        rows = np.flatnonzero(~bad & (np.einsum("ij,ij->i", filled, filled) <= LONGEST))
    ids, labels = (np.asarray(batch[c], np.int64)[rows] for c in ("vec_id", "label"))
    return Vectors(ids, labels, filled[rows].astype(np.int64)), rows


def _widened(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _slabs(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[Vectors]:
    """Usable vectors in order of label, about `SLAB_BYTES` at a time."""
    held: list[Vectors] = []

    def slab() -> Vectors:
        width = max(v.values.shape[1] for v in held)
        ids, labels = (np.concatenate([v[i] for v in held]) for i in (0, 1))
        return Vectors(ids, labels, np.concatenate([_widened(v.values, width) for v in held])).at(np.argsort(labels, kind="stable"))

    for batch in batches:
        held.append(whole_numbers(batch, scale)[0])
        if sum(v.values.nbytes for v in held) >= SLAB_BYTES:
            yield slab()
            held = []
    if sum(len(v.id) for v in held):
        yield slab()


def _tiles(folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in dataset.dataset(root, filesystem=store, format="parquet").to_batches(batch_size=TILE[0], use_threads=False):
        if len(batch):
            yield batch


def _scores(anchors: Vectors, slab: Vectors, start: int, end: int) -> Iterator[tuple[Vectors, np.ndarray]]:
    """Parts of the slab's vectors from `start` to `end` with each anchor's scores for them."""
    width = max(anchors.values.shape[1], slab.values.shape[1])
    left = _widened(anchors.values, width)
    for at in range(start, end, TILE[1]):
        part = slab.at(slice(at, min(at + TILE[1], end)))
        yield part, inner_products(left, _widened(part.values, width))


def best_of_label(anchors: Vectors, slab: Vectors, most: int) -> Heap:
    """The slab's best vectors of each anchor's label, grouped by the anchor's row."""
    heap = EMPTY
    if not len(anchors.id):
        return heap
    start, end = np.searchsorted(slab.label, anchors.label.min()), np.searchsorted(slab.label, anchors.label.max(), "right")
    for part, score in _scores(anchors, slab, start, end):
        fits = (anchors.label[:, None] == part.label) & (anchors.id[:, None] != part.id)
        score[~fits] = _NONE
        if score.shape[1] > most:
            fits &= score >= np.partition(score, -most, axis=1)[:, -most, None]
        row, column = np.nonzero(fits)
        heap = heap.merged(Heap(row, score[row, column], part.id[column]), most)
    return heap


def best_in_windows(anchors: Vectors, slab: Vectors, low: np.ndarray, high: np.ndarray, most: int) -> Heap:
    """The slab's best vectors of other labels with scores from `low` to `high`.

    Both have a row for each anchor and a column for each of its windows.
    Groups number the windows row by row.
    """
    heap, windows = EMPTY, low.shape[1]
    least = low.copy()  # rises to a full heap's last score
    for part, score in _scores(anchors, slab, 0, len(slab.id)):
        fits = (score >= least.min(axis=1)[:, None]) & (score <= high.max(axis=1)[:, None])
        fits &= (anchors.label[:, None] != part.label) & (anchors.id[:, None] != part.id)
        row, column = np.nonzero(fits)
        found = score[row, column]
        for k in range(windows):
            into = (found >= least[row, k]) & (found <= high[row, k])
            heap = heap.merged(Heap(row[into] * windows + k, found[into], part.id[column[into]]), most)
        full = np.flatnonzero(np.bincount(heap.group, minlength=least.size) == most)
        least.flat[full] = heap.score[np.searchsorted(heap.group, full, "right") - 1]
    return heap


def _first(rows: DataFrame, most: int, *group: str) -> DataFrame:
    """Merge heaps: the first `most` rows of each group by falling score, then by id, and their `rank`."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has `vec_id`, `label` and `embedding`. A score is the inner
    product of two vectors whose components are taken times `scale` and rounded
    down. An anchor's positives are the `positives` best other vectors of its
    label; a positive's negatives are the `negatives` best vectors of other
    labels whose score is within `window` hundredths of the positive's. Equal
    scores are ranked by id.

    Rows with a null id, label or vector take no part, nor do vectors with a
    null, infinite or undefined component or one so large (beyond a million at
    the default scale) that scores would not fit into 64 bits. Of anchors that
    share an id the smallest row counts; among the vectors they all do, but
    never for an anchor of their own id. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("chosen"))
    anchors = rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    vectors = rows.select("vec_id", "label", "embedding")
    low, high = window

    def written(df: DataFrame, name: str) -> str:
        path = scratch_path(spark, name)
        df.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id").write.parquet(path)
        return path

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in _slabs(batches, scale):
            for tile in _tiles(alone):
                own = whole_numbers(tile, scale)[0]
                heap = best_of_label(own, slab, positives)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own.id[heap.group], heap.id, heap.score)], ["anchor_id", "id", "score"])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in _slabs(batches, scale):
            for tile in _tiles(paired):
                own, kept = whole_numbers(tile, scale)
                ids, scores = (np.zeros((len(tile), positives), np.int64) for _ in range(2))
                size = np.asarray(tile["ids"].value_lengths(), np.int64)
                there = np.arange(positives) < size[:, None]
                ids[there], scores[there] = tile["ids"].flatten(), tile["scores"].flatten()
                lowest, highest = np.where(there, -(-low * scores // 100), 1), np.where(there, high * scores // 100, 0)
                heap = best_in_windows(own, slab, lowest[kept], highest[kept], negatives)
                row, k = kept[heap.group // positives], heap.group % positives
                columns = own.id[heap.group // positives], k, ids[row, k], scores[row, k], heap.id, heap.score
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "place", "positive_id", "positive_score", "id", "score"])

    alone = written(anchors, "anchors")
    found = _first(vectors.mapInArrow(find_positives, "anchor_id long, id long, score long"), positives, "anchor_id")
    # A list has at most `positives` entries; both lists are in the order of ranks.
    lists = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))
    with_lists = spark.read.schema(anchors.schema).parquet(alone).join(lists.select(F.col("anchor_id").alias("vec_id"), F.col("p.id").alias("ids"), F.col("p.score").alias("scores")), "vec_id")
    paired = written(with_lists, "anchors-with-positives")
    fields = "anchor_id long, place long, positive_id long, positive_score long, id long, score long"
    best = _first(vectors.mapInArrow(find_negatives, fields), negatives, "anchor_id", "place")
    return best.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, where every seventh carries the next label instead of its own."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
