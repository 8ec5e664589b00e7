"""Near-duplicate texts by an exact Jaccard join of their word n-grams.

The n-grams of all texts stand in one global order, rare ones first. Two texts
that are similar enough share an n-gram early in both their orders, so texts
are only compared if one of their first n-grams agrees. To compare them, the
global order is cut into fragments: each fragment counts the n-grams that both
texts have in it, and the counts are added up for each pair.

Three things keep this small on a large corpus:

* Texts with equal n-gram sets are one set from the start.
* A set can only have a partner if most of its n-grams stand in other sets too.
  That is first tested on a fixed quarter of all n-grams, which rules out most
  texts before any set is moved.
* Only what connects texts is looked for. Sets that share an early n-gram are
  first compared with one of them, the one with the fewest n-grams of its own.
  Then only pairs that are not yet connected are compared, so a large group of
  copies costs as many comparisons as it has members, not as many as it has pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.components import components
from loanpanel.plans.sinks import stored

#: The test for partners looks at hashes whose first bits are zero, one in `1 << TEST_BITS`.
TEST_BITS = 2
#: Fragments for each frequency class of the global order; more of them make the counted pieces smaller.
CUTS = 4

#: Bits that stand for document ids, to leave texts where they are if they have no partner; 8 MB at any corpus size.
MARKS = 1 << 26

_KEY = np.uint64(0x9E3779B97F4A7C15)


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in ascending order, and where each text's begin.

    A text with fewer words than `width` but at least one is a single n-gram.
    """
    hashes, sizes = [], []
    for part in w.pieces_of(texts):
        words = w.find_words(*w.text_bytes(part))
        grams = w.hash_windows(words.hash, width)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(grams[a : b - width + 1])
                own = own[np.r_[True, own[1:] != own[:-1]]]
            else:
                own = w.mix(w.hash_windows(words.hash[a:b], b - a) + np.uint64(b - a)) if b > a else grams[:0]
            hashes.append(own)
            sizes.append(len(own))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def ngram_sets(text: Column, width: int, only_tested: bool) -> Column:
    """The n-gram set of a text column: its size, a key that equal sets share, and its hashes or those that are tested.

    Sets that differ share a key with a chance of 1 in 2^64.
    """

    @F.arrow_udf("struct<n: long, key: long, grams: array<long>>")
    def sets(texts: pa.Array) -> pa.Array:
        grams, first = _sets(texts, width)
        size = np.diff(first)
        total = np.r_[np.uint64(0), np.cumsum(w.mix(grams ^ _KEY), dtype=np.uint64)]
        key = w.mix(total[first[1:]] - total[first[:-1]] + _KEY * size.astype(np.uint64))
        if only_tested:
            tested = grams >> np.uint64(64 - TEST_BITS) == 0
            grams, first = grams[tested], np.r_[0, np.cumsum(tested)][first]
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(size), pa.array(key.view(np.int64)), lists], ["n", "key", "grams"])

    return sets.asNondeterministic()(text)


def _possible(measured: DataFrame, percent: int) -> DataFrame:
    """Keys of sets that may have a partner: not too many of their tested n-grams stand in no other set."""
    alone = (
        measured.select("key", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.min("key").alias("key"), F.max("key").alias("other"))
        .where("key = other")
        .groupBy("key")
        .agg(F.count("*").alias("alone"))
    )
    sets = measured.where("n > 0").groupBy("key").agg(F.max("n").alias("n"), F.min("doc_id").alias("doc_id"))
    return sets.join(alone, "key", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")).select("key", "doc_id")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without most rows whose doc_id is not in `ids`; a few of those stay, and all others do.

    Every id sets one of `MARKS` bits by its hash. The bits take the same room
    however many ids there are, so every task can have them.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(at % 8 as int)) & 1") == 1
    joined = docs.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(bits), "bucket")
    return joined.withColumns({"at": at, "byte": byte}).where(is_set).select("doc_id", "text")


def _segments(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's n-grams that other sets have too, one row for each fragment of the global order.

    `place` is where the fragment's first n-gram stands in the set. Sets that
    share too few n-grams for any partner are left out.

    The order is by frequency class, then by hash, so fragments follow each
    other. N-grams of one set alone come before all others; they join nothing,
    so they only move places.
    """
    grams = sets.select("key", "n", F.explode("grams").alias("gram"))
    # A set holds an n-gram once, so even the commonest n-gram has no more rows than there are sets.
    shared = grams.withColumn("sets", F.count("*").over(Window.partitionBy("gram"))).where("sets > 1")
    kind = F.floor(F.log2("sets")).cast("int")
    cut = F.least(F.floor((F.col("gram") / F.lit(2.0**63) + 1) / 2 * CUTS).cast("int"), F.lit(CUTS - 1))
    # Dealt by set, so that neither the grouping nor the window moves n-grams again.
    by_set = shared.select("key", "n", "gram", (kind * CUTS + cut).alias("fragment")).repartition("key")
    cuts = by_set.groupBy("key", "n", "fragment").agg(F.sort_array(F.collect_list("gram")).alias("grams"))
    of_set = Window.partitionBy("key")
    size = F.size("grams").cast("long")
    upto = F.sum(size).over(of_set.orderBy("fragment").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = cuts.withColumns({"shared": F.sum(size).over(of_set), "upto": upto})
    place = F.col("n") - F.col("shared") + F.col("upto") - size
    return placed.where(100 * F.col("shared") >= percent * F.col("n")).select("key", "n", "fragment", place.alias("place"), "grams")


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those `pairs` (a, b) of keys that are similar enough, by the overlap of each fragment added up."""
    side = lambda end: segments.select(F.col("key").alias(end), "fragment", F.col("n").alias(f"n {end}"), F.col("grams").alias(f"grams {end}"))
    pairs = stored(pairs, "pairs")  # few pairs reach every task, so that only their segments move
    partial = pairs.join(side("a"), "a").join(side("b").join(pairs, "b", "left_semi"), ["b", "fragment"])
    common = F.size(F.array_intersect("grams a", "grams b")).cast("long")
    total = partial.select("a", "b", "n a", "n b", common.alias("common")).groupBy("a", "b", "n a", "n b").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("n a") + F.col("n b") - F.col("common"))).select("a", "b")


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough if the n-gram that they share here is the first they have in common."""
    na, nb, pa_, pb = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    sizes = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    return sizes & ((100 + percent) * F.least(na - pa_, nb - pb) >= percent * (na + nb))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_ngrams, group) for each row of `docs`: groups are joined by links between similar texts.

    A link joins two texts whose sets of `width`-word n-grams have a Jaccard
    similarity of at least `percent` hundredths; words are separated by ASCII
    white space and A-Z counts as a-z. `group` is the smallest id that links
    reach. Null and empty texts have no n-grams and are in no group but their
    own. Rows that share an id are linked as their texts are. A row without an
    id is linked only through an equal text, and its group is null if that has none.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    measured = stored(docs.select("doc_id", ngram_sets(F.col("text"), width, True).alias("s")).select("doc_id", "s.*"), "ngram-sets")
    possible = stored(_possible(measured, percent), "possible-sets")
    texts = _marked(docs.where("doc_id is not null"), possible.where("doc_id is not null"))
    sets = texts.select(ngram_sets(F.col("text"), width, False).alias("s")).select("s.*")
    full = sets.join(possible.where("doc_id is not null").select("key"), "key", "left_semi").dropDuplicates(["key"])
    segments = stored(_segments(stored(full, "full-sets"), percent), "segments")

    # A similar pair shares one of its first n-grams; what comes later cannot be the first.
    is_early = 100 * (F.col("n") - F.col("place")) >= percent * F.col("n")
    placed = segments.where(is_early).select("key", "n", F.col("place").alias("start"), F.posexplode("grams").alias("i", "gram"))
    early = placed.withColumn("place", F.col("start") + F.col("i")).where(is_early).select("gram", "key", "n", "place")
    centre = early.groupBy("gram").agg(F.min(F.struct("place", "key", "n")).alias("c"), F.count("*").alias("sets")).where("sets > 1").select("gram", "c.*")
    near = early.alias("x").join(centre.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.key") != F.col("y.key")) & _fits("x", "y", percent))
    links = stored(_similar(_pairs(near), segments, percent), "first-links")

    roots = stored(components(links), "first-roots")
    placed = early.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    split = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("gram")
    open_ = stored(placed.join(split, "gram", "left_semi"), "open-ngrams")
    x, y = open_.alias("x"), open_.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.key") < F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
    more = _similar(_pairs(x.join(y, apart & _fits("x", "y", percent))), segments, percent)
    roots = components(links.unionByName(more)).withColumnRenamed("node", "key")

    smallest = measured.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("smallest"))
    rooted = smallest.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("group")), "root").select("key", "group")
    with_grams = measured.where("n > 0").select("doc_id", "n", "key").join(groups, "key")
    empty = measured.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("group"))
    return with_grams.select("doc_id", "n", "group").unionByName(empty).withColumnRenamed("n", "n_ngrams")


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without the rows that are similar to one of smaller id, see `similar_groups`; all columns stay.

    Of each group the smallest id stays. Rows without an id are kept.
    """
    groups = similar_groups(docs, width, percent)
    return docs.join(groups.where("doc_id != group").select("doc_id").distinct(), "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of 4-word shingles and its component at a similarity of 0.85."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    groups = similar_groups(docs, width=4, percent=85)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group").alias("component_id"))
