"""URL rules by a sort-merge range join: which rule for a host and path fits each URL best.

A rule is an interval of keys. Its key is the host with its labels reversed,
a slash and the path, so `example.com/en/` becomes `com.example//en/` and covers every
key that starts so. A URL looks up one key for each level of its host, as a
rule also fits subdomains. Keys and rules are sorted together over range
partitions, and one sweep keeps the rules that are open at each key as a stack
with a slot for every depth of nesting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.llm.marks import unused
from loanpanel.plans.sinks import stored

#: host, path prefix, verdict
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: The verdict on URLs that no rule fits.
OTHERWISE = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Sort key of a host and path, with the one character between them that no host holds.

    It is bytes, so that order and prefixes are those of UTF-8.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def _in_order(rows: DataFrame, name: str) -> DataFrame:
    """Rows dealt to range partitions by key, each marked with its partition's number and stored."""
    return stored(rows.repartitionByRange("key").withColumn("range", F.spark_partition_id()), name)


def _carried(rows: DataFrame, values: dict[str, Column], merge: str) -> DataFrame:
    """Running `merge` (sum or last) of `values` over all rows in order of key and turn, each into its own column.

    Each range runs on its own. What earlier ranges leave behind is worked out
    from one row a range and added.
    """
    here = Window.partitionBy("range").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    if merge == "sum":
        left = rows.groupBy("range").agg(*[F.sum(v).alias(f"before {n}") for n, v in values.items()])
        left = left.select("range", *[F.coalesce(F.sum(f"before {n}").over(earlier), F.lit(0)).alias(f"before {n}") for n in values])
        now = {n: F.sum(v).over(here) + F.col(f"before {n}") for n, v in values.items()}
    else:
        left = rows.groupBy("range").agg(*[F.max_by(v, F.when(v.isNotNull(), F.struct("key", "turn"))).alias(f"before {n}") for n, v in values.items()])
        left = left.select("range", *[F.last(f"before {n}", ignorenulls=True).over(earlier).alias(f"before {n}") for n in values])
        now = {n: F.coalesce(F.last(v, ignorenulls=True).over(here), F.col(f"before {n}")) for n, v in values.items()}
    return rows.join(left, "range").withColumns(now).drop(*[f"before {n}" for n in values])


def nested_rules(rules: DataFrame) -> DataFrame:
    """Distinct rules with their key and how deep they lie in others: 1 for rules inside no other.

    Depth is the number of intervals open at the rule's start: starts so far less ends so far.
    """
    keyed = rules.select("rule", "verdict", _key(F.col("host"), F.col("path")).alias("key"))
    once = keyed.groupBy("key").agg(F.min_by(F.struct("rule", "verdict"), F.struct(F.col("verdict") != "block", "rule")).alias("r")).select("key", "r.*")
    starts = once.withColumns({"turn": F.lit(1), "open": F.lit(1)})
    ends = once.select(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(0).alias("turn"), F.lit(-1).alias("open"))
    return _carried(_in_order(starts.unionByName(ends), "rule-bounds"), {"depth": F.col("open")}, "sum").where("open = 1").select("key", "rule", "verdict", "depth")


def judge(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """`urls` with the columns host, path, rule and verdict: those of the longest rule that fits, else null and `OTHERWISE`.

    `rules` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Of equally long rules
    the one with the longer host wins; of repeated rules with different
    verdicts, block. Rules with a null host or path fit nothing. URLs that are
    null or have no `://` have an empty host and path. Columns of `urls` with
    the new names are replaced.
    """
    named = rules.where("host is not null and path is not null").withColumn("rule", F.concat("host", "path"))
    nested = stored(nested_rules(named), "nested-rules")
    depth, reach = nested.agg(F.max("depth"), F.max(F.length("rule"))).first()
    split = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if depth is None:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(OTHERWISE)})
    # No rule looks further into a path than its own length, so URLs that agree so far share a verdict.
    start, best_rule = unused(split, "path start"), unused(split, "best")
    split = split.withColumn(start, F.substring("path", 1, reach))
    places = split.select("host", F.col(start).alias("path start")).distinct()
    labels = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    looked_up = places.withColumn("level", F.explode(levels)).withColumn("key", _key(F.col("level"), F.col("path start")))
    # Hosts under one domain look the same keys up, so each key is swept once.
    seekers = looked_up.select("key", "path start", "level").distinct().select("key", "path start", "level", F.lit(2).alias("turn"), F.lit(None).cast("int").alias("depth"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    openers = nested.select("key", F.lit(None).cast("string").alias("path start"), F.lit(None).cast("string").alias("level"), F.lit(1).alias("turn"), F.col("depth").cast("int").alias("depth"), "rule", "verdict")
    entry = F.struct("key", "rule", "verdict")
    slots = {f"slot {d}": F.when(F.col("depth") == d, entry) for d in range(1, depth + 1)}
    swept = _carried(_in_order(seekers.unionByName(openers), "url-keys"), slots, "last").where("turn = 2")
    # A slot may still hold a rule that has ended; only those that the key starts with are open.
    inner = F.coalesce(*[F.when(F.startswith(F.col("key"), F.col(f"`slot {d}`.key")), F.col(f"slot {d}")) for d in range(depth, 0, -1)])
    answers = swept.withColumn("open", inner).where("open is not null").select("level", "path start", "open")
    found = F.struct(F.length("open.rule").alias("size"), F.length("level").alias("host size"), F.col("open.rule").alias("rule"), F.col("open.verdict").alias("verdict"))
    best = looked_up.join(answers, ["level", "path start"]).groupBy("host", F.col("path start").alias(start)).agg(F.max(found).alias(best_rule))
    judged = split.drop("rule", "verdict").join(best, ["host", start], "left")
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*[F.col(f"`{c}`") for c in kept], "host", "path", F.col(f"`{best_rule}`.rule").alias("rule"), F.coalesce(F.col(f"`{best_rule}`.verdict"), F.lit(OTHERWISE)).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, best rule and verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
