"""Delivered lines and their fixed pipe-delimited layouts.

A delivery arrives as lines of text: ``path``, 1-based ``line_no`` and the raw
``line``.  Lines split at each ``|`` outside a pair of double quotes; each
field is trimmed of outer spaces and then loses one pair of enclosing quotes.
A line with the layout's field count is *accepted* and becomes one row of
named text fields; any other line, empty lines included, is *malformed* and
set aside, so every line lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.rules import Layout

# A pipe outside quotes, by the quotes that follow it. In a line whose quotes
# pair up these are even in number. Otherwise the line's last quote has no
# partner: an odd number follows a pipe before it, and none a pipe after it.
_PIPE_PAIRED = r'\|(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_PIPE_UNPAIRED = r'\|(?=[^"]*(?:"(?:[^"]*"[^"]*")*[^"]*)?\z)'


def split_fields(line: Column) -> Column:
    """Array of raw fields; lines without quotes take the plain split."""
    n_quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (
        F.when(n_quotes == 0, F.split(line, r"\|", -1))
        .when(n_quotes % 2 == 0, F.split(line, _PIPE_PAIRED, -1))
        .otherwise(F.split(line, _PIPE_UNPAIRED, -1))
    )


def clean_field(raw: Column) -> Column:
    """Trim outer spaces, then drop one pair of enclosing double quotes."""
    t = F.trim(raw)
    enclosed = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(enclosed, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def has_fields(line: Column, n: int) -> Column:
    """Whether a line has ``n`` fields; only lines with quotes are split to tell."""
    pipes = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    return F.when(F.instr(line, '"') == 0, pipes == n - 1).otherwise(F.size(split_fields(line)) == n)


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their raw field array and field count."""
    return lines.withColumn("_parts", split_fields(F.col("line"))).withColumn("n_fields", F.size("_parts").cast("int"))


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``rows``, each computed once a row, whatever filters and joins follow.

    Spark moves a filter below the projections that it reads, and copies their
    expressions to every place that names them. For a validated field that
    repeats the splitting and parsing of the line hundreds of times. Filters do
    not move below an unfolded array. Conditions on ``path`` belong before this
    step, where they reach the scan.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def scan(lines: DataFrame, layout: Layout, *keep: str) -> DataFrame:
    """Accepted lines of one layout: path, line_no, the columns ``keep`` and the named text fields."""
    names = layout.input_names
    accepted = lines.select("path", "line_no", *keep, "line").filter(has_fields(F.col("line"), len(names)))
    # Unfolded from an array, so that no later filter repeats the split.
    parts = accepted.select("path", "line_no", *keep, F.explode(F.array(split_fields(F.col("line")))).alias("_parts"))
    fields = [clean_field(F.try_element_at("_parts", F.lit(i + 1))).alias(n) for i, n in enumerate(names)]
    return parts.select("path", "line_no", *keep, *fields)


def malformed(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines whose field count differs from the layout's."""
    n = len(layout.input_names)
    return (
        with_fields(lines.select("path", "line_no", "line"))
        .filter(F.col("n_fields") != n)
        .select(F.lit(layout.name).alias("layout"), "path", "line_no", "n_fields", "line")
    )


def lineage(scanned: DataFrame, layout: Layout) -> DataFrame:
    """Accepted lines tagged with their source file, as stored downstream."""
    return scanned.select(
        F.lit(layout.name).alias("layout"), "path", "line_no", "lnId", F.col("path").alias("source")
    )


def read_line_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read delivered text files into (path, line_no, line).

    Line numbers are found without gathering a file in one task: each file
    split counts its lines, a running sum over the few splits of a file gives
    each split's offset, and a line's number is its offset plus its place in
    the split.  ``path`` is the file URI reported by the reader.
    """
    raw = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    splits = raw.groupBy("path", "_block").agg(F.min("_rid").alias("_rid0"), F.count("*").alias("_n"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(offsets.select("path", "_block", "_rid0", "_offset"), ["path", "_block"]).select(
        "path",
        (F.col("_rid") - F.col("_rid0") + F.col("_offset") + 1).cast("bigint").alias("line_no"),
        "line",
    )
