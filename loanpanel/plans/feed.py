"""A delivery feed: its line tables, listing and rules, and the flat tables built from them.

``Feed`` is the entry point of every job.  It holds lazy DataFrames only;
nothing is computed until a job's result is written or collected.  The flat
origination table (``static``) and performance table (``monthly``) carry two
extra columns that every later step keys on: ``folder`` and ``quarter`` of
their file, which together name the file pair a row belongs to.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.functions.paths import folder_of, name_of, quarter_of
from loanpanel.operators.validate import validate
from loanpanel.rules import Layout, read_layouts
from loanpanel.sources import landing, lines

# Table names of a feed stored as Parquet under one root folder.
LINE_TABLES = {"orig": "orig_lines", "perf": "perf_lines"}
LISTING_TABLE = "landing_files"
RULES_TABLE = "field_rules"
LEVELS_TABLE = "field_levels"

# Month ceilings refer to this month unless a job names another: the one in
# which the deliveries that the library was made for are complete.
AS_OF = dt.date(2022, 1, 1)


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


class Feed:
    def __init__(
        self,
        spark: SparkSession,
        orig_lines: DataFrame,
        perf_lines: DataFrame,
        listing: DataFrame,
        rules: DataFrame,
        levels: DataFrame,
        as_of: dt.date = AS_OF,
    ):
        self.spark = spark
        self.orig_lines = orig_lines
        self.perf_lines = perf_lines
        self.listing = listing
        self.rules = rules
        self.levels = levels
        self.as_of = first_of_month(as_of)

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> "Feed":
        """A feed whose tables are Parquet files ``<root>/<table>.parquet``."""
        base = root.rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{base}/{name}.parquet")

        return cls(
            spark,
            read(LINE_TABLES["orig"]),
            read(LINE_TABLES["perf"]),
            read(LISTING_TABLE),
            read(RULES_TABLE),
            read(LEVELS_TABLE),
            as_of,
        )

    # -- rules -------------------------------------------------------------
    @cached_property
    def layouts(self) -> dict[str, Layout]:
        return read_layouts(self.rules, self.levels)

    @property
    def orig(self) -> Layout:
        return self.layouts["orig"]

    @property
    def perf(self) -> Layout:
        return self.layouts["perf"]

    # -- scans -------------------------------------------------------------
    @property
    def scanned_static(self) -> DataFrame:
        return lines.scan(self.orig_lines, self.orig)

    @property
    def scanned_monthly(self) -> DataFrame:
        return lines.scan(self.perf_lines, self.perf)

    # -- validated flat tables ---------------------------------------------
    @property
    def static(self) -> DataFrame:
        """Validated origination rows with ``failed`` names, folder and quarter."""
        return _with_pair(validate(self.scanned_static, self.orig, self.as_of))

    @property
    def monthly(self) -> DataFrame:
        """Validated performance rows with ``failed`` names, folder and quarter."""
        return _with_pair(validate(self.scanned_monthly, self.perf, self.as_of))

    # -- listing -----------------------------------------------------------
    @property
    def manifest(self) -> DataFrame:
        return landing.file_manifest(self.listing)

    def check_paired(self, chosen: Column) -> None:
        """Raise before anything is loaded when a chosen folder lacks a file of a quarter.

        ``chosen`` is a condition on the column ``folder``.
        """
        bad = landing.unpaired_quarters(self.manifest).filter(chosen).take(1)
        if bad:
            r = bad[0]
            raise ValueError(f"quarter {r['quarter']} of {r['folder']} lacks its {r['missing']} file")


def _with_pair(df: DataFrame) -> DataFrame:
    return df.withColumn("folder", folder_of(F.col("path"))).withColumn(
        "quarter", quarter_of(name_of(F.col("path")))
    )
