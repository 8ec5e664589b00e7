"""Delivery file paths: folder, file name, quarter and role.

A data file's name contains ``.txt``; its quarter is the six characters just
before the first ``.txt``.  A name that contains ``time`` after its first
character is a monthly performance file, any other is an origination file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_of(path: Column) -> Column:
    """Path up to and including its last ``/``."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def name_of(path: Column) -> Column:
    """Path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def is_data_file(name: Column) -> Column:
    return F.instr(name, ".txt") > 0


def quarter_of(name: Column) -> Column:
    """The six characters before the first ``.txt``; null when fewer exist."""
    pos = F.instr(name, ".txt")
    return F.when(pos > 6, F.substring(name, pos - 6, 6))


def is_monthly_name(name: Column) -> Column:
    return F.instr(F.substring(name, 2, 1 << 30), "time") > 0


def role_of(name: Column) -> Column:
    return F.when(is_monthly_name(name), F.lit("monthly")).otherwise(F.lit("static"))


def checked_quarter(path: Column) -> Column:
    """Quarter of a data file path; the job fails on a name too short to hold one."""
    name = name_of(path)
    q = quarter_of(name)
    return F.when(q.isNull(), F.raise_error(F.concat(F.lit("file name has no CCYYQn before .txt: "), path))).otherwise(q)
