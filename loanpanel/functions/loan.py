"""Per-loan keys and derived values, all as built-in Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of stable loan buckets.
N_BUCKETS = 20
# Bytes of the loan id, 1-based, that feed the bucket.
BUCKET_FIRST_BYTE = 5
BUCKET_N_BYTES = 8

# The date that a failed month becomes.
FAILED_MONTH = dt.date(1970, 1, 1)

# Zero-balance codes that mean a loan left the book: prepaid, third-party
# sale, short sale, lender-owned, reperforming sale, repurchased.
EXIT_ZB_CODES = ("01", "02", "03", "09", "15", "96")


def loan_bucket(ln_id: Column) -> Column:
    """Stable bucket 0-19 of a loan id.

    Bytes 5-12 of the id's UTF-8 text are read as a little-endian unsigned
    64-bit integer (missing bytes are zero); the bucket is the sum of the
    zero-based positions of its set bits, modulo 20.
    """
    raw = F.substring(F.encode(ln_id, "UTF-8"), BUCKET_FIRST_BYTE, BUCKET_N_BYTES)
    total = F.lit(0)
    for i in range(BUCKET_N_BYTES):
        byte = F.coalesce(F.conv(F.hex(F.substring(raw, i + 1, 1)), 16, 10).cast("int"), F.lit(0))
        for b in range(8):
            total = total + F.shiftright(byte, b).bitwiseAND(1) * (8 * i + b)
    return (total % N_BUCKETS).cast("int")


def vintage(first_pay: Column) -> Column:
    """Year and quarter of the first payment month, such as ``2010Q2``."""
    return F.format_string("%04dQ%d", F.year(first_pay), F.quarter(first_pay))


def zip3(zip5: Column) -> Column:
    return F.substring(zip5, 1, 3)


def standard_flag(static_path: Column) -> Column:
    """``N`` for deliveries whose origination path contains ``excl``."""
    return F.when(F.instr(static_path, "excl") > 0, F.lit("N")).otherwise(F.lit("Y"))


def months_between_firsts(start: Column, end: Column) -> Column:
    """Whole months from one month's first day to another's."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def age_from_first_pay(first_pay: Column, month: Column) -> Column:
    """Months since the first payment month plus one; -1000 when the first
    payment month failed (year 1990 or earlier)."""
    return F.when(F.year(first_pay) <= 1990, F.lit(-1000).cast("bigint")).otherwise(
        (months_between_firsts(first_pay, month) + 1).cast("bigint")
    )


def servicer_key(name: Column) -> Column:
    """Institution name with outer white space removed, inner runs of white
    space made one space and Unicode upper case applied; accents stay."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def dq_state(zb: Column, reo: Column, dq: Column) -> Column:
    """Delinquency state of one monthly report: ZB, REO, C, D1, D2, D3 or U."""
    return (
        F.when(zb.isin(*EXIT_ZB_CODES), F.lit("ZB"))
        .when(reo == "Y", F.lit("REO"))
        .when(dq == 0, F.lit("C"))
        .when(dq == 1, F.lit("D1"))
        .when(dq == 2, F.lit("D2"))
        .when(dq >= 3, F.lit("D3"))
        .otherwise(F.lit("U"))
    )


DQ_STATES = ("C", "D1", "D2", "D3", "REO", "ZB", "U")
