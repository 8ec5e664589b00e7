"""Sets of numbers as bits, small enough for every task to have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mark(rows: DataFrame, *numbers: Column) -> DataFrame:
    """Set a bit for each of the `numbers`, from 0 on, of all `rows`. The highest possible number bounds the result."""
    place = F.col("number") + 1  # bitmap functions count from 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    return rows.select(F.explode(F.array(*numbers)).alias("number")).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(bits)


def with_mark(rows: DataFrame, number: Column, marks: DataFrame, name: str) -> DataFrame:
    """`rows` and whether the bit of their `number` is set, as column `name`; no row moves."""
    bucket, bits = unused(rows, "bucket"), unused(rows, "bits")
    place = F.bitmap_bit_position(number + 1)
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn(bucket, F.bitmap_bucket_number(number + 1)).join(F.broadcast(marks.toDF(bucket, bits)), bucket, "left")
    return joined.withColumn(name, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop(bucket, bits)
