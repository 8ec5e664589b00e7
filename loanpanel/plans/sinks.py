"""Writing and reading the loan table, and cutting long lineages.

Tables are written as Parquet.  Column descriptions travel in the schema
metadata (``comment``), which Spark stores in the Parquet footer, so a
reader of the table gets them back, nested fields included.

Intermediate results that must survive the loss of an executor are written
to the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
Only a session that runs in a single process may leave it unset; it then gets
a new folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs; a cluster must configure it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf and re.fullmatch(r"local(\[.*\])?", sc.master):
        conf = tempfile.mkdtemp(prefix="run-")
    if not conf:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def lineage_cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so that later steps read columns, not lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> None:
    """Write a table as Parquet: ``overwrite`` creates or resets it, ``append`` adds rows.

    Rows are sorted by ``sort_within`` inside each output file (by default
    ``lnId`` when present), which keeps a loan's row easy to find by min/max
    statistics without a global sort.
    """
    keys = sort_within if sort_within is not None else (["lnId"] if "lnId" in df.columns else [])
    out = df.sortWithinPartitions(*keys) if keys else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to an existing table without deduplication."""
    write_table(df, path, mode="append", partition_by=partition_by)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def describe_columns(schema: T.StructType) -> list[tuple[str, str, str]]:
    """(name, type, description) of every leaf column in schema order.

    Fields of an array of structs are listed as ``group.field``.
    """
    out: list[tuple[str, str, str]] = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
            for g in t.elementType.fields:
                out.append((f"{f.name}.{g.name}", _type_name(g.dataType), g.metadata.get("comment", "")))
        else:
            out.append((f.name, _type_name(t), f.metadata.get("comment", "")))
    return out


def data_dictionary(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Leaf columns of a stored table with position, type and description."""
    rows = [(i + 1, n, t, d) for i, (n, t, d) in enumerate(describe_columns(table.schema))]
    schema = "position int, column_name string, data_type string, description string"
    return spark.createDataFrame(rows, schema)

