"""Session settings the loan jobs run best with.

The validation step is one wide projection per layout (dozens of parse,
range and code-set tests per row).  Fused into a single whole-stage
generated method it exceeds the size the JVM's just-in-time compiler will
compile, so every row would run in the bytecode interpreter; per-operator
code generation splits the same expressions into small methods that are
compiled.  Delivered lines compress to a few bytes each, so a scan task takes
a quarter of Spark's usual share of a file: its sort before an aggregation then
needs a bounded, small part of an executor's memory.  Adaptive execution stays on for partition coalescing and skew-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tuned(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` with its settings and, over them, the job settings."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **JOB_SETTINGS}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own
