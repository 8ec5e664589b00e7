"""loanpanel: turn raw loan-level mortgage deliveries into one analysis-ready table.

Every step is a function from DataFrames to DataFrames built from Spark's own
expressions, so the same plan runs on a laptop and on a cluster:

* ``sources``    read delivered lines, split them by the fixed layouts and list
                 the delivery folders;
* ``functions``  column expressions (parsing, loan bucket, vintage, paths);
* ``operators``  validation, derived fields, per-loan history and quality
                 aggregates, feed checks and portfolio analytics;
* ``plans``      the flat origination and performance tables, the nested loan
                 table, its writer and data dictionary, and table-level jobs;
* ``streaming``  incremental jobs over performance files as they arrive.
"""

from loanpanel.rules import FieldRule, Layout, read_layouts

__all__ = ["FieldRule", "Layout", "read_layouts"]
