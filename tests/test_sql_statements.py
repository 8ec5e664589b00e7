"""Jobs whose result a DuckDB statement states, compared on a sample."""

import datetime as dt
import math

import duckdb
import pytest

from loanpanel.plans import jobs
from loanpanel.sql import duckdb_statements

TABLES = ["orig_lines", "perf_lines", "landing_files", "field_rules", "field_levels"]
JOBS = {
    "file_manifest": jobs.file_manifest,
    "unpaired_quarters": jobs.unpaired_quarters,
    "file_completeness": jobs.file_completeness,
    "standard_flag": jobs.standard_flag_paths,
    "malformed_lines": jobs.malformed_lines,
    "new_files_since": jobs.new_files_since,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, name):
    root = data_dir / "sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    sql = duckdb_statements()[name]
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in JOBS[name](spark, str(root)).collect())
    assert got == want
