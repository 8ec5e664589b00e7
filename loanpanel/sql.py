"""DuckDB statements that state what some jobs return, for testing them.

Each statement lives in a ``.sql`` file beside the module of its job, named
for the job, and reads the feed's tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold statement files.
_PACKAGES = ("loanpanel.sources", "loanpanel.operators", "loanpanel.plans")


def duckdb_statements() -> dict[str, str]:
    """Job name to DuckDB statement, for every statement file of the library."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
