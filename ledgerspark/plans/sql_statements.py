"""DuckDB SQL that states what some jobs return, kept beside the plans.

Each ``<name>.sql`` file in this folder is a plain-SQL statement of the job
``<name>`` over the ledger tables registered as views under their table
names.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def sql_statements() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
