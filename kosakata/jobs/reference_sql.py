"""Reference SQL for queries whose result plain SQL can state.

Each ``{query}.sql`` file beside the job modules is DuckDB SQL over the input
tables registered as views under their own names. Tests run it and compare its
rows with the Spark query's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every reference SQL file."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
