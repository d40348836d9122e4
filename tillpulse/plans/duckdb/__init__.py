"""DuckDB SQL that states what a query returns, one file per query.

The files read the retail tables as views under their own names and are used
to test the Spark plans: same rows, same columns, whatever the execution.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
