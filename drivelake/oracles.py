"""DuckDB SQL stating what each query returns, keyed by query name.

Each statement reads the stored tables as views under their own names. The statements
live in ``operators/sql/<query>.sql`` beside the operators they describe and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracles()
