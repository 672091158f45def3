"""Reference statements of the exact queries, in plain SQL.

Each ``sql/NAME.sql`` states in DuckDB SQL what the job of the same name
returns, over views named after the tables. The tests run both and compare.
A statement may embed another one by writing its name in braces, e.g.
``WITH hv AS ({hourly_volume})``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its embedded statements expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip()
