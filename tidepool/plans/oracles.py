"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the stored
tables registered as views under their own names; the tests compare each
query's result with it.  ``${other}`` in a file stands for the rows of another
query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: re.sub(r"\$\{(\w+)\}", lambda m: f"({texts[m[1]].rstrip().rstrip(';')})", text) for name, text in texts.items()}
