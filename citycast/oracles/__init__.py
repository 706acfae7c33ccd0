"""Reference SQL, in DuckDB's dialect, stating what some jobs return.

Each file ``<job>.sql`` beside this module computes a job's result straight
from the landing tables (registered as views under their names), sharing no
code with the Spark job. Tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
