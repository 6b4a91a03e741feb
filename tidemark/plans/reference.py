"""Reference SQL: what each report returns, stated in plain SQL for DuckDB.

Each ``sql/<report>.sql`` file is the final query of one report over the
raw tables; ``sql/_models.sql`` defines the warehouse models it reads as
CTEs.  Tests run both engines over the same Parquet tables and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
MODELS_FILE = "_models.sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != MODELS_FILE)


def compose(query_text: str) -> str:
    """A report query preceded by the model CTEs it reads."""
    models = _strip_comments((SQL_DIR / MODELS_FILE).read_text())
    query = _strip_comments(query_text).strip().rstrip(";")
    return f"WITH {models.strip()}\nSELECT * FROM (\n{query}\n) AS report"


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``: model CTEs, then the report."""
    return compose((SQL_DIR / f"{name}.sql").read_text())
