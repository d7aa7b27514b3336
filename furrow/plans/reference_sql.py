"""DuckDB statements that state what each exactly defined report returns.

Each ``sql/<report>.sql`` file reads the seven farm tables as views under their own names and
computes the report the straightforward way (cross joins, window ranking), independently of the
Spark plans. They serve as executable specifications in the test suite. Parameters appear as
``${name}`` and are filled by ``reference_sql``.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        try:
            return f"DATE '{dt.date.fromisoformat(value).isoformat()}'"
        except ValueError:
            return "'" + value.replace("'", "''") + "'"
    return str(value)


def reference_sql(name: str, **params) -> str:
    """The reference statement of report ``name`` with its parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return Template(text).substitute({k: _literal(v) for k, v in params.items()})


def parameters(name: str) -> set[str]:
    """Parameter names the statement of ``name`` expects."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return {m.group("named") or m.group("braced") for m in Template.pattern.finditer(text) if m.group("named") or m.group("braced")}
