"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as reference implementations in tests."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
