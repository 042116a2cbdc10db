"""SQL that states what a job returns, kept beside the job's code.

Each ``<job>.sql`` file in the package is DuckDB SQL over the input tables
registered as views under their own names.  The tests run it and compare its
rows with the job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    return {name: path.read_text() for name, path in oracle_files().items()}
