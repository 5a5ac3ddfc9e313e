"""DuckDB SQL stating what a job returns, used to check the Spark jobs.

Each ``<job>.sql`` file reads the input tables as views named after them and
returns the job's rows. Only jobs whose result SQL can state exactly have one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
