"""DuckDB statements that state what a job returns, kept beside the job's module.

A job may ship ``<job name>.sql`` in the package folder of its module
(``plans``, ``sources`` or ``streaming``). The statement reads the input tables as
views under their own names and is used to check the Spark job independently.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("plans", "sources", "streaming")


def _path(name: str) -> str | None:
    for folder in _FOLDERS:
        candidate = os.path.join(_ROOT, folder, f"{name}.sql")
        if os.path.exists(candidate):
            return candidate
    return None


def reference_sql(name: str) -> str:
    """Text of the DuckDB statement for job ``name``."""
    path = _path(name)
    if path is None:
        raise KeyError(name)
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Jobs that ship a DuckDB statement."""
    names = set()
    for folder in _FOLDERS:
        names.update(f[:-4] for f in os.listdir(os.path.join(_ROOT, folder)) if f.endswith(".sql"))
    return sorted(names)
