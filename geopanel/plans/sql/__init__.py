"""DuckDB SQL that states what some jobs return, used to test them.

Each ``NAME.sql`` file computes the result of the job ``NAME`` over views
named after the input tables.  A file may include another as a subquery by
writing ``{{other_name}}``; files whose name starts with ``_`` are shared
parts that belong to no single job.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The SQL of job ``name`` with its includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text).strip().rstrip(";")
