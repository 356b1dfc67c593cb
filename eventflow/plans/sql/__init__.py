"""DuckDB statements of what the jobs return, one file per result.

Each file is one SELECT over the landed tables registered as views under
their own names. A file may name another result as ``{{name}}``, which is
replaced by that file's statement in parentheses. The tests run them next
to the Spark jobs and compare the results row for row.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder, includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + statement(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
