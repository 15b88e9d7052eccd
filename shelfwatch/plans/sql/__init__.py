"""DuckDB statements that restate what several jobs return.

They read the same tables, registered as views under their table names, and
serve as independent checks of the Spark plans.  A file whose text starts
with a comma continues the common table expressions of
``collapsed_series.sql`` (key-complete rows, the collapsed series, stock
movements, daily closes and daily sales).  ``<<name>>`` stands for the whole
statement of another job.
"""

from __future__ import annotations

import re
from importlib import resources

SERIES_PREFIX = "collapsed_series"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = re.sub(r"<<(\w+)>>", lambda other: statement(other[1]), _body(_read(name)))
    if body.startswith(","):
        return _body(_read(SERIES_PREFIX)) + "\n" + body
    return body


def available() -> list[str]:
    files = resources.files(__name__).iterdir()
    names = sorted(p.name[:-4] for p in files if p.name.endswith(".sql"))
    return [n for n in names if n != SERIES_PREFIX]
