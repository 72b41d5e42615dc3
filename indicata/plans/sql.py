"""Expected SQL of the jobs, kept as ``.sql`` files beside the job modules.

Each file states in plain SQL (the DuckDB dialect, over the source tables
registered as views under their own names) what a job returns. The tests
run both and compare. ``{{name}}`` inside a file includes another file as a
subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def expected_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: expected_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
