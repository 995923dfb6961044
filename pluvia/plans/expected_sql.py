"""Expected-result SQL for the jobs whose results SQL can state exactly.

Each ``sql/<query>.sql`` file computes what the job of the same name returns,
over views named like the tables. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def expected_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the jobs."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
