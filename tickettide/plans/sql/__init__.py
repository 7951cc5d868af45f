"""DuckDB statements stating what some jobs return, over the tables as views by name.

They are an independent second implementation used by the tests; each file is named after
the job whose result it computes.
"""

from __future__ import annotations

import os

FOLDER = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    """The SQL text of ``name``.sql."""
    with open(os.path.join(FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(FOLDER) if n.endswith(".sql"))
