"""Jobs over stored tables, and DuckDB reference SQL for checking them.

Each ``<query>.sql`` file beside these modules states, in plain SQL over the
stored tables (one view per table name), what the job of the same name returns
with its default parameters. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Reference SQL text per job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
