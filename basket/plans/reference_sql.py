"""Reference SQL of the standard reports, for checking them against another engine.

Each ``sql/<name>.sql`` file states, in portable SQL over views named after
the tables (``purchase_history``, ``feed_fetches``, ...), what the report of
the same name in :mod:`basket.plans.reports` returns with its standard
parameters.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files("basket.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files("basket.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
