"""SQL statements, for DuckDB, that state what some jobs compute.

Each file is one query over the raw tables registered as views under their
names (``raw_matches``, ``raw_events``, ``raw_lineups``, ``team_leagues``,
``zone_files``).  They are written independently of the Spark plans and serve
as checks of them.  Rounding goes through the decimal text of a double, which
is how Spark rounds half away from zero.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """All statement names."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
