"""DuckDB SQL stating what some jobs return, over the source tables as views of the same names.

Each file is named for the job whose result it states.  They are used to test
the Spark jobs against an independent formulation.  A statement can build on
what others share:

* ``{name}`` stands for the statement of that name;
* ``{scored}`` opens a WITH clause whose last table, ``scored_tiers``, holds
  all scored hub customers.  ``{scored as of DATE}`` scores them on that date
  (any expression), and ``{scored active as of DATE}`` only those active by then.
"""

from __future__ import annotations

import re
from importlib import resources

LATEST = "(SELECT max(activity_date) FROM timeline)"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _shared(match: re.Match) -> str:
    active, as_of, name = match.groups()
    if name != "scored" and not as_of:
        return load(name).strip()
    join = "JOIN" if active else "LEFT JOIN"
    return _text("_scored").strip().replace("{as_of}", as_of or LATEST).replace("{join}", join)


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` with shared parts filled in."""
    return re.sub(r"\{(?:scored (active )?as of ([^}]+)|([a-z]\w+))\}", _shared, _text(name))


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    names = (p.name for p in resources.files(__package__).iterdir())
    return sorted(n[:-4] for n in names if n.endswith(".sql") and not n.startswith("_"))
