"""Query plans: the feeds, reports on them, catch-up jobs and run logs.

Some queries ship a DuckDB statement of what they compute (``<name>.sql``
beside their code), used by the test suite as an independent check.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns, over tables
    registered as views under their own names. ``{{other}}`` in a statement
    stands for the statement of query ``other``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), text)


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
