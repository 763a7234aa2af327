"""Load the DuckDB reference queries that define the expected output of reports and jobs.

Queries live in the ``sql`` folder next to the code they describe, and tests validate the code
against them. A ``{{name}}`` placeholder expands to the query in ``name.sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def has_sql(name: str, *extra_roots: Path) -> bool:
    """Return whether ``load_sql`` can find ``name.sql``."""
    return bool(_files(name, extra_roots))


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load ``name.sql`` from this package or one in ``extra_roots``, expanding placeholders."""
    if not (files := _files(name, extra_roots)):
        raise FileNotFoundError(f"{name}.sql")
    sql = files[0].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1], *extra_roots), sql)


def _files(name: str, extra_roots: tuple[Path, ...]) -> list[Path]:
    return [
        path
        for root in (_PACKAGE, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
