"""Reference SQL definitions of the job outputs.

Each package keeps them in its `sql` folder, one file per result. They are written for DuckDB over
the input tables, favour clarity over speed, and serve as an independent test oracle.
A `$name` placeholder expands to the definition of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def expand(statement: str) -> str:
    """Replace each `$name` placeholder in a statement with its definition."""
    return re.sub(
        r"\$([a-z]\w+)", lambda match: f"({load_definition(match[1])})", statement
    )


def load_definition(name: str) -> str:
    """Load a SQL definition by name, with all placeholders expanded."""
    return expand(definition_files()[name].read_text(encoding="utf-8"))
