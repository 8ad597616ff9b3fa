"""Load the SQL statements stored alongside the standard runs."""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_COMMON_DIR = _ROOT / "common"


def _render_template(path: Path) -> str:
    """Read a SQL template and recursively replace each ``{{name}}`` with the shared subquery of that name."""
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_render_template(_COMMON_DIR / f'{match[1]}.sql')})",
        text,
    )


def load_sql_statements() -> dict[str, str]:
    """Return the SQL statement of each run that has one, keyed by run name. Statements reference tables by name."""
    return {
        path.stem: _render_template(path)
        for path in sorted(_ROOT.glob("*/*.sql"))
        if path.parent != _COMMON_DIR
    }
