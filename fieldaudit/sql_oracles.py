"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state, kept as ``<job>.sql`` files
beside each job's code and run over views named after the export tables. ``{name}`` in a query stands for the text
of another one."""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def load() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda m: whole(m[1]), texts[name])

    return {name: whole(name) for name in texts}
