"""Load the DuckDB SQL stored beside each job as an independent reference implementation.

The jobs never run this SQL; the tests compare job output against it. Each statement is stored in
`sql/<name>.sql` and references source tables and other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlStatements:
    """Registry of SQL statements loaded from this package and any additional folders."""

    def __init__(self, *folders: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8").strip()
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def text(self, name: str) -> str:
        return self._texts[name]

    def prerequisites(self, name: str) -> list[str]:
        """Return the direct and transitive dependencies of `name` in topological order."""
        dependencies = []
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name]):
            if table in self:
                dependencies += [*self.prerequisites(table), table]
        return list(dict.fromkeys(dependencies))

    def standalone(self, name: str) -> str:
        """Build a query that needs only the source tables by including dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]}\n)"
            for cte_name in (*self.prerequisites(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
