"""Reference implementations of the queries in DuckDB SQL. Tests compare the Spark results against them.

Each file is one ``SELECT`` over the landed tables. ``{{name}}`` is a placeholder for the result of ``name.sql``.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements by name, including each one's dependencies as common table expressions."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        return [
            *(
                dep
                for ref in _PLACEHOLDER_PATTERN.findall(templates[name])
                for dep in resolve_deps(ref)
            ),
            name,
        ]

    def render_statement(name: str) -> str:
        ctes = (
            f"{dep} AS (\n{templates[dep]})"
            for dep in dict.fromkeys(resolve_deps(name))
        )
        return _PLACEHOLDER_PATTERN.sub(
            r"\1", "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
        )

    return {name: render_statement(name) for name in templates}
