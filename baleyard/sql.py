"""Reference SQL implementations of selected jobs, in DuckDB's dialect.

Each is stored next to its job as ``<job>.sql`` and reads the input tables by name. It is used to
validate the job's output, and can reference another job's statement as ``$<job>``.
"""

from importlib import resources
from string import Template


def load_statements() -> dict[str, str]:
    """Return the SQL statements by job name, with ``$<job>`` references expanded."""
    templates = {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in ("plans", "streaming")
        for file in resources.files(f"{__package__}.{package}").iterdir()
        if file.name.endswith(".sql")
    }

    def render(name: str) -> str:
        return templates[name].substitute(
            {ref: render(ref) for ref in templates[name].get_identifiers()}
        )

    return {name: render(name) for name in sorted(templates)}
