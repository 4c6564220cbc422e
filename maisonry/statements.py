"""Reference implementations of the queries in DuckDB SQL, stored in each package's ``sql`` folder.

They are written for clarity and share no code with the Spark jobs, so the tests use them as an independent oracle.
Within a file, ``$name`` expands to the contents of ``name.sql`` in parentheses.
"""

from functools import cache
from pathlib import Path
from string import Template


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load(name: str) -> str:
    """Load a SQL statement, recursively inlining the statements it references."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load(ref)})" for ref in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
