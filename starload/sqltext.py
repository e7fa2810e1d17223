"""Reference SQL (DuckDB dialect) for each job. Tests compare job output with the SQL result.

Each statement is stored in the ``sql`` folder next to its job. A ``${name}`` placeholder expands
to the statement of that name, so shared definitions such as the sales facts are written once.
"""

from pathlib import Path
from string import Template


def list_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined."""
    return render_sql(list_statement_files()[name])


def render_sql(path: Path) -> str:
    """Read a SQL file and expand each ``${name}`` placeholder."""
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
