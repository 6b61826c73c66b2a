"""Reference DuckDB SQL for each query with an exactly specified result.

The statements favour readability over scalability, and the tests compare the Spark queries against
them. They expect one view per table and a UTC session time zone. `$name` is a placeholder for the
subquery in `shared/name.sql` or `name.sql`.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def list_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL, recursively expanding subquery placeholders."""
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = Template(
        (shared_path if shared_path.is_file() else _SQL_DIR / f"{name}.sql").read_text(
            "utf-8"
        )
    )
    return template.substitute(
        {
            subquery: f"(\n{load_statement(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
