"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

Each file in ``sql`` is named after its query and may use the cleaned feed CTEs in ``_feeds.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# Maps streaming queries to batch queries that return the same result.
_QUERY_ALIASES = {"reconcile_one_to_one_job": "reconcile_one_to_one"}


def names() -> list[str]:
    """List the names of the queries that have reference SQL."""
    stems = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(
        stem for stem in (*stems, *_QUERY_ALIASES) if not stem.startswith("_")
    )


def get_query_sql(name: str) -> str:
    """Return the full SQL statement for query `name`, to run against the raw tables."""
    return with_feed_ctes(
        (_SQL_DIR / f"{_QUERY_ALIASES.get(name, name)}.sql").read_text()
    )


def with_feed_ctes(query: str) -> str:
    """Prepend the cleaned feed CTEs to `query`."""
    return (
        f"{(_SQL_DIR / '_feeds.sql').read_text()}SELECT * FROM (\n{query.rstrip()}\n)"
    )
