"""Reference SQL that defines the expected result of each query.

The statements use the DuckDB dialect and refer to tables by name. They are written for readability rather than
scale, and the tests compare the Spark results against them. ``$name`` expands to another statement in the same
folder, and ``$package.name`` to a statement in another package.
"""

import re
import sys
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def get_sql_definition(query: Callable, name: str | None = None) -> str | None:
    """Load ``sql/<function name>.sql`` from the query's package, or return None if the query has no SQL equivalent.

    :param name: alternative statement in that package, used for the exactly computable part of an estimate or model.
    """
    package = sys.modules[query.__module__].__package__
    if not package or (
        name is None and not _get_sql_path(package, query.__name__).is_file()
    ):
        return None
    return _load_statement(package, name or query.__name__)


def _get_sql_path(package: str, name: str) -> Traversable:
    return resources.files(package) / "sql" / f"{name}.sql"


def _load_statement(package: str, name: str) -> str:
    template = _get_sql_path(package, name).read_text(encoding="utf-8")
    return re.sub(
        r"\$(?:([\w.]+)\.)?(\w+)",
        lambda match: _load_statement(match[1] or package, match[2]),
        template,
    )
