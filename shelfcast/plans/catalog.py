"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "preparation",
    "loading",
    "demand",
    "baselines",
    "models",
    "risk",
    "planning",
    "profiles",
    "streams",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_subject_queries(subject: str) -> dict[str, Query]:
    """Return the public functions defined in a subject's `queries` module, keyed by name."""
    module = import_module(f"{__package__}.{subject}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries for all subjects, keyed by name."""
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }


def has_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _read_sql_files()


def build_sql(name: str) -> str:
    """Build a runnable statement from `<name>.sql`, with its `-- uses:` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_read_sql_files()[name])
    dependencies = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subject in SUBJECTS
        for file in resources.files(f"{__package__}.{subject}").iterdir()
        if file.name.endswith(".sql")
    }
