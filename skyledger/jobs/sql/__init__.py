"""Reference implementations of the jobs in DuckDB SQL, which query the tables by name.

The statements favour clarity over speed: they use pairwise joins and apply changes sequentially, which
makes them an independent check on the jobs. A statement may select from any query in the `shared` folder.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def statements() -> dict[str, str]:
    """Return the complete SQL statement for each job that has one, keyed by job name."""
    return {
        name: with_shared_queries(query)
        for name, query in _read_sql_files(files(__name__)).items()
    }


def with_shared_queries(query: str) -> str:
    """Prepend the shared queries that `query` depends on as CTEs."""
    shared = _read_sql_files(files(__name__) / "shared")
    ctes = ",\n".join(
        f"{name} AS (\n{shared[name]})" for name in _resolve_dependencies(query, shared)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = {
        file.name: file for file in folder.iterdir() if file.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): sql_files[name].read_text(encoding="utf-8")
        for name in sorted(sql_files)
    }


def _resolve_dependencies(query: str, shared: dict[str, str]) -> list[str]:
    """Return the names of the shared queries that `query` transitively depends on, in topological order."""
    direct_deps = [name for name in shared if re.search(rf"\b{name}\b", query)]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(shared[name], shared), name]
        )
    )
