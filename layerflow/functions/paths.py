"""Column expressions for control-file paths.

Paths in a control file may hold ``{name}`` placeholders whose values depend
on the environment. Everything here is a plain Catalyst expression, so path
handling runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = r"\{([^{}]*)\}"


def resolve_placeholders(path: Column, variables: Column) -> Column:
    """Replace every ``{name}`` in ``path`` with ``variables[name]``.

    ``variables`` is a ``map<string,string>`` column. A placeholder without a
    value stays as written; a null path stays null.
    """
    names = F.regexp_extract_all(path, F.lit(PLACEHOLDER), 1)
    return F.aggregate(
        F.array_distinct(names),
        path,
        lambda acc, name: F.when(
            variables.isNotNull() & F.map_contains_key(variables, name),
            F.replace(acc, F.concat(F.lit("{"), name, F.lit("}")), F.element_at(variables, name)),
        ).otherwise(acc),
    )


def has_placeholder(path: Column) -> Column:
    """True when a ``{...}`` placeholder is left in the path."""
    return path.rlike(PLACEHOLDER)


def is_relative(path: Column) -> Column:
    """True for a non-null path that does not start with ``/``.

    A URI with a scheme (``s3://``, ``hdfs://``, ``file:/``) counts as absolute.
    """
    return path.isNotNull() & ~path.startswith("/") & ~path.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def is_under(path: Column, root: Column) -> Column:
    """True when ``path`` equals ``root`` or lies below it ('/'-separated, exact text)."""
    trimmed = F.regexp_replace(root, "/+$", "")
    return (path == root) | (path == trimmed) | path.startswith(F.concat(trimmed, F.lit("/")))


def ancestors(path: Column) -> Column:
    """All '/'-prefixes of a path, the path itself included.

    ``/a/b/c`` gives ``[/a, /a/b, /a/b/c]``. Used to turn "lies under" tests
    into equi-joins instead of pairwise comparisons.
    """
    parts = F.split(path, "/")
    return F.filter(
        F.transform(
            F.sequence(F.lit(1), F.size(parts)),
            lambda i: F.array_join(F.slice(parts, 1, i), "/"),
        ),
        lambda p: p != F.lit(""),
    )


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_marker_name(name: Column) -> Column:
    """Names starting with '_' or '.' are markers that carry no data."""
    return name.startswith("_") | name.startswith(".")
