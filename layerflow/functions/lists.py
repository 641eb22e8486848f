"""Column expressions for comma-separated lists in control entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column) -> Column:
    """Split a comma list, trim each item and drop blanks, keeping order.

    A null list gives an empty array, so ``"a, b"``, ``" a ,"`` and ``""``
    become ``[a, b]``, ``[a]`` and ``[]``.
    """
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: F.trim(s))
    return F.filter(items, lambda s: s != F.lit(""))


def options_map(entries: Column) -> Column:
    """Turn ``array<struct<key,value>>`` into a map; a later key wins; null gives ``{}``."""
    kept = F.filter(
        F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")),
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(
            F.slice(
                F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")),
                i + 2,
                F.greatest(F.size(entries), F.lit(1)),
            ),
            lambda o: o["key"] == e["key"],
        ),
    )
    return F.map_from_entries(kept)
