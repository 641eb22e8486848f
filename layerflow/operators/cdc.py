"""Change-data capture: apply a change feed to a current-state table.

The latest change per key wins, ordered by a sequence and then by arrival;
a key whose latest change is a delete is absent. Deletes are kept as
tombstones in the state so that a late, older change cannot revive a key.

The winner per key is found with ``max_by`` in a hash aggregation, which
combines map-side: a key holding a third of all changes still costs one
partial row per task instead of a single task sorting all its rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.changes import parse_day_first
from layerflow.functions.names import quoted
from layerflow.sources.files import ARRIVAL

SEQUENCE, DELETED, ALONE = "_sequence", "_deleted", "_alone"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   is_delete: Column | None = None, keep_tombstones: bool = False) -> DataFrame:
    """For each key keep the row with the greatest ``order``; drop keys whose winner is a delete.

    With ``keep_tombstones`` the state keeps deleted keys, flagged
    ``_deleted``, as the input for later batches.
    """
    value_cols = [c for c in df.columns if c not in keys]
    deleted = F.coalesce(is_delete, F.lit(False)) if is_delete is not None else F.lit(False)
    ordered = df.withColumn("_order", F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))
    ordered = ordered.withColumn("_deleted", deleted)
    win = ordered.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols, "_deleted", "_order"), F.col("_order")).alias("w")
    )
    state = win.select(*keys, *[F.col(f"w.{c}").alias(c) for c in value_cols], "w._deleted", "w._order")
    if keep_tombstones:
        return state
    return state.where(~F.col("_deleted")).drop("_deleted", "_order")


@dataclass(frozen=True)
class ChangeRules:
    """How a flow's changes apply: which columns are the key, what orders them, which records are deletes."""

    keys: tuple[str, ...]
    sequence_by: str
    sequence_format: str | None = None
    delete_when: str | None = None

    @classmethod
    def parse(cls, config: str | Mapping) -> ChangeRules:
        """From a control entry's settings, as JSON text or parsed."""
        found = json.loads(config) if isinstance(config, str) else dict(config)
        return cls(tuple(found["keys"]), found["sequence_by"], found.get("sequence_format"), found.get("delete_when"))

    def ranked(self, records: DataFrame) -> DataFrame:
        """Add what decides between records of a key: ``_sequence`` and ``_deleted``, and ``_alone``.

        A sequence that is null or does not fit its format is older than any
        other. A record without a whole key is no version of anything: ``_alone``
        holds its arrival, so that it competes with no other record.
        """
        sequence = F.col(quoted(self.sequence_by))
        if self.sequence_format:
            sequence = parse_day_first(sequence.cast("string"), self.sequence_format)
        lacks_key = reduce(or_, (F.col(quoted(key)).isNull() for key in self.keys))
        deleted = F.coalesce(F.expr(self.delete_when), F.lit(False)) if self.delete_when else F.lit(False)
        return records.withColumns({
            SEQUENCE: sequence, DELETED: deleted & ~lacks_key, ALONE: F.when(lacks_key, F.col(ARRIVAL)),
        })

    def latest(self, ranked: DataFrame) -> DataFrame:
        """The last record of each key by sequence, then by arrival; deletes are kept and marked ``_deleted``.

        This is a maximum, so it may be applied to parts and again to their
        results, in any order and with repeats. It combines map-side: a key with
        a third of all records costs one row a task.
        """
        names = {key: f"_key{i}" for i, key in enumerate(self.keys)}
        keyed = ranked.select(*(F.col(quoted(key)).alias(name) for key, name in names.items()), ALONE,
                              F.struct(*(F.col(quoted(c)) for c in ranked.columns)).alias("_record"))
        order = F.struct(F.col(f"_record.{SEQUENCE}"), F.col(f"_record.{ARRIVAL}"))
        return keyed.groupBy(*names.values(), ALONE).agg(F.max_by("_record", order).alias("_record")).select("_record.*")


def apply_config(records: DataFrame, config: str | Mapping) -> DataFrame:
    """The current state of ``records`` by a control entry's settings: the last record of each key, unless a delete.

    Records without a whole key all stay. Equal sequences are settled by
    ``_arrival``; records that carry none count in the order they are read.
    """
    rules = ChangeRules.parse(config)
    placed = records if ARRIVAL in records.columns else records.withColumn(ARRIVAL, F.monotonically_increasing_id())
    return rules.latest(rules.ranked(placed)).where(~F.col(DELETED)).select(*(quoted(c) for c in records.columns))
