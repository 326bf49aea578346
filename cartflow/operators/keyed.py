"""Keyed tables with last-writer-wins semantics.

A keyed table is stored as a log of written rows.  Its current contents are
the greatest row per key under an ordering (write time or batch, then the
tie-breaks).  The reduction is a grouped ``max`` over a struct whose leading
fields are the ordering, so it aggregates partially on each partition
before the shuffle, and a replayed write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key, order) -> DataFrame:
    """The greatest row per ``key`` by ``order`` (nulls lowest).  Remaining
    ties are broken by the whole row, so the result is deterministic."""
    key, order = list(key), list(order)
    # Each column is shuffled once: the key beside the others, the order first.
    packed = [c for c in dict.fromkeys([*order, *rows.columns]) if c not in key]
    if not packed:
        return rows.distinct()
    return rows.groupBy(*key).agg(F.max(F.struct(*packed)).alias("_w")).select(
        *[F.col(c) if c in key else F.col("_w")[c].alias(c) for c in rows.columns])


def upsert(existing: DataFrame, updates: DataFrame, key, order, update_order=None) -> DataFrame:
    """Apply ``updates`` over ``existing``: any update replaces the existing
    row of its key; among updates of one key the greatest by
    ``update_order`` wins.  Both frames must have the same columns except
    the ones named in the orderings."""
    update_order = list(update_order or order)
    cols = [c for c in existing.columns]
    old = existing.select(*cols, F.lit(0).alias("_gen"),
                          *[F.lit(None).cast(updates.schema[c].dataType).alias(f"_u_{c}")
                            for c in update_order if c not in cols])
    new = updates.select(*cols, F.lit(1).alias("_gen"),
                         *[F.col(c).alias(f"_u_{c}") for c in update_order if c not in cols])
    ordering = ["_gen"] + [f"_u_{c}" if c not in cols else c for c in update_order]
    merged = latest_per_key(old.unionByName(new), key, ordering)
    return merged.select(*cols)
