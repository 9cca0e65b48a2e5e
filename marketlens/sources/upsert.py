"""Merging a newer export into a raw table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_snapshot(base: DataFrame, update: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``update`` whole, plus the rows of ``base`` whose key is not in it.

    A key present in the update takes the update's row, NULLs included,
    never merged field by field; keys only in ``base`` keep their row.
    Applying the same update again gives the same table. Both sides are
    shuffled on the key once for the anti join; the update is expected to
    hold each key at most once.
    """
    kept = base.join(update.select(*keys), list(keys), "left_anti")
    return kept.unionByName(update.select(*base.columns))
