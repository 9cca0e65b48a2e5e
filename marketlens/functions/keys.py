"""Key-building column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def surrogate_key(*cols: Column | str, sep: str = "-") -> Column:
    """Join the parts as text with ``sep``; NULL when any part is NULL.

    ``concat`` keeps the NULL (``concat_ws`` would silently skip it), so a
    key with a missing part is never mistaken for a shorter one.
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)
