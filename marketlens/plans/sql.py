"""Composition of cross-check SQL statements from named common table expressions.

The cross-check SQL next to each model is an independent statement of what
the model returns, written for DuckDB over the raw tables registered under
their own names. Tests run it and compare its rows with the Spark model.
"""

from __future__ import annotations


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH`` the given ``name AS (...)`` definitions, then ``select``."""
    seen: list[str] = []
    for cte in ctes:
        if cte not in seen:
            seen.append(cte)
    return "WITH " + ",\n".join(seen) + "\n" + select


def title_case_sql(col: str) -> str:
    """DuckDB expression title-casing ``col`` letter by letter."""
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({col}) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches("
            f"substring({col}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') THEN upper(substring({col}, i, 1)) "
            f"ELSE lower(substring({col}, i, 1)) END), '') END")
