"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math


def norm(v):
    """A sortable, comparable form of a value: floats rounded, nulls first."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return (3, tuple(norm(x) for x in v))
    return (4, str(v))


def multiset(rows) -> list:
    """Rows as a sorted list of normalized tuples (row order ignored)."""
    return sorted(tuple(norm(v) for v in r) for r in rows)


def same_rows(spark_rows, duck_rows) -> bool:
    return multiset(spark_rows) == multiset(duck_rows)


def as_pairs(df, key: str, measure: str) -> str:
    """Rows as ``key:measure`` words in order, for golden comparisons."""
    return " ".join(f"{r[key]}:{r[measure]}" for r in df.collect())
