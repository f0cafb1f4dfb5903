"""Combination keys.

A combination is the top three levels of the product hierarchy,
``(group0, group1, group2)``. Keys compare exactly (case, white space and
Unicode as stored) and a null part reads as ``''``, so that a blank part in
the catalog matches a blank part in a listing. A null key never matches in a
Spark join, so every key is normalized before it is joined or grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY: tuple[str, ...] = ("group0", "group1", "group2")


def null_as_empty(column: str | Column) -> Column:
    """The column as text with null folded to ``''``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit(""))


def normalize_keys(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Replace each key column by its text with null read as ``''``."""
    return df.withColumns({k: null_as_empty(k) for k in keys})
