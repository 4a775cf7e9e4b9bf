"""Add columns whose expressions are evaluated exactly once per row.

Catalyst substitutes a projected expression into every consumer: a filter
pushed below the projection, each window bound, each struct field that is
read.  For cheap expressions that is free, but JSON decoding and event-time
parsing are the most expensive work per row here, and a filter on ``ts``
followed by a window on ``ts`` would otherwise parse each payload several
times.  Producing the columns from a one-element ``inline`` generator makes
them generator outputs: consumers read the computed values, and filters on
the other columns are still pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the named columns, each computed once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def expand_struct(df: DataFrame, keep: list[str], struct: Column) -> DataFrame:
    """``keep`` columns plus the fields of ``struct``, the struct evaluated once per row.

    A null struct yields a row whose fields are all null.
    """
    return df.select(*keep, F.inline(F.array(struct)))
