"""Several rows out of each row, in one pass over the table."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stacked(*rows: dict[str, Column]) -> Column:
    """To be selected: one output row for each of ``rows``, which name the same columns in the same types."""
    return F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows]))
