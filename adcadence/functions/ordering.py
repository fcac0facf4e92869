"""Aggregates that select one row per group.

These replace ``row_number() = 1``. Partial aggregation runs before the shuffle, so even a heavily
skewed key shuffles only one row per task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*col_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, nulls last."""
    fields = []
    for name in col_names:
        fields += [F.isnull(name).alias(f"_{name}_missing"), F.col(name)]
    return F.struct(*fields)


def min_row(*col_names: str) -> Column:
    """Return the group's first row in ascending order of the columns, nulls last."""
    return F.min(nulls_last_key(*col_names)).dropFields(
        *(f"_{name}_missing" for name in col_names)
    )


def max_row(*col_names: str) -> Column:
    """Return the group's first row in descending order of the columns, nulls last."""
    return F.max(F.struct(*col_names))
