"""Predicates with explicit null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def null_to_false(condition: Column) -> Column:
    """Return the condition with null replaced by false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null; unlike ``dropna`` this is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))
