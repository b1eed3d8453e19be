"""Declarative data quality tests, evaluated together in one aggregation per table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from kelpline.functions.logic import all_not_null

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Expectation:
    """A data quality test: either a SQL predicate that matches failing rows, or a key that must be unique."""

    test_name: str
    column_name: str | None
    severity: str
    fails_if: str | None = None
    key: tuple[str, ...] = ()
    counts_rows: bool = True

    def __post_init__(self):
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"severity must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )


def not_null(*columns: str, severity: str = ERROR) -> list[Expectation]:
    """Create a not-null test for each column. Each row with a null counts as a failure."""
    return [
        Expectation("not_null", name, severity, fails_if=f"`{name}` IS NULL")
        for name in columns
    ]


def unique(column: str, severity: str = ERROR) -> Expectation:
    """Create a column uniqueness test. Each duplicated non-null value counts as one failure."""
    return Expectation("unique", column, severity, key=(column,), counts_rows=False)


def unique_key(test_name: str, *key: str, severity: str = ERROR) -> Expectation:
    """Create a key uniqueness test. Each row with a duplicated key counts as a failure; nulls compare equal."""
    return Expectation(test_name, None, severity, key=key)


def never(test_name: str, fails_if: str, severity: str = ERROR) -> Expectation:
    """Create a row-level test. Each row matching the SQL predicate counts as a failure."""
    return Expectation(test_name, None, severity, fails_if=fails_if)


def _failures_in_group(test: Expectation) -> Column:
    if test.fails_if:
        return count_if(expr(test.fails_if))
    is_duplicate = count("*") > 1
    return (
        when(is_duplicate, count("*"))
        if test.counts_rows
        else (is_duplicate & all_not_null(*test.key)).cast("long")
    )


def failure_counts(tests: Sequence[Expectation]) -> list[Column]:
    """Return aggregates counting each test's failures per group. Row-level tests can be added to any aggregation."""
    return [
        _failures_in_group(test).alias(f"_test_{index}")
        for index, test in enumerate(tests)
    ]


def build_test_report(
    group_counts: DataFrame, tests: Sequence[Expectation]
) -> DataFrame:
    """Build the report returned by ``check`` from the tests' per-group ``failure_counts``."""
    results = (
        struct(
            lit(test.column_name).cast("string").alias("column_name"),
            lit(test.test_name).alias("test_name"),
            lit(test.severity).alias("severity"),
            coalesce(F.sum(f"_test_{index}"), lit(0)).alias("failures"),
        )
        for index, test in enumerate(tests)
    )
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == WARN, "warn")
        .otherwise("fail")
    )
    return (
        group_counts.agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("status", status)
    )


def check(df: DataFrame, tests: Sequence[Expectation]) -> DataFrame:
    """Run the tests and return a row for each: column_name, test_name, severity, failures and status (pass/warn/fail).

    Row-level tests share a single pass with the tests on the first key; each additional key needs another pass.
    """
    keys = list(dict.fromkeys(test.key for test in tests if test.key)) or [()]
    batches = {
        key: [test for test in tests if (test.key or keys[0]) == key] for key in keys
    }
    reports = (
        build_test_report(df.groupBy(*key).agg(*failure_counts(batch)), batch)
        for key, batch in batches.items()
    )
    return reduce(DataFrame.unionByName, reports)


def has_failed(report: DataFrame) -> bool:
    """Return whether any test in the report failed. Warnings alone never fail the run."""
    return not report.filter(col("status") == "fail").isEmpty()
