"""Data quality assertions. Each returns its violations as rows and passes if there are none."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hazeline.operators.frames import union_by_name

_VIOLATIONS_COLUMN = "_broken"


@dataclass(frozen=True)
class RowAssertion:
    """A row-level assertion. A row fails if ``broken`` is true, and passes if it is false or null."""

    name: str
    column: str
    broken: Column

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the assertion."""
        return df.where(self.broken)


def not_null(column: str) -> RowAssertion:
    """Build an assertion that the column contains no nulls."""
    return RowAssertion("not_null", column, col(column).isNull())


def non_negative(column: str) -> RowAssertion:
    """Build an assertion that the column contains no negative values. Nulls pass."""
    return RowAssertion("non_negative", column, col(column) < 0)


@dataclass(frozen=True)
class AcceptedValues:
    """Asserts that every non-null value is in ``accepted``: a list, or a single-column DataFrame of any size."""

    column: str
    accepted: DataFrame | Sequence[object]
    name = "accepted_values"

    @property
    def columns(self) -> tuple[str, ...]:
        """The grouping columns used to evaluate the assertion."""
        return (self.column,)

    def judged(self, counts_df: DataFrame) -> DataFrame:
        """Add a violation flag to ``counts_df``, which has one row per distinct value."""
        value = col(self.column)
        if not isinstance(self.accepted, DataFrame):
            return counts_df.withColumn(
                _VIOLATIONS_COLUMN, value.isNotNull() & ~value.isin(list(self.accepted))
            )
        joined_df = counts_df.join(
            self.accepted.distinct().toDF("_accepted"),
            value == col("_accepted"),
            "left",
        )
        return joined_df.withColumn(
            _VIOLATIONS_COLUMN, value.isNotNull() & isnull("_accepted")
        ).drop("_accepted")

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each value that isn't accepted, with its row count in ``n_records``."""
        return (
            self.judged(_count_by(df, self.columns))
            .where(_VIOLATIONS_COLUMN)
            .drop(_VIOLATIONS_COLUMN)
        )


class UniqueCombination:
    """Asserts that the given columns form a unique key. Nulls compare as equal."""

    name = "unique_combination"

    def __init__(self, *columns: str):
        self.columns = columns
        self.column = ",".join(columns)

    def judged(self, counts_df: DataFrame) -> DataFrame:
        """Add a violation flag to ``counts_df``, which has one row per key with its count in ``n_records``."""
        return counts_df.withColumn(_VIOLATIONS_COLUMN, col("n_records") > 1)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key, with its row count in ``n_records``."""
        return (
            self.judged(_count_by(df, self.columns))
            .where(_VIOLATIONS_COLUMN)
            .drop(_VIOLATIONS_COLUMN)
        )


Assertion = RowAssertion | AcceptedValues | UniqueCombination


def find_row_violations(df: DataFrame, assertions: Sequence[RowAssertion]) -> DataFrame:
    """Return each row once per assertion it violates, with that assertion's ``column_name``, in a single scan."""
    failed_columns = array(
        *(when(assertion.broken, assertion.column) for assertion in assertions)
    )
    has_violation = reduce(or_, (assertion.broken for assertion in assertions))
    return (
        df.where(has_violation)
        .select(explode(failed_columns).alias("column_name"), "*")
        .dropna(subset=["column_name"])
    )


def count_failures(df: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return ``(column_name, check_name, failures, rows_checked)`` for each assertion.

    Row assertions share one scan with the first uniqueness assertion, or else the first accepted-values assertion.
    Every other assertion needs its own scan. ``rows_checked`` is set only for the row and uniqueness assertions
    in the shared scan.
    """
    row_assertions = [a for a in assertions if isinstance(a, RowAssertion)]
    group_assertions = [
        a
        for cls in (UniqueCombination, AcceptedValues)
        for a in assertions
        if isinstance(a, cls)
    ]
    shared_assertion, *other_assertions = group_assertions or [None]

    failure_counts = (
        count_if(a.broken).alias(f"broken{i}") for i, a in enumerate(row_assertions)
    )
    counts_df = df.groupBy(*shared_assertion.columns if shared_assertion else ()).agg(
        count("*").alias("n_records"), *failure_counts
    )
    shared_results = [
        _result_struct(a, zeroifnull(F.sum(f"broken{i}")))
        for i, a in enumerate(row_assertions)
    ]
    if shared_assertion:
        counts_df = shared_assertion.judged(counts_df)
        shared_results.append(
            _result_struct(shared_assertion, count_if(_VIOLATIONS_COLUMN))
        )

    scan_results = [
        a.violations(df).agg(array(_result_struct(a, count("*"))).alias("outcomes"))
        for a in other_assertions
    ]
    rows_checked = zeroifnull(F.sum("n_records")).alias("rows_checked")
    scan_results.append(
        counts_df.agg(array(*shared_results).alias("outcomes"), rows_checked)
    )
    results_df = union_by_name(scan_results).select(inline("outcomes"), "rows_checked")
    reports_row_count = col("check_name") != AcceptedValues.name
    return results_df.withColumn(
        "rows_checked", when(reports_row_count, col("rows_checked"))
    )


def _result_struct(assertion: Assertion, failures: Column) -> Column:
    name_fields = lit(assertion.column).alias("column_name"), lit(assertion.name).alias(
        "check_name"
    )
    return struct(*name_fields, failures.alias("failures"))


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"))
