"""Tests that assertions on the same model share a single scan."""

import pytest

from hazeline.operators.assertions import (
    AcceptedValues,
    count_failures,
    non_negative,
    not_null,
)
from tests.builders import make_df, capture_scanned_rows, collect_sorted_tuples


@pytest.mark.parametrize("as_frame", [False, True])
def test_accepted_values_and_row_assertions_share_one_scan(spark, tmp_path, as_frame):
    rows = [("a", 1.0), ("x", -1.0), ("", None), (None, -1.0)]
    make_df("code string, amount double", *rows * 250).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    accepted_values = (
        make_df("code string", ("a",), ("a",), ("b",), (None,))
        if as_frame
        else ["a", "a", "b"]
    )
    checks = [
        not_null("code"),
        non_negative("amount"),
        AcceptedValues("code", accepted_values),
    ]
    with capture_scanned_rows() as scanned_row_counts:
        results = collect_sorted_tuples(count_failures(df, checks))
    assert results == [
        ("amount", "non_negative", 500, 1000),
        ("code", "accepted_values", 2, None),
        ("code", "not_null", 250, 1000),
    ]
    assert sum(scanned_row_counts) == 1000
    assert collect_sorted_tuples(checks[2].violations(df)) == [("", 250), ("x", 250)]
    assert (
        collect_sorted_tuples(count_failures(df.limit(0), checks), "failures")
        == [(0,)] * 3
    )
    empty_allowlist_check = AcceptedValues(
        "code", accepted_values.limit(0) if as_frame else []
    )
    assert collect_sorted_tuples(
        count_failures(df, [empty_allowlist_check]), "failures"
    ) == [(3,)]
