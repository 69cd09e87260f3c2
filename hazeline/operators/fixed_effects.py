"""Least squares regression on panel data with entity and period fixed effects.

The number of entities is unbounded, so entity effects are absorbed by demeaning within each entity. The number
of periods is bounded by the calendar, so period effects are kept as dummy variables. Each task accumulates its
entities' cross products in one matrix sized by the number of periods and terms, and the coefficients are solved
exactly from the sum, without iterating (Frisch-Waugh-Lovell).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

Batches = Iterator[pa.RecordBatch]

# Variation below this fraction of a term's sum of squares is treated as rounding error.
_TOLERANCE = 1e-11


def fit_two_way_fixed_effects(
    panel_df: DataFrame,
    entity_column: str,
    period_column: str,
    outcome_column: str,
    terms: Sequence[str],
) -> list[float] | None:
    """Regress ``outcome_column`` on ``terms`` and return the coefficients, or None if any is not identified.

    The panel must have no nulls, integer periods, and at most one row per entity and period. It is scanned twice.
    """
    sums_of_squares = (
        panel_df.groupBy(period_column)
        .agg(*(F.sum(col(term) ** 2) for term in terms))
        .collect()
    )
    periods = sorted(row[0] for row in sums_of_squares)
    scale = np.sqrt(np.sum([row[1:] for row in sums_of_squares], axis=0))
    if not periods or not scale.all():
        return None

    series_df = (
        panel_df.groupBy(entity_column)
        .agg(collect_list(struct(period_column, *terms, outcome_column)).alias("rows"))
        .select("rows")
    )
    partial_sums_df = series_df.mapInArrow(
        _make_centred_products_fn(periods, len(terms) + 1), "cell long, product double"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("cell").sum("product").toArrow().columns
    )
    n = len(periods)
    products = np.zeros((n + len(terms) + 1,) * 2)
    products.flat[flat_indices.to_numpy()] = totals.to_numpy()

    period_pinv = np.linalg.pinv(products[:n, :n], rcond=_TOLERANCE, hermitian=True)
    residual = products[n:, n:] - products[n:, :n] @ period_pinv @ products[:n, n:]
    if (
        np.linalg.eigvalsh(residual[:-1, :-1] / np.outer(scale, scale)).min()
        <= _TOLERANCE
    ):
        return None
    return np.linalg.solve(residual[:-1, :-1], residual[:-1, -1]).tolist()


def _make_centred_products_fn(
    periods: list[int], n_values: int
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package installed."""

    def sum_cross_products(batches: Batches) -> Batches:
        n = len(periods)
        products = np.zeros((n + n_values,) * 2)
        for entity_rows in (
            series.values for batch in batches for series in batch["rows"]
        ):
            entity_periods, *values = (
                column.to_numpy() for column in entity_rows.flatten()
            )
            period_indices = np.searchsorted(periods, entity_periods)
            values = np.column_stack(values)
            centred = values - values.mean(axis=0)
            products[np.ix_(period_indices, period_indices)] += np.eye(
                len(period_indices)
            ) - 1 / len(period_indices)
            products[period_indices, n:] += centred
            products[n:, period_indices] += centred.T
            products[n:, n:] += centred.T @ centred
        flat_indices = np.flatnonzero(products)
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.flat[flat_indices]}
        )

    return sum_cross_products
