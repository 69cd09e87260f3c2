"""Parse weather feed responses, which contain an array of dates and a parallel array per temperature metric."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    try_variant_get,
)

from hazeline.functions.json_values import is_present, json_at, json_length, json_number
from hazeline.functions.times import strict_date
from hazeline.operators.frames import skew_join
from hazeline.operators.ranking import first_row_per_key
from hazeline.sources.responses import (
    BODY_PATH,
    OK,
    explode_records,
    classify_responses,
)

# JSON paths of the date and temperature arrays in a response body.
_DAYS_PATH = f"{BODY_PATH}.daily.time"
_TEMPERATURE_PATHS = {
    "temp_min": f"{BODY_PATH}.daily.temperature_2m_min",
    "temp_max": f"{BODY_PATH}.daily.temperature_2m_max",
    "temp_mean": f"{BODY_PATH}.daily.temperature_2m_mean",
}


def deduplicate_points(points_df: DataFrame) -> DataFrame:
    """Deduplicate the configured points by ``point_id``, keeping the first entry."""
    return first_row_per_key(points_df, ["point_id"], ["entry_id"]).select(
        "point_id", "region_label", "lat", "lon"
    )


def classify(payloads: DataFrame) -> DataFrame:
    """Add a status to each response. An invalid date or an array length mismatch marks it as malformed."""

    def has_length_mismatch(path: str) -> Column:
        return coalesce(
            json_length("json", path) != col("length"),
            is_present(json_at("json", path)),
        )

    has_invalid_date = exists(
        try_variant_get("json", _DAYS_PATH, "array<string>"),
        lambda day: strict_date(day).isNull(),
    )
    return classify_responses(
        payloads,
        _DAYS_PATH,
        defective=reduce(or_, map(has_length_mismatch, _TEMPERATURE_PATHS.values()))
        | has_invalid_date,
    )


def decode(payloads: DataFrame) -> DataFrame:
    """Explode each response into one row per day, with ``date`` and the three temperature columns."""
    dates = try_variant_get("json", _DAYS_PATH, "array<date>").alias("date")
    # arrays_zip pads an empty array with nulls, but a null array would make the whole result null.
    temperature_arrays = (
        coalesce(try_variant_get("json", path, "array<variant>"), array()).alias(name)
        for name, path in _TEMPERATURE_PATHS.items()
    )
    fields = {"date": col("record.date")} | {
        name: json_number(col("record")[name]) for name in _TEMPERATURE_PATHS
    }
    return (
        explode_records(classify(payloads), arrays_zip(dates, *temperature_arrays))
        .withColumns(fields)
        .drop("record")
    )


def extract_point_days(decoded_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return the daily rows of OK responses for configured points, with point attributes and request lineage."""
    return skew_join(
        decoded_df.where(col("status") == OK),
        deduplicate_points(points_df),
        ["point_id"],
    ).select(
        "payload_id",
        "pos",
        "date",
        "point_id",
        "region_label",
        "lat",
        "lon",
        *_TEMPERATURE_PATHS,
        "source_url",
        "chunk_start",
        "chunk_end",
        "fetched_at",
    )
