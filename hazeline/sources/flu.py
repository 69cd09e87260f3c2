"""Parsing for the flu feed, whose responses list weekly records with numbers often encoded as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim, try_variant_get, when

from hazeline.functions.json_values import json_at, json_number
from hazeline.functions.numbers import lenient_double, lenient_long
from hazeline.functions.times import iso_timestamp
from hazeline.functions.weeks import week_monday
from hazeline.operators.frames import with_columns_evaluated_once
from hazeline.sources.responses import (
    BODY_PATH,
    OK,
    explode_records,
    classify_responses,
)

_RECORDS_PATH = f"{BODY_PATH}.epidata"
_RESULT_PATH = f"{BODY_PATH}.result"
_SUCCESS = 1

# Parser for each record field other than epiweek.
_FIELD_PARSERS = {
    "wili": lenient_double,
    "ili": lenient_double,
    "num_ili": lenient_long,
    "num_patients": lenient_long,
    "release_date": iso_timestamp,
}


def listed_regions(regions: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate the configured region codes, dropping blanks."""
    return (
        regions.select(lower(trim("region")).alias("region"))
        .where(col("region") != "")
        .distinct()
    )


def classify(payloads: DataFrame) -> DataFrame:
    """Parse each response and assign its status. Any non-success result code marks it as failed."""
    return classify_responses(
        payloads,
        _RECORDS_PATH,
        refused=~json_number(json_at("json", _RESULT_PATH)).eqNullSafe(_SUCCESS),
    )


def decode(payloads: DataFrame) -> DataFrame:
    """Explode responses into one typed row per record. Unparseable fields are null.

    ``region`` always comes from the request, not from the record.
    """
    struct_fields = ", ".join(
        f"{name}: string" for name in ("epiweek", *_FIELD_PARSERS)
    )
    records_df = explode_records(
        classify(payloads),
        try_variant_get("json", _RECORDS_PATH, f"array<struct<{struct_fields}>>"),
    )
    with_epiweek_df = with_columns_evaluated_once(
        records_df, epiweek=lenient_long(col("record.epiweek"))
    )
    with_week_start_df = with_columns_evaluated_once(
        with_epiweek_df, week_start=week_monday(col("epiweek"))
    )
    return with_week_start_df.withColumns(
        {name: parser(col("record")[name]) for name, parser in _FIELD_PARSERS.items()}
    ).drop("record")


def extract_typed_records(decoded: DataFrame) -> DataFrame:
    """Return all records from ok responses, including invalid records."""
    return decoded.where(col("status") == OK).select(
        "payload_id",
        "pos",
        "region",
        "epiweek",
        "week_start",
        *_FIELD_PARSERS,
        "source_url",
        "chunk_start",
        "chunk_end",
        "fetched_at",
    )


def is_within_request_range() -> Column:
    """Return whether a record's epiweek falls within the requested range."""
    return col("epiweek").between(col("chunk_start"), col("chunk_end"))


def valid_records(decoded: DataFrame) -> DataFrame:
    """Return the loadable records: those with a valid ISO week within the requested range."""
    return extract_typed_records(decoded).where(_rejection_reason().isNull())


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records excluded by ``valid_records``, each with a rejection ``reason``."""
    rejected_df = extract_typed_records(decoded).where(_rejection_reason().isNotNull())
    return rejected_df.select(
        "payload_id", "pos", "region", "epiweek", _rejection_reason().alias("reason")
    )


def _rejection_reason() -> Column:
    return (
        when(col("epiweek").isNull(), "no_week")
        .when(~is_within_request_range(), "outside_chunk")
        .when(col("week_start").isNull(), "not_iso_week")
    )
