"""JSON parsing and status classification shared by the three feeds, whose responses each contain a record array.

Each feed module provides ``classify``, which returns one row per response, and ``decode``, which returns one
typed row per record, plus one row with a null ``pos`` for each response without usable records.
A job decodes once and derives both its data and its report of bad responses from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from hazeline.functions.json_values import is_present, json_at, json_length
from hazeline.operators.frames import with_columns_evaluated_once

OK = "ok"
EMPTY = "empty"
FAILED = "failed"
MALFORMED = "malformed"

# JSON path of the response body within the ``json`` column.
BODY_PATH = "$[0]"


def classify_responses(
    payloads: DataFrame,
    records_path: str,
    refused: Column | bool = False,
    defective: Column | bool = False,
) -> DataFrame:
    """Add ``status`` and ``n_records`` to each response, and replace ``body`` with the parsed ``json``.

    Args:
        records_path: JSON path of the record array within ``json``.
        refused: Condition under which the API responded but rejected the request.
        defective: Condition under which a non-empty array is malformed. It may reference the ``length`` column.
    """
    status = (
        when(col("body").isNull(), FAILED)
        .when(~col("is_object"), MALFORMED)
        .when(lit(refused), FAILED)
        .when(
            col("length").isNull() & is_present(json_at("json", records_path)),
            MALFORMED,
        )
        .when(zeroifnull("length") == 0, EMPTY)
        .when(lit(defective), MALFORMED)
        .otherwise(OK)
    )
    parsed_df = _parse_json_body(payloads).withColumn(
        "length", json_length("json", records_path)
    )
    return (
        with_columns_evaluated_once(parsed_df, status=status)
        .withColumn(
            "n_records",
            when(col("status") == OK, col("length")).otherwise(0).cast("long"),
        )
        .drop("body", "is_object", "length")
    )


def explode_records(classified: DataFrame, records: Column) -> DataFrame:
    """Explode ok responses into one row per record, as ``pos`` and ``record``. Other responses keep a single row."""
    exploded_cols = posexplode_outer(when(col("status") == OK, records)).alias(
        "pos", "record"
    )
    return classified.select("*", exploded_cols).drop("json")


def get_response_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per response from a decoded feed."""
    return decoded.where(col("pos").isNull() | (col("pos") == 0))


def is_ok_or_empty() -> Column:
    """Return whether a response completes its request. Empty responses do, since a retry would return no data."""
    return col("status").isin(OK, EMPTY)


def bad_responses(decoded: DataFrame) -> DataFrame:
    """Return the failed and malformed responses from a decoded feed."""
    return decoded.where(~is_ok_or_empty()).select("payload_id", "fetched_at", "status")


def _parse_json_body(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``json`` column and ``is_object``, which is true if the body is a single valid JSON object.

    Spark's parser stops after the first value, so it would accept trailing content. To detect that, the body
    is parsed as the first element of an array and is valid only if the second element is its checksum.

    The parser also rejects strings over 20 million characters and nesting 1,000 levels deep. Bodies beyond
    those limits are reported as malformed.
    """
    # Duplicate keys are valid JSON, and the last value wins. Spark only exposes this as a session config.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.hash("body")
    wrapped_body = concat(lit("["), "body", lit(","), checksum.cast("string"), lit("]"))
    parsed_df = with_columns_evaluated_once(
        payloads, json=when(col("body").rlike(r"^\s*\{"), try_parse_json(wrapped_body))
    )
    return parsed_df.withColumn(
        "is_object", try_variant_get("json", "$[1]", "int").eqNullSafe(checksum)
    )
