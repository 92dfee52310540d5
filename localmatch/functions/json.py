"""JSON column helpers: provider ids in activity metadata and certificate flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^-?[0-9]+\z"


def provider_id_fields(metadata: Column) -> tuple[Column, Column]:
    """``(provider_id, provider_text)`` from an activity log's JSON metadata.

    Accepts a top-level ``provider_id`` that is a JSON integer or a string of
    digits with an optional leading minus, read as a 64-bit integer; anything
    else (missing, null, decimals, exponents, out of range, malformed JSON)
    gives nulls without failing the row. ``provider_text`` is the string's
    own content or the number's digits.
    """
    parsed = F.try_parse_json(metadata)
    value = F.try_variant_get(parsed, "$.provider_id", "variant")
    kind = F.schema_of_variant(value)
    as_string = F.try_variant_get(value, "$", "string")
    from_number = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    from_string = F.when(
        (kind == "STRING") & as_string.rlike(_DIGITS), as_string.try_cast("bigint")
    )
    provider_id = F.coalesce(from_number, from_string)
    provider_text = F.when(
        provider_id.isNotNull(),
        F.when(kind == "STRING", as_string).otherwise(provider_id.cast("string")),
    )
    return provider_id, provider_text


def has_certificates_truthy(certificates: Column) -> Column:
    """True when the JSON value is a non-empty string, array or object, true, or a non-zero number."""
    v = F.try_parse_json(certificates)
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    result = (
        F.when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(
            kind.startswith("OBJECT"),
            F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0,
        )
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(is_number, F.try_variant_get(v, "$", "double") != 0)
    )
    return F.coalesce(result, F.lit(False))


def has_certificates_array(certificates: Column) -> Column:
    """True only when the JSON value is an array with at least one element."""
    v = F.try_parse_json(certificates)
    kind = F.schema_of_variant(v)
    return F.coalesce(
        F.when(
            kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0
        ),
        F.lit(False),
    )
