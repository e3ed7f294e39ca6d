"""Parsing of web responses that should be JSON but may be malformed.

Each response is parsed once into a variant. All later access uses safe casts, so a field with an
unexpected type becomes null without affecting the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's parser stops after the first value and ignores trailing content. A payload is therefore
# parsed as the first element of an array, and is valid only if this sentinel is the second.
_END_SENTINEL = "end of payload"
_ARRAY_TRIM_CHARS = "[] \t\r\n"
_OBJECT_SEPARATOR_PATTERN = r"\}\s*+,\s*+\{"


def parse_payload(text: Column | str) -> Column:
    """Parse a response body into a variant for ``is_valid_json`` and ``extract_field``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def with_parsed_document(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the parsed payload as ``document``. Duplicate object keys resolve to the last value.

    Spark allows duplicate keys only through a session config that it reads at execution time, so
    the config is enabled here and left enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("document", parse_payload(payload_col))


def has_long_number(text: Column | str) -> Column:
    """Check whether a JSON string may contain an unquoted number that exceeds double precision."""
    return F.rlike(text, F.lit(r"[:,\[]\s*+-?+[\d.]{17}"))


def to_lossless_json(reader_json: Column, value: Column, needs_check: Column) -> Column:
    """Return a value's JSON at full precision, from its variant or Spark's JSON reader output.

    ``reader_json`` preserves key order and the decimal point in ``5.0``, but parses fractions as
    doubles. The variant is used instead if it has a long number; only ``needs_check`` rows are tested.
    """
    variant_json = F.to_json(value)
    return F.when(
        F.when(needs_check, has_long_number(variant_json)), variant_json
    ).otherwise(reader_json)


def is_valid_json(document: Column | str) -> Column:
    """Check whether the response was exactly one JSON value; false for a null response."""
    return F.equal_null(
        F.try_variant_get(document, "$[1]", "string"), F.lit(_END_SENTINEL)
    )


def extract_field(document: Column | str, path: str, data_type: str) -> Column:
    """Extract a path such as ``.data.total``; null if the response is invalid or the cast fails."""
    return F.when(
        is_valid_json(document), F.try_variant_get(document, f"$[0]{path}", data_type)
    )


def is_object(value: Column | str) -> Column:
    """Check whether a variant is a JSON object."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<any_field: string>"))


def with_element_json(pages_df: DataFrame) -> DataFrame:
    """Add ``texts``: the JSON string for each of the ``elements`` parsed from ``payload``.

    An array of n objects has n - 1 object separators. If the separator pattern matches nowhere else,
    splitting on it yields each record verbatim without a second parse. An array is reparsed only
    if it has non-object elements or the pattern also matches inside a record.
    """
    padded_payload = F.concat(
        F.lit("},"), F.btrim("payload", F.lit(_ARRAY_TRIM_CHARS)), F.lit(",{")
    )
    num_elements = F.array_size("elements")
    can_split = (F.array_size("_pieces") == num_elements + 2) & F.forall(
        "elements", is_object
    )
    split_json = F.transform(
        F.slice("_pieces", 2, num_elements),
        lambda fields: F.concat(F.lit("{"), fields, F.lit("}")),
    )
    reparsed_json = F.zip_with(
        F.from_json("payload", "array<string>"),
        "elements",
        lambda reader_json, value: to_lossless_json(reader_json, value, F.lit(True)),
    )
    return (
        pages_df.withColumn(
            "_pieces", F.split(padded_payload, _OBJECT_SEPARATOR_PATTERN)
        )
        .withColumn(
            "texts", F.when(can_split, split_json).when(num_elements > 0, reparsed_json)
        )
        .drop("_pieces")
    )


def variant_to_string(value: Column | str) -> Column:
    """Convert a variant to a string; null for JSON null. Unlike a cast, ``5.0`` stays ``5.0``."""
    text = F.try_variant_get(value, "$", "string")
    is_decimal = F.startswith(F.schema_of_variant(value), F.lit("DECIMAL"))
    decimal_text = F.regexp_replace(text, r"^(-?\d{1,18})$", "$1.0")
    return F.coalesce(F.when(is_decimal, decimal_text), text)


def variant_to_string_or_empty(value: Column | str) -> Column:
    """Like ``variant_to_string``, but return '' for a missing field; JSON null stays null."""
    return F.nvl2(value, variant_to_string(value), F.lit(""))
