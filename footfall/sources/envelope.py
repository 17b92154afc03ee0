"""Parsing of the JSON response envelope used by both feeds, with records at ``response.body.items.item``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.rows import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def with_records(
    responses: DataFrame, body: Column, fields: Iterable[str]
) -> DataFrame:
    """Add a ``records`` array with the given fields, parsed as strings so that a bad value does not affect others.

    The column is null unless the body is valid JSON with a non-empty array of objects at the records path.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    parsed = with_column_evaluated_once(
        responses,
        "parsed",
        _parse_body(
            body, _envelope_schema(f"struct<item: array<struct<{fields_ddl}>>>")
        ),
    )
    records = F.get("parsed.document", 0)["response"]["body"]["items"]["item"]
    is_usable = (
        (F.size(records) > 0)
        & F.forall(records, F.isnotnull)
        & _is_single_json_value(F.col("parsed"), body, arrays=1)
    )
    return parsed.withColumn("records", F.when(is_usable, records)).drop("parsed")


def is_valid_json(body: Column) -> Column:
    """Check whether the body is exactly one complete JSON value. The result is never null."""
    return F.coalesce(
        _is_single_json_value(_parse_body(body, "string"), body), F.lit(False)
    )


def has_empty_items(body: Column) -> Column:
    """Check whether ``items`` is an empty string, object or array, which is how a feed signals the end of results."""
    parsed = _parse_body(body, _envelope_schema("variant"))
    items = F.get(parsed["document"], 0)["response"]["body"]["items"]
    return F.to_json(items).isin('""', "{}", "[]") & _is_single_json_value(parsed, body)


def _envelope_schema(items_type: str) -> str:
    return f"struct<response: struct<body: struct<items: {items_type}>>>"


def _wrap_body(body: Column) -> Column:
    """Wrap the body in a JSON object so that ``from_json`` rejects trailing text, which it ignores at the top level.

    The wrapper ends with a checksum of the body, which a body that closes the wrapper early cannot forge.
    """
    return F.concat(
        F.lit('{"document":['),
        body,
        F.lit('],"seal":'),
        F.xxhash64(body).cast("string"),
        F.lit("}"),
    )


def _parse_body(body: Column, document_type: str) -> Column:
    return F.from_json(
        _wrap_body(body),
        f"document array<{document_type}>, seal bigint, mismatch string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(parsed: Column, body: Column, arrays: int = 0) -> Column:
    """Check that the body is a single JSON value that does not break out of its wrapper.

    ``arrays`` is the number of arrays that the value is known to contain.
    """
    is_wrapper_intact = (
        parsed["mismatch"].isNull()
        & (parsed["seal"] == F.xxhash64(body))
        & (F.size(parsed["document"]) == 1)
    )
    # Injecting a key into the wrapper requires opening an extra array, so most bodies can skip the second parse.
    has_no_extra_arrays = F.octet_length(
        F.substring_index(body, "[", arrays + 1)
    ) == F.octet_length(body)
    return is_wrapper_intact & (
        has_no_extra_arrays | (F.size(F.json_object_keys(_wrap_body(body))) == 2)
    )
