"""Parse and validate extractor records delivered as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketlens.functions.numbers import parse_plain_integer, parse_plain_number
from marketlens.operators.staging import with_columns_evaluated_once
from marketlens.schemas import RECORD_SCHEMA

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NON_STRING_JSON_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)\z)"
)


def _parse_typed_field(field: StructField) -> Column:
    """Parse ``field`` from the payload, returning null if its JSON type is incompatible.

    Values are read as strings, from which the type can usually be inferred. Only ambiguous values,
    such as 5 in a string column or 1e2 in a numeric one, are reparsed to check for quoting.
    """
    text = F.col(f"record.{field.name}")
    if field.dataType == IntegerType():
        return parse_plain_integer(text)
    variant_value = F.from_json("payload", f"{field.name} variant")[field.name]
    is_quoted = F.schema_of_variant(variant_value) == "STRING"
    if field.dataType == StringType():
        return F.when(
            text.isNotNull() & (~text.rlike(_NON_STRING_JSON_PATTERN) | is_quoted), text
        )
    unquoted_number = F.when(text.isNotNull() & ~is_quoted, text.try_cast("double"))
    return F.coalesce(parse_plain_number(text), unquoted_number)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed record columns to each message, plus a rejection ``reason`` if invalid.

    A message is valid if its payload is exactly one JSON object with an extractor name.
    Spark's parser stops after the first complete value, so the payload is wrapped in two sentinel
    records containing its own hash. A payload cannot forge these, so they parse in the expected
    positions only if it is a single complete value.
    """
    record_schema = StructType.fromDDL(RECORD_SCHEMA)
    fields_ddl = ", ".join(f"{name} string" for name in record_schema.names)
    sentinel = F.concat(F.lit('{"extractor":"'), "digest", F.lit('"}'))
    envelope = F.from_json(
        F.concat(
            F.lit('{"records":['),
            sentinel,
            F.lit(","),
            "payload",
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"records array<struct<{fields_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = F.expr(
        "envelope.broken IS NULL AND array_size(envelope.records) = 3"
        " AND get(envelope.records, 0).extractor = digest"
        " AND get(envelope.records, 2).extractor = digest"
    )
    hashed_df = messages.withColumn("digest", F.md5("payload"))
    parsed_df = with_columns_evaluated_once(hashed_df, envelope=envelope).select(
        *messages.columns,
        F.when(is_well_formed, F.get("envelope.records", 1)).alias("record"),
    )
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty payload")
        .when(F.col("record").isNull(), "not one complete JSON object")
        .when(
            _parse_typed_field(record_schema["extractor"]).isNull(), "no extractor name"
        )
    )
    record_cols = (
        _parse_typed_field(field).alias(field.name) for field in record_schema
    )
    return parsed_df.select(*messages.columns, reason.alias("reason"), *record_cols)
