"""Strict JSON parsing that rejects input Spark accepts: trailing text, single quotes and NaN."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTACT_COLUMN = "_intact"

_END_SENTINEL = "_end"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-])*+)([\d-][\d.eE+-]*+)'
_MAYBE_COERCED_NUMBER = r'(?s)\A(?=[-\d"\[{]).*?(?:\d\.\d|Infinity|\b0\b)'
_INTEGER_LIST = r"\A[ \t\r\n]*\[[-0-9, \t\r\n]*\][ \t\r\n]*\z"


def json_struct(line: Column, fields: dict[str, str]) -> Column:
    """Parse `fields` into a struct, or return null unless `line` is exactly one JSON object.

    A `string` field accepts any value, as JSON text if necessary, and preserves number literals.
    A `variant` field preserves the value's type, so callers can distinguish the number 7 from the
    string "7". The added `INTACT_COLUMN` field is false if any value could not be converted to its
    declared type.
    """
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]

    def validate_record(record: Column, is_intact: Column) -> Column:
        # Spark continues past a syntax error inside a field, so reparse lines flagged as corrupt.
        is_well_formed = is_intact | json_names(line).isNotNull()
        return F.when(
            is_well_formed,
            _preserve_number_literals(record, line, string_fields).withField(
                INTACT_COLUMN, is_intact
            ),
        )

    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    return _parse_single_object(
        line, f"struct<{fields_ddl}, {_END_SENTINEL}: string>", validate_record
    )


def json_names(line: Column) -> Column:
    """Return the distinct top-level keys, or null unless `line` is exactly one JSON object."""
    return _parse_single_object(
        line,
        "map<string, string>",
        lambda record, _: F.array_distinct(F.map_keys(record)),
    )


def json_fields(line: Column) -> Column:
    """Return each key from `json_names` with the JSON type of its last value.

    The types are null, string, boolean, array, object, integer (a number without a fraction or
    exponent) and number. String values are emptied first so they are not mistaken for other types.
    """
    masked_line = F.regexp_replace(line, _NAME_OR_STRING, "$1$2$3")
    reversed_entries = F.reverse(
        F.map_entries(F.from_json(masked_line, "map<string, string>"))
    )

    def describe_field(entries: Column, name: Column) -> Column:
        position = F.array_position(entries["key"], name).cast("int")
        return F.struct(
            name, _infer_json_type(F.try_element_at(entries, position)["value"])
        )

    return _let(
        reversed_entries,
        lambda entries: F.transform(
            json_names(line), lambda n: describe_field(entries, n)
        ),
    )


def json_integers(text: Column) -> Column:
    """Parse a JSON array of integers, returning null for any other input."""
    return F.when(text.rlike(_INTEGER_LIST), F.from_json(text, "array<bigint>"))


def _preserve_number_literals(
    record: Column, line: Column, string_fields: list[str]
) -> Column:
    """Restore number literals in string fields that Spark coerced through a double.

    The few lines that may be affected are reparsed with each number quoted and wrapped in markers.
    """
    if not string_fields:
        return record
    marker = F.concat(F.lit("#"), F.hex(F.xxhash64(line)), F.lit("#"))
    replacement = F.concat(F.lit('$1"<'), marker, F.lit("$2"), marker, F.lit('>"'))
    marker_pattern = F.concat(F.lit('"?<'), marker, F.lit("|"), marker, F.lit('>"?'))

    def restore_literals(reparsed: Column) -> Column:
        result = record
        for name in string_fields:
            result = result.withField(
                name, F.regexp_replace(reparsed[name], marker_pattern, F.lit(""))
            )
        return result

    schema = ", ".join(f"{name} string" for name in string_fields)
    reparsed = F.from_json(
        F.regexp_replace(line, F.lit(_NEXT_NUMBER), replacement), schema
    )
    values = F.array(*(record[name] for name in string_fields))
    maybe_coerced = F.exists(values, lambda value: value.rlike(_MAYBE_COERCED_NUMBER))
    return F.when(maybe_coerced, _let(reparsed, restore_literals)).otherwise(record)


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .when(text.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )


def _parse_single_object(
    line: Column, data_type: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Return `func(record, is_intact)` if `line` is exactly one JSON object, otherwise null.

    Spark stops after the first complete value, so it would accept `{"id": 1} junk`. The line is
    therefore parsed as the first element of an array whose second and last element must be a
    sentinel. The sentinel contains the line's own hash, so the input cannot forge it.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        line,
        F.lit(f',{{"{_END_SENTINEL}":"'),
        sentinel,
        F.lit('"}]}'),
    )

    def apply_if_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_object = (F.size(items) == 2) & (
            F.get(items, 1)[_END_SENTINEL] == sentinel
        )
        return F.when(is_single_object, func(F.get(items, 0), parsed["fault"].isNull()))

    return _let(
        F.from_json(wrapped_json, f"items array<{data_type}>, fault string", _STRICT),
        apply_if_single_object,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
