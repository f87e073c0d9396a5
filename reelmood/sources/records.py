"""Parse raw lines into typed staging records, with a validation status for every line."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.strict_json import INTACT_COLUMN, json_struct
from reelmood.operators.frames import evaluate_once
from reelmood.schemas import STAGING, SourceSpec

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Null markers used in TSV files.
TSV_NULLS = ("", "\\N")

_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_lines(lines_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add the schema columns, `status` and `reason` to `lines_df` (`line`, `line_no`).

    Blank lines and headers are `SKIPPED`. A line is `REJECTED` as 'bad_json' if it is not exactly
    one JSON object, as 'bad_value' if a field is invalid for its type, and as 'field_count' if it
    has too few or too many tabs. The schema columns are null unless the line is `ACCEPTED`.
    Also supports streaming DataFrames.
    """
    is_skipped = F.ltrim("line") == ""
    if spec.file_format == "json":
        fields, values, reason = _build_json_parser(spec.columns)
    else:
        fields, values, reason = _build_tsv_parser(spec.columns)
        is_skipped |= F.col("line_no").eqNullSafe(1)
    parsed_df = evaluate_once(lines_df, "_fields", fields)
    validated_df = evaluate_once(parsed_df, "reason", F.when(~is_skipped, reason))
    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    return validated_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        "reason",
        *(F.when(is_accepted, value).alias(name) for name, value in values.items()),
    )


def parse_feed(feed_lines: DataFrame, source: str) -> DataFrame:
    """Filter a multi-source feed to `source` and parse it with `parse_lines`."""
    return parse_lines(feed_lines.filter(F.col("source") == source), STAGING[source])


def clear_non_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Set the raw `line` to null unless it was rejected, to avoid storing the text twice."""
    return parsed.withColumn("line", F.when(F.col("status") == REJECTED, F.col("line")))


def accepted(parsed: DataFrame, spec: SourceSpec, *carried: str) -> DataFrame:
    """Return the accepted records, including any pass-through columns named in `carried`."""
    return parsed.filter(F.col("status") == ACCEPTED).select(*spec.columns, *carried)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    rejected_df = parsed.filter(F.col("status") == REJECTED)
    return rejected_df.select("file_name", "line_no", "line", "reason")


class _RecordParser(NamedTuple):
    """Line parsing expressions. `values` and `fault` read the result of `fields` from `_fields`."""

    fields: Column
    values: dict[str, Column]
    fault: Column


def _build_tsv_parser(columns: dict[str, str]) -> _RecordParser:
    """Build a parser that maps fields by position. Quotes and backslashes are read literally."""
    values, checks = {}, [F.lit(True)]
    for index, (name, data_type) in enumerate(columns.items()):
        field = F.get("_fields", index)
        values[name] = text = F.when(~field.isin(*TSV_NULLS), field)
        if data_type != "string":
            values[name] = text.try_cast(data_type)
            checks.append(values[name].isNotNull() | text.isNull())
    count_mismatch = F.size("_fields") != len(columns)
    reason = F.when(count_mismatch, "field_count").when(
        ~reduce(and_, checks), "bad_value"
    )
    return _RecordParser(F.split("line", "\t"), values, reason)


def _build_json_parser(columns: dict[str, str]) -> _RecordParser:
    """Build a parser that maps fields by name. Strings accept any value; other types must match."""
    schema = {
        name: "string" if data_type == "string" else "variant"
        for name, data_type in columns.items()
    }
    fields = F.col("_fields")
    values, checks = {}, [fields[INTACT_COLUMN]]
    for name, data_type in columns.items():
        values[name] = field = fields[name]
        if data_type != "string":
            values[name] = _cast_json_value(field, data_type)
            checks.append(values[name].isNotNull() | _is_missing(field, data_type))
    reason = F.when(fields.isNull(), "bad_json").when(
        ~reduce(and_, checks), "bad_value"
    )
    return _RecordParser(json_struct(F.col("line"), schema), values, reason)


def _cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON value to `data_type`, returning null on a type mismatch or out-of-range value."""
    actual_type = F.schema_of_variant(value)
    if data_type in ("date", "timestamp_ntz"):
        is_compatible = F.try_variant_get(value, "$", "string").rlike(_DATE)
    elif data_type in ("int", "bigint"):
        is_compatible = actual_type == "BIGINT"
    elif data_type == "boolean":
        is_compatible = actual_type == "BOOLEAN"
    elif data_type == "double" or data_type.startswith("decimal"):
        is_compatible = ~actual_type.isin("STRING", "BOOLEAN")
    else:
        raise ValueError(f"JSON fields cannot be loaded as {data_type}")
    return F.when(is_compatible, F.try_variant_get(value, "$", data_type))


def _is_missing(value: Column, data_type: str) -> Column:
    is_null = value.isNull() | F.is_variant_null(value)
    if data_type in ("date", "timestamp_ntz"):
        return is_null | F.try_variant_get(value, "$", "string").eqNullSafe("")
    return is_null
