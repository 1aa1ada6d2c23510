"""Serialization for the wire format: one UTF-8 JSON object per position record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    explode,
    from_json,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)

from linkpace.schemas import POSITION_FIELDS, POSITION_TYPES, position_schema

_DOUBLE_FIELDS = [
    field for field, data_type in POSITION_TYPES.items() if data_type == "double"
]

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Each match skips complete strings to reach the next number, or the next string value (not a key).
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9NI-])*+)(-?[0-9][0-9.eE+-]*|NaN|-?Infinity)'
)
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}\s*+:|[^"])*+){_JSON_STRING_PATTERN}'
)

# Spark's parser also accepts INF, -INF, +INF and +Infinity as numbers.
_NO_NONSTANDARD_INFINITY_PATTERN = rf'^(?:{_JSON_STRING_PATTERN}|(?!INF|\+I)[^"])*+\z'

_PARSER_OPTIONS = {"allowSingleQuotes": "false"}


def decode_payload(column: str = "value") -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))


def with_json_object(df: DataFrame, text: Column, data_type: str) -> DataFrame:
    """Parse `text` as `data_type` into a `record` column, which is null unless `text` is exactly one JSON object.

    `data_type` must be a map of strings, or a struct with a string field named `_seal`.

    `from_json` ignores anything after the first object. To detect trailing content without a second parse, the
    text is wrapped in an array, followed by a sentinel, and must parse to exactly two elements. The sentinel
    holds a hash of the text, so the input cannot forge it.
    """
    checksum = xxhash64("_text").cast("string")
    wrapped_json = concat(lit("["), "_text", lit(',{"_seal":'), checksum, lit("}]"))
    parsed = from_json(wrapped_json, f"array<{data_type}>", _PARSER_OPTIONS)
    needs_inf_check = contains("_text", lit("INF")) | contains("_text", lit("+I"))
    has_sentinel = (size("_pair") == 2) & (get("_pair", 1)["_seal"] == checksum)
    is_valid = has_sentinel & (
        ~needs_inf_check | col("_text").rlike(_NO_NONSTANDARD_INFINITY_PATTERN)
    )
    return (
        df.withColumn("_text", text)
        .withColumn("_pair", _prevent_inlining(parsed))
        .withColumn("record", _prevent_inlining(when(is_valid, get("_pair", 0))))
        .drop("_text", "_pair")
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so the optimizer does not inline it into every filter and projection that references it."""
    return explode(array(expr))


def parse_positions(
    messages_df: DataFrame, fields: tuple[str, ...] = POSITION_FIELDS
) -> DataFrame:
    """Parse each message's `value` into a `record` struct of `fields`, or null if the payload is malformed.

    Spark's parser coerces a quoted "NaN" to a number and reformats numbers found in string fields. The few
    records that may be affected by either are reparsed in strict mode.
    """
    parsed_df = with_json_object(
        messages_df,
        decode_payload(),
        f"struct<{position_schema(fields)}, _seal string>",
    )
    checks = {
        "double": "abs({0}) >= double('inf')",
        "string": "contains({0}, '.') OR contains({0}, '\"') OR {0} = '0'",
        "int": "false",
    }
    needs_reparse = F.expr(
        " OR ".join(
            checks[POSITION_TYPES[field]].format(f"record.{field}") for field in fields
        )
    )
    record = when(needs_reparse, _parse_strict(fields)).otherwise(
        col("record").dropFields("_seal")
    )
    return parsed_df.withColumn("record", _prevent_inlining(record))


def _parse_strict(fields: tuple[str, ...]) -> Column:
    """Avoid coercion by parsing numeric fields with strings nulled out, and string fields with numbers quoted."""
    text, values = col("value").cast("string"), []
    numbers, strings = (
        from_json(
            regexp_replace(text, pattern, replacement),
            position_schema(fields),
            _PARSER_OPTIONS,
        )
        for pattern, replacement in (
            (_NEXT_STRING_VALUE_PATTERN, "$1null"),
            (_NEXT_NUMBER_PATTERN, '$1"$2"'),
        )
    )
    for field in fields:
        parsed = col("record")[field]
        if POSITION_TYPES[field] == "string":
            values.append(
                when(parsed.startswith("{") | parsed.startswith("["), parsed).otherwise(
                    strings[field]
                )
            )
        else:
            values.append(numbers[field])
    return struct(*[value.alias(field) for value, field in zip(values, fields)])


def flatten_record(parsed_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand `record` into one column per field, followed by the columns in `keep`."""
    return parsed_df.select("record.*", *keep)


def decode_positions(
    messages_df: DataFrame,
    fields: tuple[str, ...] = POSITION_FIELDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode each message in a batch or streaming DataFrame into a position record.

    No message is dropped. A malformed payload produces an all-null record, while a missing or mistyped field
    nulls only that field. Fields not listed in `fields` are not converted.
    """
    return flatten_record(parse_positions(messages_df, fields), keep)


def to_json_line(fields: Sequence[str], double_fields: Sequence[str]) -> Column:
    """Serialize `fields` as a single-line JSON object, including nulls. The first must not be in `double_fields`.

    Spark quotes NaN and infinity. They are unquoted here so that every reader treats them as numbers.
    """
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    # Cannot match inside a string value, where every quote is escaped.
    non_finite_pattern = rf'(,"(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"'
    has_non_finite = greatest(*map(F.abs, double_fields)) >= float("inf")
    return when(
        has_non_finite, regexp_replace(text, non_finite_pattern, "$1$2")
    ).otherwise(text)


def encode_positions(positions_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Losslessly encode all nine fields of each record as a single-line JSON `value`."""
    return positions_df.select(
        to_json_line(POSITION_FIELDS, _DOUBLE_FIELDS).alias("value"), *keep
    )
