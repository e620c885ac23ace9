"""Parse JSON payloads into typed, validated records using only built-in expressions.

``from_json`` returns any JSON value as text, which loses the difference between ``5`` and ``"5"``, and the variant
type rejects objects with duplicate keys. Every string in a payload is therefore prefixed with a one-character marker
before parsing, so a value is a JSON string if and only if its text starts with that marker. Fractional field values,
which the parser would round to a double, are passed through as strings with a different marker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.functions.reshaping import count_true, non_null_array
from propense.rules import INTEGER, NUMBER, STRING, ColumnRule

MALFORMED = "malformed"

_STRING_MARKER = "~"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+"?)'
_FRACTION_MARKER = "#"
_FRACTION = r"-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_FRACTION = (
    rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_FRACTION}))*+:\s*+)({_FRACTION})'
)
_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"\A\s*+([+-]?+\d++)(?:\.0++)?+\s*+\z"

# Appended to each payload as the last element. It has no marker, so it only appears if the entire payload parsed.
_END_SENTINEL = "end"


def parse_records(
    requests: DataFrame,
    rules: Sequence[ColumnRule],
    keep_columns: Sequence[str],
    payload_column: str = "payload",
) -> DataFrame:
    """Return (``keep_columns``, record_no, one column per rule, errors, record_text) for each record in each payload.

    A valid JSON array yields one record per element; any other payload, including null, is record 1. ``errors`` is
    ``malformed`` for non-objects, empty for a valid record, and otherwise lists ``name:missing``, ``name:type`` and
    ``name:range``. Invalid fields are null, unknown fields are ignored, and duplicate keys resolve to the last value.
    Integers may be written as ``35``, ``35.0`` or ``"35"``.

    Materialize the result before filtering it: predicate pushdown into these expressions would repeat the parsing.
    """
    record = F.col("record")
    raw_values = [F.col("texts")[_STRING_MARKER + rule.name] for rule in rules]
    string_schema = ", ".join(f"`{_STRING_MARKER}{rule.name}` string" for rule in rules)
    parsed_df = _explode_payloads(requests, keep_columns, payload_column).withColumn(
        "texts",
        F.when(
            record.startswith("{"),
            F.from_json(record, string_schema, _STRICT_JSON_OPTIONS),
        ),
    )

    # A missing field and a JSON null both parse as null, so extract the keys of the few records that have either.
    derived_columns = {
        "names": F.when(
            count_true(text.isNull() for text in raw_values) > 0,
            F.json_object_keys(record),
        )
    }
    fields, field_errors = [], []
    for index, (rule, text) in enumerate(zip(rules, raw_values)):
        derived_columns[f"value_{index}"] = _DECODERS[rule.data_type](text)
        value = F.col(f"value_{index}")
        fields.append(F.when(~rule.out_of_range(value), value).alias(rule.name))
        field_errors.append(
            F.when(
                ~F.array_contains("names", _STRING_MARKER + rule.name),
                f"{rule.name}:missing",
            )
            .when(value.isNull(), f"{rule.name}:type")
            .when(rule.out_of_range(value), f"{rule.name}:range")
        )
    # Avoid concat_ws here: codegen would fuse all these steps into one method that is too long for the JVM to compile.
    errors = F.when(F.col("texts").isNull(), MALFORMED).otherwise(
        F.array_join(non_null_array(field_errors), ",")
    )
    return parsed_df.withColumns(derived_columns).select(
        *keep_columns, "record_no", *fields, errors.alias("errors"), "record_text"
    )


def _explode_payloads(
    requests: DataFrame, keep_columns: Sequence[str], payload_column: str
) -> DataFrame:
    """Explode payloads into (``keep_columns``, record_no, record, record_text) rows.

    ``record`` is the JSON with markers, or null if invalid, and ``record_text`` is the record as it was sent.
    """
    marked = F.col("marked")
    items = F.col("items")
    is_array = F.col("is_array")
    body = F.when(is_array, marked.substr(F.lit(2), F.length(marked) - 2)).otherwise(
        marked
    )
    array_with_sentinel = F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    is_valid = (F.try_element_at(items, F.lit(-1)) == _END_SENTINEL) & (
        is_array | (F.size(items) == 2)
    )
    records = (
        F.when(is_valid, F.slice(items, 1, F.size(items) - 1))
        .when(marked.rlike(rf"\A\[[{_WHITESPACE}]*+\]\z"), F.array())
        .otherwise(F.array(F.lit(None)))
    )
    trimmed = F.btrim(payload_column, F.lit(_WHITESPACE))
    strings_marked = F.regexp_replace(
        trimmed, f'"{_STRING_BODY}', f'"{_STRING_MARKER}$1'
    )
    exploded_df = (
        requests.withColumn(
            "marked",
            F.regexp_replace(
                strings_marked, _UP_TO_FRACTION, f'$1"{_FRACTION_MARKER}$2"'
            ),
        )
        .withColumn("is_array", marked.startswith("[") & marked.endswith("]"))
        .withColumn(
            "items",
            F.from_json(array_with_sentinel, "array<string>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "whole_text",
            F.when(is_array & is_valid, None).otherwise(F.col(payload_column)),
        )
        .select(
            *keep_columns, "whole_text", F.posexplode(records).alias("place", "record")
        )
    )
    return exploded_df.select(
        *keep_columns,
        (F.col("place") + 1).alias("record_no"),
        "record",
        F.coalesce("whole_text", _strip_markers(F.col("record"))).alias("record_text"),
    )


def _strip_markers(text: Column) -> Column:
    """Remove the string and fraction markers to restore plain JSON."""
    quoted = F.btrim(F.to_json(F.array(_decode_string(text))), F.lit("[]"))
    fractions_restored = F.regexp_replace(
        text, f'(?<=:)"{_FRACTION_MARKER}({_FRACTION})"', "$1"
    )
    return F.when(text.startswith(_STRING_MARKER), quoted).otherwise(
        F.regexp_replace(fractions_restored, f'"{_STRING_MARKER}{_STRING_BODY}', '"$1')
    )


def _decode_string(text: Column) -> Column:
    return F.when(text.startswith(_STRING_MARKER), F.substr(text, F.lit(2)))


def _decode_integer(text: Column) -> Column:
    from_string = F.regexp_extract(
        F.substr(text, F.lit(2)), _INTEGER_PATTERN, 1
    ).try_cast("bigint")
    from_fraction = F.when(
        text.startswith(_FRACTION_MARKER), _parse_if_integral(F.substr(text, F.lit(2)))
    )
    return F.when(text.startswith(_STRING_MARKER), from_string).otherwise(
        F.coalesce(text.try_cast("bigint"), from_fraction)
    )


def _parse_if_integral(number: Column) -> Column:
    """Parse a JSON number as a bigint if it is integral, else return null. Checks the digits to avoid rounding."""
    significant_digits = F.length(
        F.rtrim(F.regexp_replace(number, r"[-.]|[eE].*", ""), F.lit("0"))
    )
    exponent = F.coalesce(
        F.regexp_extract(number, r"[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    is_integral = (
        significant_digits <= F.length(F.regexp_extract(number, r"\d+", 0)) + exponent
    )
    is_in_range = F.abs(number.try_cast("double")) < 1e19
    return F.when(significant_digits == 0, 0).when(
        is_integral & is_in_range, number.try_cast("decimal(38,0)").try_cast("bigint")
    )


def _decode_finite_number(text: Column) -> Column:
    number = F.coalesce(
        _decode_string(text), F.ltrim(text, F.lit(_FRACTION_MARKER))
    ).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


_DECODERS = {
    INTEGER: _decode_integer,
    NUMBER: _decode_finite_number,
    STRING: _decode_string,
}
