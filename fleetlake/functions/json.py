"""Strict JSON parsing and nested containment checks. Parse once with `parse_document`, then extract fields by key."""

import json
import re
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from fleetlake.functions.columns import ColumnOrName, as_column, let, fill_null

# Matches a JSON number, or a JSON string containing only a plain decimal number.
_NUMBER_PATTERN = r'^(?:-?\d[\d.eE+-]*|"-?\d+(?:\.\d+)?")\z'
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_MAX_DECIMAL_PRECISION = 38
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_document(text: ColumnOrName, *keys: str) -> Column:
    """Parse the given top-level keys for the accessors below. Returns null unless the text is exactly one JSON object.

    For duplicate keys, the last value is used.

    Spark's parser stops after the first value, so the text is parsed twice: as a field value and as an array element.
    Any trailing content causes a syntax error in one of the two.
    """
    as_field = F.concat(F.lit('{"value":'), text, F.lit("}"))
    as_element = F.concat(F.lit("["), text, F.lit("]"))
    corrupt_record = F.from_json(
        as_field,
        "fault string",
        {**_STRICT_PARSE_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    ).fault
    schema = StructType([StructField(key, VariantType()) for key in keys])
    return F.when(
        corrupt_record.isNull(),
        F.get(F.from_json(as_element, ArrayType(schema), _STRICT_PARSE_OPTIONS), 0),
    )


def _field_to_json(document: ColumnOrName, key: str) -> Column:
    return F.to_json(as_column(document)[key])


def json_text(document: ColumnOrName, key: str) -> Column:
    """Return the value at `key` cast to a string, or null if it is missing or null."""
    return as_column(document)[key].cast("string")


def json_string(document: ColumnOrName, key: str) -> Column:
    """Return the value at `key` if it is a JSON string, otherwise null."""
    return let(
        as_column(document)[key],
        lambda value: F.when(F.to_json(value).startswith('"'), value.cast("string")),
    )


def json_number(document: ColumnOrName, key: str) -> Column:
    """Return the value at `key` as a double if it is a number or quoted plain decimal like "-12.5", otherwise null."""
    return F.btrim(
        F.regexp_extract(_field_to_json(document, key), _NUMBER_PATTERN, 0), F.lit('"')
    ).try_cast("double")


def parse_pattern(text: str, label: str = "the pattern") -> object:
    """Parse a JSON pattern for `contains`, keeping numbers exact. Raises ValueError naming `label` if malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not a number")

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError as error:
        raise ValueError(f"{label} is not valid JSON: {error}") from None


def _get_field(value: Column, key: str) -> Column:
    if re.fullmatch(r"\w+", key, re.ASCII):
        return F.try_variant_get(value, f"$.{key}", "variant")
    # Not every key can be expressed as a JSON path, so fall back to a map lookup.
    return F.try_element_at(
        F.try_variant_get(value, "$", "map<string,variant>"), F.lit(key)
    )


def _equals_number(value: Column, number: Decimal) -> Column:
    # JSON strings keep their quotes, so only numbers cast successfully. Decimals distinguish values that doubles can't.
    text = F.to_json(value)
    scale = min(_MAX_DECIMAL_PRECISION - 1 - number.adjusted(), _MAX_DECIMAL_PRECISION)
    dtypes = (
        ["double", f"decimal({_MAX_DECIMAL_PRECISION},{scale})"]
        if scale >= 0
        else ["double"]
    )
    return reduce(
        and_,
        [
            text.try_cast(dtype).eqNullSafe(F.lit(str(number)).try_cast(dtype))
            for dtype in dtypes
        ],
    )


def _has_element(elements: Column, pattern: object) -> Column:
    return F.exists(elements, lambda element: contains(element, pattern))


def contains(value: Column, pattern: object) -> Column:
    """Check whether a VARIANT contains a pattern of plain Python values. Returns false or null if it does not.

    Objects match if every pattern key is present with a value that contains the pattern's value. Arrays match if every
    pattern element is contained in some array element, in any order. Scalars must be equal in type and value:
    2 equals 2.0 but not "2", and a missing key does not match null.

    The pattern compiles to one expression that accesses only the paths it names, so a search is a scan with no shuffle.
    """
    if isinstance(pattern, Mapping):
        conditions = [
            contains(_get_field(value, key), subpattern)
            for key, subpattern in pattern.items()
        ]
        return (
            reduce(and_, conditions)
            if conditions
            else F.try_variant_get(value, "$", "struct<any:variant>").isNotNull()
        )
    if isinstance(pattern, list):
        return let(
            F.try_variant_get(value, "$", "array<variant>"),
            lambda elements: reduce(
                and_,
                [_has_element(elements, subpattern) for subpattern in pattern],
                elements.isNotNull(),
            ),
        )
    if isinstance(pattern, str):
        return (value.try_cast("string") == pattern) & F.to_json(value).startswith('"')
    if pattern is None:
        return F.is_variant_null(value)
    if isinstance(pattern, bool):
        return F.to_json(value) == json.dumps(pattern)
    return _equals_number(value, Decimal(str(pattern)))


def json_contains(text: ColumnOrName, patterns: Mapping[str, object]) -> Column:
    """Check whether a JSON object matches every entry in `patterns` using `contains`. All keys are parsed together.

    Nested values with duplicate keys can match only if `spark.sql.variant.allowDuplicateKeys` is enabled.
    """
    if not patterns:
        return F.lit(True)
    # Name fields by position to distinguish keys that differ only in case.
    positional_schema = StructType(
        [StructField(f"value_{index}", VariantType()) for index in range(len(patterns))]
    )

    def matches_all(values: Column) -> Column:
        return reduce(
            and_,
            map(
                contains,
                [values[name] for name in positional_schema.names],
                patterns.values(),
            ),
        )

    return fill_null(
        let(parse_document(text, *patterns).cast(positional_schema), matches_all), False
    )


def json_object(*fields: ColumnOrName) -> Column:
    """Serialise the fields to compact JSON, preserving field order, nulls and microsecond precision."""
    return F.to_json(F.struct(*fields), _LOSSLESS_WRITE_OPTIONS)
