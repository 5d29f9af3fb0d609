"""Format and parse the vector literals used by vector databases, e.g. '[0.120000,-0.004000]'."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column, is_finite

# A float32 has a 24-bit significand, so values at or above this power of two are always integers.
_WHOLE_FROM_BITS = 25
_LARGEST_EXPONENT = 128
_NUMBER_PATTERN = r"\A\s*+[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\s*+\z"


def _format_large_float(magnitude: Column) -> Column:
    """Format a large float exactly. It can exceed decimal precision by one digit, so the last is computed separately."""
    exponent = F.floor(F.log2(magnitude)).cast("int") - (_WHOLE_FROM_BITS - 1)
    significand = (magnitude / F.pow(F.lit(2.0), exponent)).cast("bigint")
    powers = [
        {"tens": 2**bits // 10, "ones": 2**bits % 10}
        for bits in range(_LARGEST_EXPONENT - _WHOLE_FROM_BITS + 2)
    ]
    power = F.get(
        F.from_json(
            F.lit(json.dumps(powers)), "array<struct<tens decimal(31,0), ones int>>"
        ),
        exponent,
    )
    ones = significand * power.ones
    return F.concat(
        (significand * power.tens + F.floor(ones / 10)).cast("string"),
        (ones % 10).cast("string"),
    )


def _format_six_decimals(value: Column) -> Column:
    magnitude = F.abs(value.cast("double"))
    # Multiplying a float32 by 1e6 is exact in double precision, so the stored value is rounded only once.
    small = F.rint(magnitude * 1e6).cast("bigint").cast("decimal(18,0)") * F.expr(
        "0.000001BD"
    )
    large = F.concat(_format_large_float(magnitude), F.lit(".000000"))
    digits = F.when(
        magnitude < 2.0**_WHOLE_FROM_BITS, small.cast("string")
    ).otherwise(large)
    # Check the sign of the reciprocal so that negative zero is detected too.
    return F.when(F.pow(value, -1) < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def to_literal(vector: ColumnOrName) -> Column:
    """Format a float array as a literal with exactly six decimal places, rounding half to even. Null stays null.

    Negative zero keeps its sign. Null and non-finite elements are written as NaN.
    """
    values = F.transform(
        vector,
        lambda value: F.when(is_finite(value), _format_six_decimals(value)).otherwise(
            "NaN"
        ),
    )
    return F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))


def from_literal(literal: ColumnOrName) -> Column:
    """Parse a vector literal into the nearest floats, allowing surrounding whitespace, exponents and any precision.

    Non-numeric elements become null and those that overflow become infinite. Text not enclosed in brackets yields null.
    """
    content = F.regexp_extract(literal, r"(?s)\A\s*+\[\s*+(.*)\]\s*+\z", 1)
    values = F.transform(
        F.split(content, ","),
        lambda value: F.when(value.rlike(_NUMBER_PATTERN), value.try_cast("float")),
    )
    is_bracketed = as_column(literal).rlike(r"(?s)\A\s*+\[.*\]\s*+\z")
    return F.when(is_bracketed, F.when(content == "", F.array()).otherwise(values))
