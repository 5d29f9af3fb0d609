"""Common column expression helpers."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_SUM = "decimal(20,2)"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. False for infinities and NaN (Spark sorts it above infinity); null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with a constant default."""
    return F.coalesce(value, F.lit(default))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def bisect_right(sorted_array: ColumnOrName, value: Column, max_size: int) -> Column:
    """Count the elements of an ascending array that are less than or equal to `value`, using binary search."""

    def bisect(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, offset + step - 1) <= value, offset + step
        ).otherwise(offset)

    return F.aggregate(
        F.lit([1 << bit for bit in range(max_size.bit_length(), -1, -1)]),
        F.lit(0),
        bisect,
    )


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the first label whose condition is true, or `default`. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[object, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def is_null_or_not_in(value: ColumnOrName, allowed: Iterable[object]) -> Column:
    """Check whether a value is null or not in `allowed`."""
    return ~fill_null(as_column(value).isin(*allowed), False)


def map_value(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up a value in a small constant mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]),
        as_column(value),
    )


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(*records: Column) -> Column:
    """Explode each input row into one row per record without rescanning the input."""
    return F.inline(F.array(*records))


def select_struct_fields(array_col: str, *fields: str) -> Column:
    """Select fields from an array of structs. Unlike selecting after `inline`, this allows nested column pruning."""
    return F.arrays_zip(*[F.col(array_col)[field].alias(field) for field in fields])
