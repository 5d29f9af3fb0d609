"""Column expressions for embedding arrays. For bulk comparisons, use `fleetlake.operators.vector_search`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column, first_matching_label

DIMENSIONS = 384


def embedding_status(embedding: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    """Classify as 'missing', 'wrong_size', 'degenerate' (a null or non-finite element, or all zeros) or 'usable'."""
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    # array_contains returns null instead of false when the array contains a null.
    has_nan_or_null = ~F.array_contains(
        embedding, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    failure_conditions = {
        "missing": as_column(embedding).isNull(),
        "wrong_size": F.size(embedding) != dimensions,
        "degenerate": has_nan_or_null | max_abs.isin(0.0, float("inf")),
    }
    return first_matching_label(failure_conditions, "usable")


def is_usable(embedding: ColumnOrName) -> Column:
    return embedding_status(embedding) == "usable"


def vector_key(embedding: ColumnOrName) -> Column:
    """Return a short hash key for a vector. Two hashes make collisions negligible even across billions of vectors."""
    return F.concat_ws(
        ":", F.xxhash64(embedding), F.xxhash64(F.lit("second"), embedding)
    )


def resize_vector(vector: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    """Truncate or zero-pad a vector to exactly `dimensions` elements."""
    return F.slice(
        F.concat(vector, F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions
    )


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a vector to unit length. Return null for a zero vector."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.when(
            sum_squares > 0, F.transform(vector, lambda x: x / F.sqrt(sum_squares))
        ),
    )


def inner_product(first: ColumnOrName, second: ColumnOrName) -> Column:
    products = F.zip_with(first, second, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute cosine similarity in double precision. Return null if either input is a zero vector."""
    norm_product = F.sqrt(inner_product(first, first) * inner_product(second, second))
    return F.try_divide(inner_product(first, second), norm_product)
