"""Column expressions for embedding rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 100


def _not_finite(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def vector_problem(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """NULL for a usable vector, else the first failing check: null, length, not_finite."""
    return (
        F.when(vector.isNull(), F.lit("null"))
        .when(F.size(vector) != dimensions, F.lit("length"))
        .when(F.exists(vector, _not_finite), F.lit("not_finite"))
    )


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    return vector_problem(vector, dimensions).isNull()


def bit_string(values: Column) -> Column:
    """'1' where a projection is strictly positive, '0' elsewhere, as one string."""
    return F.array_join(F.transform(values, lambda x: F.when(x > 0, F.lit("1")).otherwise(F.lit("0"))), "")


def _with(value: Column, result) -> Column:
    """``result`` of ``value``, which is computed once; inside a lambda function it would be computed for every element."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def unit_vector(vector: Column) -> Column:
    """``vector`` scaled to Euclidean length 1; NULL when all its values are 0.

    Values are divided by the largest one first, so no square overflows or vanishes.
    """

    def to_unit(scaled: Column) -> Column:
        length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
        return _with(length, lambda n: F.transform(scaled, lambda x: x / n))

    largest = F.array_max(F.transform(vector, F.abs))
    return _with(largest, lambda m: F.when(m > 0, _with(F.transform(vector, lambda x: x / m), to_unit)))
