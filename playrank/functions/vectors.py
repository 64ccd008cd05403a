"""Array-of-float vector expressions evaluated inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long float arrays, accumulated in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def is_zero_vector(v: Column) -> Column:
    """True when every value is 0 (negative zero included)."""
    return F.forall(v, lambda x: x == F.lit(0.0))
