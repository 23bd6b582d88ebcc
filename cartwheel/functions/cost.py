"""Line cost rules.

Two rules exist for price times quantity.  ``line_cost`` is null only when an
input is null; ``line_cost_zero_as_null`` is also null when an input is 0.
Both widen to 64 bits before multiplying, so a product beyond the 32-bit range
is kept exactly instead of wrapping.  They are native column expressions, so
they stay inside whole-stage code generation; any ``(Column, Column) -> Column``
(a Python UDF included) can be passed where a cost rule is expected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def line_cost(price: Column, quantity: Column) -> Column:
    """Price times quantity as bigint; null if either is null."""
    return price.cast("bigint") * quantity.cast("bigint")


def line_cost_zero_as_null(price: Column, quantity: Column) -> Column:
    """Price times quantity as bigint; null if either is null or 0."""
    return F.when((price != 0) & (quantity != 0), line_cost(price, quantity))


def overflows_int32(value: Column) -> Column:
    return (value > F.lit(INT32_MAX)) | (value < F.lit(INT32_MIN))


def wrap_int32(value: Column) -> Column:
    """The value 32-bit two's-complement arithmetic gives for a bigint."""
    unsigned = F.pmod(value, F.lit(2**32))
    return F.when(unsigned > F.lit(INT32_MAX), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")
