"""Safe arithmetic: undefined results are null rather than NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, signum, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is undefined or not finite."""
    return finite_or_null(try_divide(numerator, denominator))


def arith_return(close: Column | str, prev_close: Column | str) -> Column:
    """Compute the arithmetic return, ``close / prev_close - 1``."""
    return safe_divide(close, prev_close) - 1


def log_return(close: Column | str, prev_close: Column | str) -> Column:
    """Compute the log return, ``ln(close / prev_close)``; null unless the ratio is positive."""
    return ln(safe_divide(close, prev_close))


def same_sign(left: Column | str, right: Column | str) -> Column:
    """Check whether the values are both positive, both negative or both zero."""
    return signum(left) == signum(right)
