"""Number parsing and correctly rounded decimal division for monetary amounts."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from orderlake.errors import UnreadableNumberError

_UNREADABLE_NUMBER_PREFIX = "unreadable number in "
_OVERFLOW_ERROR_CLASS = "NUMERIC_VALUE_OUT_OF_RANGE"


def parse_number_or_fail(
    text: Column, number_type: DataType, field_name: str
) -> Column:
    """Cast a string to ``number_type``. Nulls pass through; any other unparseable value fails the job."""
    error_message = concat(
        lit(f"{_UNREADABLE_NUMBER_PREFIX}{field_name}: '"), text, lit("'")
    )
    return coalesce(
        text.try_cast(number_type), when(text.isNotNull(), raise_error(error_message))
    )


@contextmanager
def translate_number_errors() -> Iterator[None]:
    """Re-raise Spark failures caused by unparseable or overflowing numbers as ``UnreadableNumberError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if _UNREADABLE_NUMBER_PREFIX in line or _OVERFLOW_ERROR_CLASS in line:
                raise UnreadableNumberError(
                    line[max(line.find(_UNREADABLE_NUMBER_PREFIX), 0) :]
                ) from error
        raise


def rounded_quotient(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Return ``dividend / divisor`` rounded once, half away from zero, or null if the divisor is 0.

    Decimal division rounds to an intermediate scale first, so rounding its result would cause double rounding.
    """
    scale_factor = 10**result_type.scale
    abs_divisor = F.abs(when(divisor != 0, divisor))
    abs_unscaled = call_function(
        "div", F.abs(dividend) * (2 * scale_factor) + abs_divisor, abs_divisor * 2
    )
    unscaled = when((dividend < 0) != (divisor < 0), -abs_unscaled).otherwise(
        abs_unscaled
    )
    return (unscaled.cast(DecimalType(19, 0)) / scale_factor).cast(result_type)
