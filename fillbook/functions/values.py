"""Parsing and exact arithmetic for the amounts and timestamps that venues send as strings.

Unparseable values become null regardless of ANSI mode. Amounts are decimals so that totals
do not depend on partitioning: floating-point error would look like a changed trade.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,8)"
TOTAL_TYPE = "decimal(28,8)"
# One digit below Spark's maximum precision, so adding or subtracting two products preserves the scale of 16.
PRODUCT_TYPE = "decimal(37,16)"

# Spark's casts are more lenient than the venues' formats, so validate the text before casting.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?0*[0-9]{1,3})? *\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z\z"
# Zeros in scientific notation whose exponent a cast would reject, or spend minutes expanding.
_SCIENTIFIC_ZERO_PATTERN = r"\A *[+-]?(?:0+(?:\.0+)?[eE][+-]?[0-9]+|[0-9]+(?:\.[0-9]+)?[eE]-0*[1-9][0-9]{3,}) *\z"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Columns unchanged."""
    return F.col(value) if isinstance(value, str) else value


def amount(text: Column | str) -> Column:
    """Parse a decimal with magnitude below 10^10, rounding half-up to eight decimal places."""
    text = to_column(text)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_SCIENTIFIC_ZERO_PATTERN), F.lit(0).cast(AMOUNT_TYPE)),
    )


def epoch_time(text: Column | str) -> Column:
    """Parse non-negative epoch seconds, truncating to microseconds. Epoch milliseconds overflow to null."""
    micros = F.floor(amount(text) * 1_000_000).cast("bigint")
    return F.timestamp_micros(F.nullif(F.greatest(micros, F.lit(-1)), F.lit(-1)))


def iso_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` timestamp, truncating to microseconds."""
    text = to_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact values as doubles, returning null on division by zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def product_sum(product: Column | str) -> Column:
    """Aggregate function: return an overflow-safe sum of products of two amounts, as a struct.

    The ``exact`` field is null from 10^22 upward. At that magnitude ``coarse``, the sum at scale 6, is sufficient.
    """
    product = to_column(product)
    return F.struct(
        F.try_sum(product).alias("exact"),
        F.sum(product.cast("decimal(28,6)")).alias("coarse"),
    )


def from_product_sum(
    total: Column | str, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the ``exact`` field of a :func:`product_sum`, falling back to ``coarse``."""
    return F.coalesce(
        transform(to_column(total)["exact"]), transform(to_column(total)["coarse"])
    )


def mean_price(price: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the weighted mean as a double, ignoring rows with a null weight."""
    return from_product_sum(
        product_sum(to_column(price) * to_column(weight)),
        lambda total: ratio(total, F.sum(weight)),
    )


def total_times_price(total: Column | str, price: Column | str) -> Column:
    """Return the exact product of a total quantity and a price.

    Direct multiplication needs more than 38 digits, so Spark would reduce the scale. Multiplying
    the integer and fractional parts separately stays within the limit.
    """
    total, price = to_column(total), to_column(price)
    fractional_part = (total % 1).cast("decimal(8,8)")
    integer_part = (total - fractional_part).cast("decimal(19,0)")
    return ((integer_part * price).cast(PRODUCT_TYPE) + fractional_part * price).cast(
        PRODUCT_TYPE
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
