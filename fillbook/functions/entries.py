"""Column expressions that format trade values for journal entries."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillbook.functions.values import to_column, from_product_sum
from fillbook.markets import MARKETS, Market


def _lookup_market_attribute(
    contract_type: Column | str, get_attribute: Callable[[Market], str]
) -> Column:
    map_args = [
        F.lit(item)
        for market in MARKETS
        for item in (market.contract_type, get_attribute(market))
    ]
    return F.try_element_at(F.create_map(*map_args), to_column(contract_type))


def exchange_name(contract_type: Column | str) -> Column:
    """The venue that trades a contract type."""
    return _lookup_market_attribute(contract_type, lambda market: market.exchange)


def state_key(contract_type: Column | str, instrument: Column | str) -> Column:
    """Build the state key for an account's last logged trade in an instrument."""
    return F.concat(
        _lookup_market_attribute(contract_type, lambda market: market.state_prefix),
        instrument,
    )


def side_label(contract_type: Column | str, side: Column | str) -> Column:
    """Return ``Long`` if ``side`` exactly matches the venue's buy value, otherwise ``Short`` (including for null)."""
    return F.when(
        to_column(side)
        == _lookup_market_attribute(contract_type, lambda market: market.buy),
        "Long",
    ).otherwise("Short")


def entry_price(price: Column | str) -> Column:
    """Round a decimal price to the eight places that venues quote, then half-even to five places."""
    return F.bround(F.round(price, 8), 5).cast("double")


def mean_entry_price(
    weighted_price_sum: Column | str, total_weight: Column | str
) -> Column:
    """Return the :func:`entry_price` of a weighted mean. Uses decimal division, as a double may miss a rounding tie."""
    return from_product_sum(
        weighted_price_sum, lambda total: entry_price(F.try_divide(total, total_weight))
    )
