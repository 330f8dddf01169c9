"""Normalize fills from all markets to a common schema.

The market tables are unioned before parsing so that a single block of generated code parses them
all. An *execution* is a fill that changes a position: a buy or sell with a valid timestamp, a positive
price and quantity and, for derivatives, an execution type of ``Trade`` or ``Liquidation``.
"""

from collections.abc import Collection, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import PRODUCT_TYPE, amount, epoch_time, iso_time
from fillbook.markets import (
    AMOUNT_FIELDS,
    FILL_FIELDS,
    INVERSE,
    MARKETS,
    SPOT,
    Market,
    case_by_market,
)
from fillbook.operators.rows import union_all, with_columns_evaluated_once
from fillbook.sources.tables import FillTables

FILL_KEY = ["contract_type", "account_id", "fill_id"]
FILL_VALUE_COLUMNS = ["instrument", "side", "price", "quantity", "fee", "fill_ts"]
INSTRUMENT_KEY = ["contract_type", "instrument"]
HOLDING_KEY = ["account_id", *INSTRUMENT_KEY]
# Sort keys for fills in a market: within one account, and across all accounts.
ACCOUNT_FILL_ORDER = ["fill_ts", "fill_id"]
FILL_ORDER = [*ACCOUNT_FILL_ORDER, "account_id"]

IS_INVERSE = f"contract_type = '{INVERSE.contract_type}'"
IS_SPOT = f"contract_type = '{SPOT.contract_type}'"

IS_BUY = case_by_market({market: f"side = '{market.buy}'" for market in MARKETS})
_IS_SELL = case_by_market({market: f"side = '{market.sell}'" for market in MARKETS})
_COIN_SUFFIX = case_by_market({market: f"'{market.coin_suffix}'" for market in MARKETS})

IS_EXECUTION = f"""
    ({IS_BUY} OR {_IS_SELL}) AND ({IS_SPOT} OR exec_type IN ('Trade', 'Liquidation'))
    AND fill_ts IS NOT NULL AND price > 0 AND quantity > 0
"""

# Execution flags are smaller than the strings they replace, so they are computed before the shuffle.
_FLAG_EXPRS = {
    "is_buy": IS_BUY,
    "liquidation": "exec_type <=> 'Liquidation'",
    "opening": f"if({IS_SPOT}, {IS_BUY}, closed_size <=> 0)",
}
# Derived from parsed fills after the shuffle. An inverse contract is worth one dollar, and its fee is in coins.
DERIVED_COLUMN_EXPRS = {
    "coin": f"left(instrument, length(instrument) - if(endswith(instrument, {_COIN_SUFFIX}), length({_COIN_SUFFIX}), 0))",
    "signed_quantity": "if(is_buy, quantity, -quantity)",
    "dollar_value": f"CAST(if({IS_INVERSE}, quantity, price * quantity) AS {PRODUCT_TYPE})",
    "dollar_fee": f"CAST(if({IS_INVERSE}, fee * price, fee) AS {PRODUCT_TYPE})",
}
_DERIVED_COLUMN_DEPENDENCIES = {
    "coin": ["instrument"],
    "signed_quantity": ["is_buy", "quantity"],
    "dollar_value": ["price", "quantity"],
    "dollar_fee": ["price", "fee"],
}


class Ledger(NamedTuple):
    """Ledger rows: executions that are already parsed and deduplicated, so they need no shuffle."""

    rows: DataFrame


ExecutionSource = FillTables | Ledger


def union_raw_fills(fills: FillTables, *extra_columns: str) -> DataFrame:
    """Union the stored fills, selecting raw ``FILL_FIELDS`` and ``extra_columns``. Fields a market lacks are null."""

    def normalize_columns(market: Market) -> DataFrame:
        fields = (
            f"{market.field_of.get(name, 'string(NULL)')} AS {name}"
            for name in FILL_FIELDS
        )
        contract_type = f"'{market.contract_type}' AS contract_type"
        return fills[market].selectExpr(
            contract_type, "account_id", *fields, "landed_ts", *extra_columns
        )

    return union_all(map(normalize_columns, fills))


def parse_fills(
    raw_fills: DataFrame, required_columns: Collection[str] = FILL_FIELDS
) -> DataFrame:
    """Parse each amount and ``fill_ts`` if it is in ``required_columns``, otherwise drop it. Unparsable values become null."""
    parse_exprs = _build_parse_exprs()
    unused_columns = [name for name in parse_exprs if name not in required_columns]
    return with_columns_evaluated_once(
        raw_fills.drop(*unused_columns),
        **{
            name: expr for name, expr in parse_exprs.items() if name in required_columns
        },
    )


def with_unparsed_amounts(raw_fills: DataFrame) -> DataFrame:
    """Add an ``unparsed`` array with a ``field=text`` entry per unparsable amount, using the venue's field names."""

    def format_if_unparsable(name: str) -> Column:
        field = case_by_market(
            {
                market: f"'{market.field_of[name]}='"
                for market in MARKETS
                if name in market.field_of
            }
        )
        return F.when(amount(name).isNull(), F.concat(F.expr(field), name))

    return raw_fills.withColumn(
        "unparsed",
        F.sort_array(
            F.array_compact(F.array(*map(format_if_unparsable, AMOUNT_FIELDS)))
        ),
    )


def deduplicate_fills(raw_fills: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given columns of the stored fills, parsed and deduplicated."""
    return parse_fills(raw_fills, columns).select(*FILL_KEY, *columns).distinct()


def executions(fills: ExecutionSource, *columns: str) -> DataFrame:
    """Return the key and the given columns of every execution, deduplicated.

    Supported columns are ``order_id``, ``instrument``, ``price``, ``quantity``, ``fee``, ``closed_size``,
    ``fill_ts``, the flags ``is_buy``, ``liquidation`` and ``opening`` (a spot buy, or a derivative fill
    that closes nothing) and those in ``DERIVED_COLUMN_EXPRS``. Only the required columns are parsed and shuffled.
    """
    inputs = _select_execution_inputs(fills, columns)
    return _derive_columns(
        inputs if isinstance(fills, Ledger) else inputs.distinct(), columns
    )


def executions_with_copies(fills: ExecutionSource, *columns: str) -> DataFrame:
    """Return :func:`executions` without the deduplication shuffle, for streams and duplicate-insensitive queries."""
    return _derive_columns(_select_execution_inputs(fills, columns), columns)


@cache
def _build_parse_exprs() -> dict[str, Column]:
    timestamp = F.when(F.expr(IS_SPOT), iso_time("fill_ts")).otherwise(
        epoch_time("fill_ts")
    )
    return {**{name: amount(name) for name in AMOUNT_FIELDS}, "fill_ts": timestamp}


def _select_execution_inputs(
    fills: ExecutionSource, columns: Sequence[str]
) -> DataFrame:
    input_columns = list(
        dict.fromkeys(
            dependency
            for name in columns
            for dependency in _DERIVED_COLUMN_DEPENDENCIES.get(name, [name])
        )
    )
    if isinstance(fills, Ledger):
        return fills.rows.withColumn("is_buy", F.expr("side = 'buy'")).select(
            *FILL_KEY, *input_columns
        )
    required_columns = [
        "price",
        "quantity",
        "fill_ts",
        *("closed_size" if name == "opening" else name for name in input_columns),
    ]
    return (
        parse_fills(union_raw_fills(fills), required_columns)
        .filter(IS_EXECUTION)
        .selectExpr(
            *FILL_KEY,
            *(
                f"{_FLAG_EXPRS[name]} AS {name}" if name in _FLAG_EXPRS else name
                for name in input_columns
            ),
        )
    )


def _derive_columns(inputs: DataFrame, columns: Sequence[str]) -> DataFrame:
    select_exprs = (
        (
            f"{DERIVED_COLUMN_EXPRS[name]} AS {name}"
            if name in DERIVED_COLUMN_EXPRS
            else name
        )
        for name in columns
    )
    return inputs.selectExpr(*FILL_KEY, *select_exprs)
