"""Definitions and field mappings for the three markets that fills come from."""

from collections.abc import Mapping
from dataclasses import dataclass

# Canonical fill field names, shared by all markets.
AMOUNT_FIELDS = ("price", "quantity", "fee", "exec_value", "closed_size")
FILL_FIELDS = (
    "fill_id",
    "order_id",
    "instrument",
    "side",
    "exec_type",
    "cross_seq",
    *AMOUNT_FIELDS,
    "fill_ts",
)


@dataclass(frozen=True)
class Market:
    """One contract type at one venue.

    ``feed`` names both the polled feed and the history table of its fills, and ``fields`` are the
    fields of such a fill. ``instrument`` to ``time`` name the field that carries each meaning.
    """

    contract_type: str
    exchange: str
    state_prefix: str
    feed: str
    fields: tuple[str, ...]
    instrument: str
    price: str
    quantity: str
    fee: str
    time: str
    coin_suffix: str
    buy: str
    sell: str

    @property
    def is_derivative(self) -> bool:
        return self.contract_type != "spot"

    @property
    def field_of(self) -> dict[str, str]:
        """Mapping from canonical to source field name, for the ``FILL_FIELDS`` this market provides."""
        return {
            **{name: name for name in FILL_FIELDS if name in self.fields},
            "instrument": self.instrument,
            "price": self.price,
            "quantity": self.quantity,
            "fee": self.fee,
            "fill_ts": self.time,
        }

    @property
    def amounts(self) -> tuple[str, ...]:
        """Source names of this market's amount fields."""
        return tuple(
            self.field_of[name] for name in AMOUNT_FIELDS if name in self.field_of
        )


_DERIVATIVE_FIELDS = (
    "fill_id",
    "order_id",
    "symbol",
    "side",
    "exec_type",
    "exec_price",
    "exec_qty",
    "exec_value",
    "exec_fee",
    "closed_size",
)

# Names, fields and sides use each venue's own spelling. Prefixes must match the keys in existing state.
INVERSE = Market(
    contract_type="inverse",
    exchange="Bybit",
    state_prefix="BYBIT_",
    feed="inverse_fills",
    fields=(*_DERIVATIVE_FIELDS, "cross_seq", "exec_time"),
    instrument="symbol",
    price="exec_price",
    quantity="exec_qty",
    fee="exec_fee",
    time="exec_time",
    coin_suffix="USD",
    buy="Buy",
    sell="Sell",
)

LINEAR = Market(
    contract_type="usdt_perp",
    exchange="Bybit",
    state_prefix="BYBIT_",
    feed="linear_fills",
    fields=(*_DERIVATIVE_FIELDS, "trade_time"),
    instrument="symbol",
    price="exec_price",
    quantity="exec_qty",
    fee="exec_fee",
    time="trade_time",
    coin_suffix="USDT",
    buy="Buy",
    sell="Sell",
)

SPOT = Market(
    contract_type="spot",
    exchange="Coinbase",
    state_prefix="CB_",
    feed="spot_fills",
    fields=(
        "fill_id",
        "order_id",
        "product_id",
        "side",
        "price",
        "size",
        "commission",
        "sequence_timestamp",
    ),
    instrument="product_id",
    price="price",
    quantity="size",
    fee="commission",
    time="sequence_timestamp",
    coin_suffix="-USD",
    buy="BUY",
    sell="SELL",
)

DERIVATIVES = (INVERSE, LINEAR)
MARKETS = (INVERSE, LINEAR, SPOT)
DERIVATIVE_TYPES = tuple(market.contract_type for market in DERIVATIVES)


def case_by_market(expressions: Mapping[Market, str]) -> str:
    """Build a SQL CASE on ``contract_type`` that selects each market's expression, or null for other markets."""
    cases = " ".join(
        f"WHEN '{market.contract_type}' THEN {sql}"
        for market, sql in expressions.items()
    )
    return f"CASE contract_type {cases} END"
