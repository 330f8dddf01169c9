"""Build entries for trades selected by the caller rather than detected by polling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.journal.entries import EntryLabels, entries
from fillbook.markets import SPOT
from fillbook.operators.rows import union_all
from fillbook.sources.tables import FillTables
from fillbook.trading.trades import filter_by_instruments, get_stored_trades


class TradeSelection(NamedTuple):
    """The trades of one contract type, in all ``instruments`` unless some are named.

    Inverse trades are those of ``exec_type``, closing ones too; linear ones are the opening fills; and
    spot ones are the orders on ``side``. Text is compared exactly.
    """

    contract_type: str
    instruments: Sequence[str] | None = None
    exec_type: str = "Trade"
    side: str = SPOT.buy
    labels: EntryLabels = EntryLabels()


def build_selected_entries(
    fills: FillTables, selections: Sequence[TradeSelection]
) -> DataFrame:
    """Build one entry per trade in each selection, with a 1-based ``selection`` index. Selections may overlap."""
    markets = {market.contract_type: market for market in fills}
    if not selections or any(
        selection.contract_type not in markets for selection in selections
    ):
        raise ValueError(
            f"give at least one selection, each with a contract type out of {sorted(markets)}"
        )

    def build_entries(index: int, selection: TradeSelection) -> DataFrame:
        market = markets[selection.contract_type]
        filtered_fills = {
            market: filter_by_instruments(fills[market], market, selection.instruments)
        }
        trades = selection.labels.added_to(
            get_stored_trades(filtered_fills, selection.exec_type, selection.side)
        )
        return entries(trades).withColumn("selection", F.lit(index))

    return union_all(
        build_entries(index, selection) for index, selection in enumerate(selections, 1)
    )
