"""Exact reports on positions, PnL, costs and prices."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.analytics import (
    activity,
    cost_basis,
    performance,
    prices,
    reconciliation,
    trips,
    valuation,
)
from fillbook.analytics.copy_trading import find_copy_trading_groups
from fillbook.analytics.marks import compute_daily_portfolio_values
from fillbook.markets import DERIVATIVES, LINEAR, SPOT
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import read_current_pages, read_executions
from fillbook.sources.tables import read_fills, read_table

_POSITION_SCHEMA = "account_id bigint, contract_type string, symbol string"
_FILL = "contract_type string, account_id bigint, fill_id string"


def exit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one entry per closing derivative order, linked to the latest preceding opening fill."""
    return conform_to_schema(
        trips.exits(read_executions(spark, folder, DERIVATIVES)),
        f"""{_POSITION_SCHEMA}, order_id string, side string, closed_size double, exit_price double, exit_ts timestamp,
        liquidated boolean, entry_fill_id string, entry_ts timestamp, entry_price double""",
        symbol="instrument",
    )


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each derivative position from entry to exit using its fills."""
    return conform_to_schema(
        trips.build_round_trips(read_executions(spark, folder, DERIVATIVES)),
        f"""{_POSITION_SCHEMA}, trip_no bigint, side string, opened_ts timestamp, closed_ts timestamp, fills bigint,
        peak_quantity double, entry_price double, exit_price double""",
        symbol="instrument",
    )


def position_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each reported position against the net filled quantity as of its snapshot."""
    snapshots = read_table(spark, folder, "position_snapshots")
    fills = read_executions(spark, folder, DERIVATIVES)
    return conform_to_schema(
        reconciliation.reconcile_positions(snapshots, fills),
        """account_id bigint, poll_ts timestamp, contract_type string, symbol string,
        reported double, computed double, difference double, agrees boolean""",
        symbol="instrument",
    )


def closed_pnl_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the venue's closed PnL records against the closing fills for each order."""
    closed_pnl = read_table(spark, folder, "closed_pnl")
    fills = read_executions(spark, folder, DERIVATIVES)
    return conform_to_schema(
        reconciliation.reconcile_closed_pnl(closed_pnl, fills),
        f"""{_POSITION_SCHEMA}, order_id string, records bigint, fills bigint,
        recorded_size double, filled_size double, status string""",
        symbol="instrument",
    )


def unrealized_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each open derivative position's unrealized PnL at the last traded price as of its snapshot."""
    snapshots = read_table(spark, folder, "position_snapshots")
    fills = read_executions(spark, folder, DERIVATIVES)
    return conform_to_schema(
        valuation.compute_unrealized_pnl(snapshots, fills),
        """account_id bigint, poll_ts timestamp, contract_type string, pos int, symbol string,
        mark_price double, mark_ts timestamp, unrealized_usd double""",
    )


def cross_venue_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's net USD exposure per coin across spot, linear and inverse contracts."""
    return conform_to_schema(
        valuation.compute_exposures(read_executions(spark, folder)),
        """account_id bigint, coin string, inverse_usd double, linear_usd double, spot_usd double,
        net_usd double, gross_usd double, hedged boolean""",
    )


def spot_fifo_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Match spot sales to purchases in FIFO order and compute the gain on each lot."""
    return conform_to_schema(
        cost_basis.match_fifo_lots(read_executions(spark, folder, [SPOT])),
        """account_id bigint, sell_fill_id string, match_no bigint, product_id string, buy_fill_id string,
        sell_ts timestamp, buy_ts timestamp, quantity double, proceeds double, cost double, gain double""",
        product_id="instrument",
    )


def spot_average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each spot holding's quantity and moving average cost after every fill."""
    return conform_to_schema(
        cost_basis.compute_average_costs(read_executions(spark, folder, [SPOT])),
        """account_id bigint, fill_id string, product_id string,
        held double, average_cost double, cost_of_sale double, uncovered double""",
        product_id="instrument",
    )


def daily_pnl_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's daily realized PnL, with its running total and drawdown."""
    return conform_to_schema(
        performance.compute_daily_pnl_curves(
            read_table(spark, folder, "closed_pnl"), trailing_days=7
        ),
        """account_id bigint, pnl_date date, records bigint,
        pnl_usd double, cumulative_usd double, trailing_7d_usd double, drawdown_usd double""",
        trailing_7d_usd="trailing_usd",
    )


def daily_mark_to_market(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each account's portfolio to market at daily closing prices, net of fees and funding."""
    return conform_to_schema(
        compute_daily_portfolio_values(read_fills(spark, folder)),
        """account_id bigint, value_date date, cash_usd double, holdings_usd double, costs_usd double,
        total_usd double, day_usd double""",
    )


def trader_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trader's monthly performance metrics, ranked by net PnL."""
    return conform_to_schema(
        performance.build_monthly_scorecards(read_table(spark, folder, "closed_pnl")),
        """account_id bigint, month_start date, records bigint, wins bigint, losses bigint, win_rate double,
        net_usd double, profit_factor double, median_usd double, worst_usd double, month_rank bigint""",
    )


def win_loss_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each trader's streaks of consecutive winning or losing closed trades."""
    return conform_to_schema(
        performance.find_streaks(read_table(spark, folder, "closed_pnl")),
        """account_id bigint, streak_no bigint, outcome string, records bigint,
        first_ts timestamp, last_ts timestamp, total_usd double, ongoing boolean""",
    )


def monthly_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's volume, fees, rebates and funding per month and contract type, with totals."""
    return conform_to_schema(
        activity.compute_monthly_costs(read_fills(spark, folder)),
        """account_id bigint, period string, contract_type string, executions bigint,
        volume_usd double, fees_usd double, rebates_usd double, funding_usd double""",
    )


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each trader's executions across both venues."""
    return conform_to_schema(
        activity.sessionize_executions(read_executions(spark, folder)),
        """account_id bigint, session_no bigint, start_ts timestamp, end_ts timestamp,
        executions bigint, instruments bigint, volume_usd double""",
    )


def reentry_after_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the timing and volume of new positions opened within an hour of closing a trade at a loss."""
    return conform_to_schema(
        activity.find_reentries_after_loss(
            read_table(spark, folder, "closed_pnl"),
            read_executions(spark, folder, DERIVATIVES),
        ),
        """pnl_id bigint, account_id bigint, closed_ts timestamp, loss_usd double,
        reentries bigint, same_symbol bigint, reentry_usd double, first_reentry_ts timestamp""",
    )


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly OHLCV bars per instrument from all accounts' fills."""
    return conform_to_schema(
        prices.build_ohlcv_bars(read_executions(spark, folder)),
        """contract_type string, instrument string, bar_ts timestamp, open_price double, high_price double,
        low_price double, close_price double, mean_price double, volume_usd double, executions bigint,
        previous_close double""",
    )


def entry_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each opening fill's slippage against other traders' prices in the preceding hour."""
    return conform_to_schema(
        prices.compute_slippage(read_executions(spark, folder)),
        f"{_FILL}, instrument string, price double, peers bigint, peer_price double, cost_ratio double",
    )


def entry_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute markouts for each opening fill at five-minute, one-hour and one-day horizons."""
    return conform_to_schema(
        prices.compute_markouts(read_executions(spark, folder)),
        f"{_FILL}, horizon_minutes int, instrument string, price double, later_price double, move double",
    )


def journal_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best and worst prices traded during the holding period of each closed journal page."""
    return conform_to_schema(
        prices.compute_price_excursions(
            read_current_pages(spark, folder), read_executions(spark, folder)
        ),
        """account_id bigint, page_id string, asset string, side string, entry_ts timestamp, exit_ts timestamp,
        executions bigint, best_price double, worst_price double""",
    )


def copy_trading_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts that copy each other's linear trades, directly or transitively."""
    return find_copy_trading_groups(read_executions(spark, folder, [LINEAR]))
