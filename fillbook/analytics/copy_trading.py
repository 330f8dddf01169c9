"""Copy-trading detection: find accounts that mirror each other's trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import MINUTE, period_number
from fillbook.operators.overlap import find_connected_groups, find_overlapping_sets
from fillbook.trading.fills import ExecutionSource, executions_with_copies


def find_copy_trading_groups(
    fills: ExecutionSource, min_shared: int = 3, overlap_divisor: int = 5
) -> DataFrame:
    """Return each linked account with its number of ``links`` and its connected component.

    A *trade token* is a (symbol, side, minute) in which an account traded. Two accounts are linked if they
    share at least ``min_shared`` tokens and at least ``1 / overlap_divisor`` of each account's tokens.
    """
    trade_token = F.concat_ws(
        " ", period_number("fill_ts", MINUTE), F.expr("int(is_buy)"), "instrument"
    )
    trades = executions_with_copies(fills, "instrument", "is_buy", "fill_ts")
    account_tokens = trades.select(
        F.col("account_id").alias("id"), trade_token.alias("token")
    ).distinct()
    groups = find_connected_groups(
        find_overlapping_sets(account_tokens, min_shared, overlap_divisor)
    )
    return groups.withColumnRenamed("id", "account_id")
