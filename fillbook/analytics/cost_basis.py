"""Cost basis of spot holdings, by FIFO lot matching and by moving average.

Both are usually written as a loop over a holding's fills. This module uses running totals, so a holding
of any size can be split across partitions. The one seemingly sequential step, capping a sale at the
quantity held, is derived from the running minimum of the net quantity (bought minus sold).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import AMOUNT_TYPE
from fillbook.operators.ordered import (
    WindowAggregate,
    OrderedGroups,
    running_count_if,
    last_non_null,
    running_min,
    ordered_groups,
    running_sum,
)
from fillbook.trading.fills import ACCOUNT_FILL_ORDER, ExecutionSource, executions

_HOLDING_KEY = ["account_id", "instrument"]


def _compute_running_holdings(
    spot_fills: ExecutionSource, *extra_columns: str, **aggregates: WindowAggregate
) -> OrderedGroups:
    """Return executions with the quantity ``held`` after each and the quantity it ``moved`` into or out of the holding.

    Any ``extra_columns`` are read, and additional ``aggregates`` computed, in the same pass.
    """
    trades = executions(
        spot_fills,
        "instrument",
        "is_buy",
        "quantity",
        "price",
        "fill_ts",
        *extra_columns,
    )
    return (
        ordered_groups(trades.drop("contract_type"), _HOLDING_KEY, ACCOUNT_FILL_ORDER)
        .derive(signed="if(is_buy, quantity, -quantity)")
        .running(net=running_sum("signed"), **aggregates)
        .running(lowest_net=running_min(F.expr("net - signed")))
        .derive(held_before="net - signed - lowest_net")
        .derive(
            held="greatest(held_before + signed, 0)",
            moved=f"if(is_buy, quantity, CAST(least(quantity, held_before) AS {AMOUNT_TYPE}))",
        )
    )


def compute_average_costs(spot_fills: ExecutionSource) -> DataFrame:
    """Return each spot execution with the resulting quantity held, moving average cost and cost of sale."""
    return (
        _compute_running_holdings(spot_fills, "fee")
        .derive(
            held="double(held)",
            taken="if(is_buy, NULL, double(moved))",
            uncovered="double(quantity - moved)",
        )
        .derive(
            kept="if(is_buy, double(held_before) / held, 1D)",
            added="if(is_buy, double(quantity * price + coalesce(fee, 0)) / held, 0D)",
        )
        .keep("held", "taken", "uncovered", "kept", "added")
        .recurrence("average", scale=F.col("kept"), shift=F.col("added"))
        .rows()
        .selectExpr(
            *_HOLDING_KEY,
            "fill_id",
            "held",
            "if(held > 0, average, NULL) AS average_cost",
            "taken * average AS cost_of_sale",
            "uncovered",
        )
    )


def match_fifo_lots(spot_fills: ExecutionSource) -> DataFrame:
    """Match sales to lots in FIFO order, returning one row per match plus one for any oversold quantity.

    A holding's lots, and likewise the covered parts of its sales, form consecutive intervals of cumulative
    quantity. Each match is the segment between two adjacent interval starts, so a single sweep finds all
    matches without joining sales to lots.
    """
    return _add_oversold_rows(
        _match_overlapping_intervals(_with_quantity_intervals(spot_fills))
    ).selectExpr(
        *_HOLDING_KEY,
        "sale.fill_id AS sell_fill_id",
        "match_no",
        "drawn.fill_id AS buy_fill_id",
        "sale.fill_ts AS sell_ts",
        "drawn.fill_ts AS buy_ts",
        "quantity",
        "quantity * sale.price AS proceeds",
        "quantity * drawn.price AS cost",
        "quantity * (sale.price - drawn.price) AS gain",
    )


def _with_quantity_intervals(spot_fills: ExecutionSource) -> DataFrame:
    """Return each ``fill`` with its cumulative quantity interval (``start``, ``stop``) and running count of ``lots``.

    A sale is ``covered`` if any quantity was held; its ``excess`` is the quantity sold beyond the holding.
    """
    return (
        _compute_running_holdings(
            spot_fills,
            bought=running_sum(F.expr("if(is_buy, quantity, 0)")),
            lots=running_count_if("is_buy"),
        )
        .derive(start="bought - if(is_buy, quantity, held_before)")
        .rows()
        .selectExpr(
            *_HOLDING_KEY,
            "start",
            "NOT is_buy AS is_sale",
            "moved > 0 AS covered",
            "struct(fill_id, fill_ts, price, lots, start + moved AS stop, quantity - moved AS excess) AS fill",
        )
    )


def _match_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Find the active ``lot`` and ``sale`` at each interval start, with the quantity ``matched`` and ``matches`` so far.

    A fully uncovered sale is kept with a matched quantity of 0.
    """
    return (
        ordered_groups(intervals, _HOLDING_KEY, ["start", "is_sale"])
        .running(
            lot=last_non_null(F.expr("if(is_sale, NULL, fill)")),
            sale=last_non_null(F.expr("if(is_sale AND covered, fill, NULL)")),
        )
        .running(
            first_lot=last_non_null(F.expr("if(is_sale AND covered, lot.lots, NULL)"))
        )
        .derive(
            sale="if(covered, sale, fill)",
            matched="if(covered, least(lot.stop, sale.stop) - start, 0)",
            matches="if(covered, lot.lots - first_lot + 1, 0)",
        )
        .rows()
        .filter("NOT covered OR (sale IS NOT NULL AND matched > 0)")
    )


def _add_oversold_rows(overlaps: DataFrame) -> DataFrame:
    """Return one row per match, plus a final row with a null ``drawn`` lot for any oversold quantity of a sale."""
    stack_expr = f"""
        stack(
            2,
            matches, lot, CAST(matched AS {AMOUNT_TYPE}),
            matches + 1, NULL, CAST(if(covered AND lot.stop < sale.stop, 0, sale.excess) AS {AMOUNT_TYPE})
        ) AS (match_no, drawn, quantity)
    """
    return overlaps.selectExpr(*_HOLDING_KEY, "sale", stack_expr).filter("quantity > 0")
