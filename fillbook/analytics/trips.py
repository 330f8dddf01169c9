"""Exits and round trips of derivative positions, reconstructed from fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.entries import mean_entry_price
from fillbook.functions.values import AMOUNT_TYPE, TOTAL_TYPE, mean_price, product_sum
from fillbook.operators.ordered import (
    running_count_if,
    last_non_null,
    ordered_groups,
    running_sum,
)
from fillbook.trading.fills import (
    HOLDING_KEY,
    ACCOUNT_FILL_ORDER,
    ExecutionSource,
    executions,
)


def exits(fills: ExecutionSource) -> DataFrame:
    """Return one row per closing order, matched to the latest preceding opening fill for the same position ``side``."""
    position_key = [*HOLDING_KEY, "side"]
    trades = (
        executions(
            fills,
            "instrument",
            "order_id",
            "is_buy",
            "price",
            "closed_size",
            "liquidation",
            "fill_ts",
        )
        .filter("closed_size = 0 OR closed_size > 0 AND order_id IS NOT NULL")
        .withColumn("side", F.expr("if(is_buy = (closed_size = 0), 'Long', 'Short')"))
    )
    entry_expr = "if(closed_size = 0, struct(fill_id AS entry_fill_id, fill_ts AS entry_ts, price AS entry_price), NULL)"
    return (
        ordered_groups(trades, position_key, ACCOUNT_FILL_ORDER)
        .running(entry=last_non_null(F.expr(entry_expr)))
        .rows()
        .filter("closed_size > 0")
        .groupBy(*position_key, "order_id")
        .agg(
            F.sum("closed_size").alias("closed_size"),
            mean_price("price", "closed_size").alias("exit_price"),
            F.max("fill_ts").alias("exit_ts"),
            F.bool_or("liquidation").alias("liquidated"),
            F.min_by("entry", F.struct(*ACCOUNT_FILL_ORDER)).alias("entry"),
        )
        .selectExpr("* EXCEPT (entry)", "entry.*")
    )


def build_round_trips(fills: ExecutionSource) -> DataFrame:
    """Return one row per round trip (a period with a non-zero position), numbered by ``trip_no``.

    Each fill is a leg that increases or reduces the position. A fill that flips the position is both: it
    closes one trip and opens the next. ``shown_exit_price`` is the exit price as displayed in a journal.
    """
    trades = executions(fills, "instrument", "signed_quantity", "price", "fill_ts")
    legs = (
        ordered_groups(trades, HOLDING_KEY, ACCOUNT_FILL_ORDER)
        .running(after=running_sum("signed_quantity"))
        .derive(before=f"CAST(after - signed_quantity AS {TOTAL_TYPE})")
        .derive(
            starts="after != 0 AND sign(after) != sign(before)",
            shrunk="if(sign(before) = -sign(signed_quantity), least(abs(before), abs(signed_quantity)), 0)",
        )
        .running(trips=running_count_if("starts"))
        .rows()
        .selectExpr(
            *HOLDING_KEY,
            "fill_ts",
            "price",
            f"""stack(
                2,
                false, trips - int(starts), before, CAST(shrunk AS {AMOUNT_TYPE}),
                true, trips, after, CAST(abs(signed_quantity) - shrunk AS {AMOUNT_TYPE})
            ) AS (grows, trip_no, position, quantity)""",
        )
        .filter("quantity > 0")
    )
    entry_quantity = F.expr("if(grows, quantity, NULL)")
    exit_quantity = F.expr("if(grows, NULL, quantity)")
    return legs.groupBy(
        *HOLDING_KEY, "trip_no", F.expr("if(position > 0, 'Long', 'Short') AS side")
    ).agg(
        F.min("fill_ts").alias("opened_ts"),
        F.expr(
            "max(if(NOT grows AND quantity = abs(position), fill_ts, NULL)) AS closed_ts"
        ),
        F.count("*").alias("fills"),
        F.expr("max(abs(position)) AS peak_quantity"),
        mean_price("price", entry_quantity).alias("entry_price"),
        mean_price("price", exit_quantity).alias("exit_price"),
        mean_entry_price(
            product_sum(F.col("price") * exit_quantity), F.sum(exit_quantity)
        ).alias("shown_exit_price"),
    )
