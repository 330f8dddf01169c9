"""Reconciliation of venue-reported positions and closed PnL against fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import amount, sum_or_zero
from fillbook.operators.ordered import ordered_groups, running_sum
from fillbook.operators.rows import union_all
from fillbook.trading.fills import HOLDING_KEY, ExecutionSource, executions


def reconcile_positions(snapshots: DataFrame, fills: ExecutionSource) -> DataFrame:
    """Compare the ``reported`` net size per snapshot and listed symbol with the size ``computed`` from fills up to then."""
    size = amount("size")
    signed_size = F.when(F.col("side") == "Buy", size).when(
        F.col("side") == "Sell", -size
    )
    reported_positions = (
        snapshots.withColumnRenamed("symbol", "instrument")
        .filter("instrument IS NOT NULL")
        .select(*HOLDING_KEY, "poll_ts", "pos", signed_size.alias("size"))
        .distinct()
        .groupBy(*HOLDING_KEY, F.col("poll_ts").alias("at"))
        .agg(sum_or_zero("size").alias("reported"))
    )
    trades = executions(fills, "instrument", "signed_quantity", "fill_ts")
    events = union_all(
        [
            reported_positions,
            trades.selectExpr(*HOLDING_KEY, "fill_ts AS at", "signed_quantity"),
        ]
    )
    # Fills have a null ``reported`` and nulls sort first, so a snapshot includes fills with the same timestamp.
    return (
        ordered_groups(events, HOLDING_KEY, ["at", "reported"])
        .running(computed=running_sum(F.expr("coalesce(signed_quantity, 0)")))
        .rows()
        .filter("reported IS NOT NULL")
        .selectExpr(
            *HOLDING_KEY,
            "at AS poll_ts",
            "reported",
            "computed",
            "reported - computed AS difference",
            "reported = computed AS agrees",
        )
    )


def reconcile_closed_pnl(closed_pnl: DataFrame, fills: ExecutionSource) -> DataFrame:
    """Compare each order's size in the venue's closed PnL records with the size closed by its fills."""
    order_key = [*HOLDING_KEY, "order_id"]
    pnl = closed_pnl.withColumnRenamed("symbol", "instrument")
    records = pnl.selectExpr(*order_key, "pnl_id", "closed_size AS recorded")
    closing_fills = executions(fills, "instrument", "order_id", "closed_size").filter(
        "closed_size > 0"
    )
    status_expr = """
        CASE WHEN records = 0 THEN 'no_record' WHEN fills = 0 THEN 'no_fills'
             WHEN recorded_size = filled_size THEN 'matched' ELSE 'size_differs' END
    """
    return (
        union_all(
            [
                records.distinct(),
                closing_fills.selectExpr(*order_key, "closed_size AS filled"),
            ]
        )
        .filter("order_id IS NOT NULL")
        .groupBy(*order_key)
        .agg(
            F.count("pnl_id").alias("records"),
            F.count("filled").alias("fills"),
            F.sum("recorded").alias("recorded_size"),
            F.sum("filled").alias("filled_size"),
        )
        .withColumn("status", F.expr(status_expr))
    )
