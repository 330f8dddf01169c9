"""Trading activity reports: costs, sessions and re-entries after a loss."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import HOUR, to_micros, period_number, utc_date
from fillbook.functions.values import sum_or_zero
from fillbook.operators.ordered import running_count_if, running_max, ordered_groups
from fillbook.operators.temporal import (
    SWEEP_ORDER,
    sum_active,
    last_activated,
    filter_probes,
    build_sweep_events,
)
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import (
    DERIVED_COLUMN_EXPRS,
    FILL_KEY,
    HOLDING_KEY,
    INSTRUMENT_KEY,
    IS_EXECUTION,
    ExecutionSource,
    executions,
    union_raw_fills,
    parse_fills,
)
from fillbook.trading.results import convert_pnl_to_usd

ROLLUP_LABEL = "all"


def compute_monthly_costs(fills: FillTables) -> DataFrame:
    """Volume, fees, rebates and funding per account, month and contract type, with totals over the last two."""
    metrics = {
        "executions": F.expr("int(executed)"),
        "volume_usd": F.expr("if(executed, usd, NULL)"),
        "fees_usd": F.expr("if(executed AND fee_usd > 0, fee_usd, NULL)"),
        "rebates_usd": F.expr("if(executed AND fee_usd < 0, fee_usd, NULL)"),
        "funding_usd": F.expr("if(executed, NULL, fee_usd)"),
    }
    # Roll up from the monthly aggregates to avoid exploding each fill into four rows.
    return (
        get_executions_and_funding(fills)
        .withColumns(
            {
                "usd": F.expr(DERIVED_COLUMN_EXPRS["dollar_value"]),
                "fee_usd": F.expr(DERIVED_COLUMN_EXPRS["dollar_fee"]),
            }
        )
        .groupBy(
            "account_id",
            F.trunc(utc_date("fill_ts"), "month").alias("month"),
            "contract_type",
        )
        .agg(*(sum_or_zero(metric).alias(name) for name, metric in metrics.items()))
        .withColumn(
            "period",
            F.expr(f"explode(array(left(string(month), 7), '{ROLLUP_LABEL}'))"),
        )
        .withColumn(
            "contract_type", F.expr(f"explode(array(contract_type, '{ROLLUP_LABEL}'))")
        )
        .groupBy("account_id", "period", "contract_type")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def get_executions_and_funding(fills: FillTables, *extra_columns: str) -> DataFrame:
    """Return deduplicated executions and funding payments with an ``executed`` flag and any ``extra_columns``."""
    value_columns = ["price", "quantity", "fee", "fill_ts"]
    return (
        parse_fills(union_raw_fills(fills), value_columns)
        .withColumn("executed", F.expr("NOT exec_type <=> 'Funding'"))
        .filter(f"if(executed, {IS_EXECUTION}, fill_ts IS NOT NULL)")
        .select(*FILL_KEY, *value_columns, "executed", *extra_columns)
        .distinct()
    )


def sessionize_executions(
    fills: ExecutionSource, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each account's executions into sessions, split by inactivity longer than ``gap``.

    Executions in the same time bucket of that length always share a session, so they are
    pre-aggregated before sorting.
    """
    buckets = (
        executions(fills, "instrument", "dollar_value", "fill_ts")
        .groupBy(*HOLDING_KEY, period_number("fill_ts", gap).alias("period"))
        .agg(
            F.min("fill_ts").alias("start_ts"),
            F.max("fill_ts").alias("end_ts"),
            F.count("*").alias("executions"),
            F.sum("dollar_value").alias("volume_usd"),
        )
    )
    is_new_session = f"coalesce(unix_micros(start_ts) - unix_micros(busy_until) > {to_micros(gap)}, true)"
    return (
        ordered_groups(buckets.drop("period"), ["account_id"], ["start_ts"])
        .running(busy_until=running_max("end_ts").before())
        .running(session_no=running_count_if(F.expr(is_new_session)))
        .rows()
        .groupBy("account_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("executions").alias("executions"),
            F.count_distinct(*INSTRUMENT_KEY).alias("instruments"),
            F.sum("volume_usd").alias("volume_usd"),
        )
    )


def find_reentries_after_loss(
    closed_pnl: DataFrame, fills: ExecutionSource, within: timedelta = HOUR
) -> DataFrame:
    """For each losing close, summarize the account's opening executions in the ``within`` interval after it.

    The sweep line runs in reverse time, so each opening is active over the interval before it, and the
    most recently activated opening is the first one after the loss.
    """
    losses = convert_pnl_to_usd(
        closed_pnl, "contract_type", "symbol AS instrument"
    ).filter("usd < 0")
    openings = executions(
        fills, "instrument", "opening", "dollar_value", "fill_ts"
    ).filter("opening")
    negated_ts = -F.unix_micros("fill_ts")
    events = build_sweep_events(
        losses,
        -F.unix_micros("closed_ts"),
        openings.drop("fill_id", "opening"),
        negated_ts + 1,
        negated_ts + to_micros(within),
    )
    account_sweep = ordered_groups(events, ["account_id"], SWEEP_ORDER).running(
        reentries=sum_active(F.lit(1)),
        reentry_usd=sum_active("dollar_value"),
        next_ts=last_activated("fill_ts"),
    )
    holding_sweep = ordered_groups(
        account_sweep.rows(), HOLDING_KEY, SWEEP_ORDER
    ).running(same_symbol=sum_active(F.lit(1)))
    return filter_probes(holding_sweep.rows()).selectExpr(
        "pnl_id",
        "account_id",
        "closed_ts",
        "usd AS loss_usd",
        "reentries",
        "same_symbol",
        "reentry_usd",
        "if(reentries > 0, next_ts, NULL) AS first_reentry_ts",
    )
