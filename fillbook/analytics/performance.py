"""Realized PnL reports: daily curves, monthly scorecards and win/loss streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.times import utc_date
from fillbook.functions.values import PRODUCT_TYPE, ratio
from fillbook.operators.ordered import (
    running_count_if,
    group_size,
    last_non_null,
    ordered_groups,
    previous_non_null,
    row_number,
)
from fillbook.trading.results import convert_pnl_to_usd


def compute_daily_pnl_curves(
    closed_pnl: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Compute each account's PnL, cumulative PnL and drawdown for every day from its first close to its last.

    Records are pre-aggregated, so the windows process only one row per account and day.
    """
    daily_window = Window.partitionBy("account_id").orderBy("pnl_date")
    cumulative_window = daily_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        convert_pnl_to_usd(closed_pnl)
        .groupBy("account_id", utc_date("closed_ts").alias("pnl_date"))
        .agg(
            F.count("*").alias("records"), F.sum("usd").cast(PRODUCT_TYPE).alias("usd")
        )
        .withColumn(
            "quiet_until",
            F.coalesce(
                F.date_sub(F.lead("pnl_date").over(daily_window), 1), "pnl_date"
            ),
        )
        .selectExpr(
            "*",
            "posexplode(sequence(unix_date(pnl_date), unix_date(quiet_until))) AS (n, day)",
        )
        .selectExpr(
            "account_id",
            "date_from_unix_date(day) AS pnl_date",
            "if(n = 0, records, 0) AS records",
            "if(n = 0, usd, 0) AS pnl_usd",
        )
        .withColumns(
            {
                "cumulative_usd": F.sum("pnl_usd")
                .over(cumulative_window)
                .cast(PRODUCT_TYPE),
                "trailing_usd": F.sum("pnl_usd").over(
                    daily_window.rowsBetween(1 - trailing_days, 0)
                ),
            }
        )
        .withColumn(
            "peak_usd",
            F.greatest(F.max("cumulative_usd").over(cumulative_window), F.lit(0)),
        )
        .withColumn("drawdown_usd", F.expr("peak_usd - cumulative_usd"))
    )


def build_monthly_scorecards(closed_pnl: DataFrame) -> DataFrame:
    """Compute monthly metrics per account, including its exact median PnL and its rank among all accounts."""
    group_keys = ["account_id", "month_start"]
    pnl = convert_pnl_to_usd(closed_pnl).withColumn(
        "month_start", F.trunc(utc_date("closed_ts"), "month")
    )
    is_median_row = "abs(2 * place - size - 1) <= 1"
    scorecards = (
        ordered_groups(pnl.select(*group_keys, "usd"), group_keys, ["usd"])
        .running(place=row_number(), size=group_size())
        .rows()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(usd > 0) AS wins"),
            F.expr("count_if(usd < 0) AS losses"),
            F.expr("count_if(usd > 0) / count(*) AS win_rate"),
            F.sum("usd").cast(PRODUCT_TYPE).alias("net_usd"),
            ratio(
                F.expr("sum(greatest(usd, 0))"), F.expr("sum(greatest(-usd, 0))")
            ).alias("profit_factor"),
            ratio(
                F.expr(f"sum(if({is_median_row}, usd, NULL))"),
                F.expr(f"count_if({is_median_row})"),
            ).alias("median_usd"),
            F.min("usd").alias("worst_usd"),
        )
    )
    return (
        ordered_groups(
            scorecards.withColumn("_behind", -F.col("net_usd")),
            ["month_start"],
            ["_behind"],
        )
        .running(_place=row_number(), _above=previous_non_null("net_usd"))
        .running(
            month_rank=last_non_null(F.expr("if(net_usd <=> _above, NULL, _place)"))
        )
        .rows()
        .drop("_behind", "_place", "_above")
    )


def find_streaks(closed_pnl: DataFrame) -> DataFrame:
    """Find each account's win and loss streaks. Records with zero PnL are ignored and do not end a streak."""
    outcomes = (
        convert_pnl_to_usd(closed_pnl)
        .filter("usd != 0")
        .withColumn("outcome", F.expr("if(usd > 0, 'win', 'loss')"))
    )
    return (
        ordered_groups(outcomes, ["account_id"], ["closed_ts", "pnl_id"])
        .running(
            before=previous_non_null("outcome"), place=row_number(), size=group_size()
        )
        .running(streak_no=running_count_if(F.expr("NOT outcome <=> before")))
        .rows()
        .groupBy("account_id", "streak_no", "outcome")
        .agg(
            F.count("*").alias("records"),
            F.min("closed_ts").alias("first_ts"),
            F.max("closed_ts").alias("last_ts"),
            F.sum("usd").alias("total_usd"),
            F.expr("bool_or(place = size) AS ongoing"),
        )
    )
