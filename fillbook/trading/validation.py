"""Check stored fills for missing, unparsable or invalid fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import amount, epoch_time, iso_time
from fillbook.markets import Market
from fillbook.operators.rows import union_all, with_columns_evaluated_once
from fillbook.sources.tables import FillTables


def find_invalid_fills(fills: FillTables) -> DataFrame:
    """Return the distinct invalid fills with their raw values and ``faults``: an array of field, problem and raw text."""
    return union_all(
        _find_invalid_market_fills(table, market) for market, table in fills.items()
    ).distinct()


def require_parsable_amounts(
    fills: DataFrame, amount_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop parsed fills with a null in any of ``amount_columns``. With ``strict``, fail the query instead."""
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in amount_columns))
    if strict:
        error_message = F.format_string(
            "fill %s of account %d has an unreadable amount", "fill_id", "account_id"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return fills.filter(is_valid)


def _find_invalid_market_fills(fills: DataFrame, market: Market) -> DataFrame:
    error_columns = {
        f"{field}_problem": check
        for field, check in _build_field_checks(market).items()
    }
    error_structs = ", ".join(
        f"named_struct('field', '{field}', 'problem', {field}_problem, 'raw_text', {field})"
        for field in (name.removesuffix("_problem") for name in error_columns)
    )
    return (
        with_columns_evaluated_once(fills, **error_columns)
        .filter(f"coalesce({', '.join(error_columns)}) IS NOT NULL")
        .selectExpr(
            f"'{market.contract_type}' AS contract_type",
            *fills.columns,
            f"filter(array({error_structs}), fault -> fault.problem IS NOT NULL) AS faults",
        )
    )


def _build_field_checks(market: Market) -> dict[str, Column]:
    """Map each validated field to an expression that gives its first validation error, or null if it is valid."""
    parse_timestamp = epoch_time if market.is_derivative else iso_time
    no_error = F.lit(None)
    value_checks = {
        "order_id": no_error,
        "exec_type": no_error,
        "cross_seq": no_error,
        "side": F.when(~F.col("side").isin(market.buy, market.sell), "unknown_side"),
        market.price: _check_positive(amount(market.price)),
        market.quantity: _check_positive(amount(market.quantity)),
        market.fee: _check_parsable(amount(market.fee)),
        market.time: _check_parsable(parse_timestamp(market.time)),
        "exec_value": _check_parsable(amount("exec_value")),
        "closed_size": _check_parsable(amount("closed_size")),
    }
    null_checks = {
        field: f"{field} IS NULL" for field in value_checks if field in market.fields
    }
    if market.is_derivative:
        null_checks["order_id"] += " AND NOT exec_type <=> 'Funding'"
    return {
        field: F.when(F.expr(condition), "missing").otherwise(value_checks[field])
        for field, condition in null_checks.items()
    }


def _check_parsable(value: Column) -> Column:
    return F.when(value.isNull(), "unreadable")


def _check_positive(value: Column) -> Column:
    return (
        F.when(value > 0, None)
        .when(value.isNull(), "unreadable")
        .otherwise("not_positive")
    )
