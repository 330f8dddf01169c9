"""Trade win prediction from features known at entry.

A logistic regression combines the trade's leverage, size and direction with target encodings of its
account and symbol. The encodings are stored as lookup tables, so the number of model coefficients
does not grow with the number of accounts.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.markets import INVERSE
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import materialize, run_concurrently

# Grouping keys for each target encoding.
TARGET_ENCODING_KEYS = {
    "account": ["account_id"],
    "direction": ["contract_type", "symbol", "side"],
}

_NUMERIC_FEATURES = {
    "log_leverage": "ln(if(leverage > 0, leverage, NULL))",
    "log_usd": f"""
        ln(if(closed_size > 0, closed_size, NULL))
        + if(contract_type = '{INVERSE.contract_type}', 0, ln(if(avg_entry_price > 0, avg_entry_price, NULL)))
    """,
}
_BINARY_FEATURES = ("side <=> 'Sell'", f"contract_type <=> '{INVERSE.contract_type}'")

_NUM_FOLDS = 10
# Target encodings are smoothed with a prior equivalent to this many trades at the overall win rate.
_PRIOR_TRADES = 20
_REG_PARAM = 0.001
# Round weights to this many decimal places so that they do not depend on task completion order.
_DECIMAL_PLACES = 6


class OutcomeModel(NamedTuple):
    """A fitted model. ``means`` impute missing numeric features; ``weights`` is empty unless both classes were seen."""

    win_rate: float
    means: dict[str, float]
    track_records: dict[str, DataFrame]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0


def fit(closed_trades: DataFrame) -> OutcomeModel:
    """Fit the model on deduplicated closed trades with a non-null ``pnl``.

    Training uses out-of-fold target encodings to keep a trade's own outcome from leaking into
    its features.
    """
    trades = materialize(
        _with_numeric_features(closed_trades).selectExpr(
            *{key: None for keys in TARGET_ENCODING_KEYS.values() for key in keys},
            *_NUMERIC_FEATURES,
            "double(pnl > 0) AS label",
            f"int(pmod(xxhash64(pnl_id), {_NUM_FOLDS})) AS fold",
        )
    )
    win_rate, *means = trades.select(
        *(
            F.round(F.avg(name), _DECIMAL_PLACES)
            for name in ("label", *_NUMERIC_FEATURES)
        )
    ).first()
    if win_rate is None or win_rate in (0, 1):
        return OutcomeModel(0.5 if win_rate is None else win_rate, {}, {})

    encodings = run_concurrently(
        trades.sparkSession,
        *(
            partial(_fit_target_encoding, trades, name, win_rate)
            for name in TARGET_ENCODING_KEYS
        ),
    )
    imputation_values = {
        name: mean or 0.0 for name, mean in zip(_NUMERIC_FEATURES, means)
    }
    model = OutcomeModel(
        win_rate, imputation_values, dict(zip(TARGET_ENCODING_KEYS, encodings))
    )
    features = array_to_vector(F.array(*_feature_columns(model)))
    examples = _with_target_encodings(trades, model).select(
        "label", features.alias("features")
    )
    lr_model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-5).fit(
        materialize(examples)
    )
    return model._replace(
        weights=tuple(lr_model.coefficients.toArray().round(_DECIMAL_PLACES).tolist()),
        intercept=round(lr_model.intercept, _DECIMAL_PLACES),
    )


def with_win_probability(trades: DataFrame, model: OutcomeModel) -> DataFrame:
    """Add ``win_probability`` without using any information about the trade's outcome."""
    if not model.weights:
        return trades.withColumn("win_probability", F.lit(model.win_rate))
    log_odds = sum(
        (
            weight * feature
            for weight, feature in zip(model.weights, _feature_columns(model))
        ),
        F.lit(model.intercept),
    )
    encoded_trades = _with_target_encodings(
        _with_numeric_features(trades).withColumn("fold", F.lit(_NUM_FOLDS)), model
    )
    return encoded_trades.select(
        *trades.columns, (1 / (1 + F.exp(-log_odds))).alias("win_probability")
    )


def _with_numeric_features(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {name: F.expr(sql) for name, sql in _NUMERIC_FEATURES.items()}
    )


def _fit_target_encoding(trades: DataFrame, name: str, win_rate: float) -> DataFrame:
    """Compute each key's smoothed win rate minus the overall rate: once per held-out fold, then over all folds."""
    fold_encodings = (
        f"(sum(if(fold = {fold}, 0, label)) - {win_rate}D * count_if(fold != {fold})) "
        f"/ (count_if(fold != {fold}) + {_PRIOR_TRADES})"
        for fold in range(_NUM_FOLDS + 1)
    )
    return materialize_lookup(
        trades.groupBy(*TARGET_ENCODING_KEYS[name]).agg(
            F.expr(f"array({', '.join(fold_encodings)}) AS {name}_edge")
        )
    )


def _with_target_encodings(trades: DataFrame, model: OutcomeModel) -> DataFrame:
    for name, encoding in model.track_records.items():
        trades = join_skewed(trades, encoding, TARGET_ENCODING_KEYS[name], "left")
    return trades


def _feature_columns(model: OutcomeModel) -> list[Column]:
    return [
        *(
            F.coalesce(F.col(name) - mean, F.lit(0.0))
            for name, mean in model.means.items()
        ),
        *(F.expr(f"double({flag})") for flag in _BINARY_FEATURES),
        *(F.expr(f"coalesce({name}_edge[fold], 0D)") for name in model.track_records),
    ]
