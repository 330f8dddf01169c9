"""Setup label suggestions from page notes, using multinomial naive Bayes.

Labels and vocabulary are user-defined and unbounded, so the model is stored as two tables. Scoring
joins each word only to the labels it co-occurred with in training. The remaining labels' scores depend
only on the number of in-vocabulary words, so they are aggregated once per distinct word count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.journal.pages import PAGE_KEY, with_properties
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import materialize, materialize_and_aggregate

# Log weights are fixed-point integers in this unit, so that sums do not depend on summation order.
_LOG_WEIGHT_UNIT = 1e-6


class SetupModel(NamedTuple):
    """``words`` holds log weights per word and setup; ``setups`` holds each log ``prior`` and ``per_word`` penalty.

    Every word also has a row with a null setup, used to count a note's in-vocabulary words.
    """

    words: DataFrame
    setups: DataFrame


def select_pages_with_notes(pages: DataFrame) -> DataFrame:
    """Return pages with non-empty ``notes``, along with their ``setup`` label, if any."""
    pages_with_notes = with_properties(
        pages, notes=("Notes", "string"), setup=("Setup", "select")
    ).filter("notes != ''")
    return pages_with_notes.select(*PAGE_KEY, "created_ts", "notes", "setup")


def fit(labelled_pages: DataFrame, smoothing: float = 0.5) -> SetupModel:
    """Fit the model on rows of ``notes`` and ``setup``. The input is read twice."""
    tokens = labelled_pages.select("setup", F.explode(_words()).alias("word"))
    word_counts, vocabulary_size = materialize_and_aggregate(
        tokens.groupingSets([["word", "setup"], ["word"]], "word", "setup").count(),
        F.expr("count_if(setup IS NULL)"),
    )
    setup_totals = labelled_pages.groupBy("setup").agg(
        F.count("*").alias("pages"), F.sum(F.size(_words())).alias("words")
    )
    setup_totals, n_pages = materialize_and_aggregate(setup_totals, F.sum("pages"))
    setup_weights = setup_totals.select(
        "setup",
        _log_weight(F.col("pages") / max(n_pages, 1)).alias("prior"),
        _log_weight(
            smoothing / (F.col("words") + smoothing * max(vocabulary_size, 1))
        ).alias("per_word"),
    )
    word_weights = word_counts.select(
        "word", "setup", _log_weight(1 + F.col("count") / smoothing).alias("weight")
    )
    return SetupModel(
        materialize_lookup(word_weights), materialize_lookup(setup_weights)
    )


def with_suggestions(pages: DataFrame, model: SetupModel) -> DataFrame:
    """Add the ``suggested`` setup and its ``confidence`` to pages with notes. The input is read twice.

    Notes with no in-vocabulary words fall back to the most common setup, with its prior as the confidence.
    """
    page_weights = materialize(
        join_skewed(
            pages.select(*PAGE_KEY, F.explode(_words()).alias("word")),
            model.words,
            ["word"],
        )
        .groupBy(*PAGE_KEY, "setup")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("words"))
        .withColumn("words", F.max("words").over(Window.partitionBy(*PAGE_KEY)))
    )
    matched_odds = _compute_setup_odds(
        join_skewed(page_weights, model.setups, ["setup"]),
        [*PAGE_KEY, "words"],
        F.col("weight"),
        "met",
    )
    note_lengths = F.lit(page_weights.agg(F.collect_set("words")).first()[0]).cast(
        "array<bigint>"
    )
    baseline_odds = _compute_setup_odds(
        model.setups.withColumn("words", F.explode(note_lengths)),
        ["words"],
        None,
        "unmet",
    )
    total_odds_sql = " + ".join(
        f"{side}.odds * exp(({side}.best.score - best.score) * {_LOG_WEIGHT_UNIT})"
        for side in ("met", "unmet")
    )
    predictions = (
        join_skewed(matched_odds, materialize_lookup(baseline_odds), ["words"])
        .withColumn("best", F.greatest("met.best", "unmet.best"))
        .selectExpr(
            *PAGE_KEY,
            "best.setup AS suggested",
            f"round(1 / ({total_odds_sql}), 9) AS confidence",
        )
    )
    scored_pages = pages.join(predictions, PAGE_KEY, "left")
    fallback = (
        model.setups.orderBy(F.desc("prior"), "setup")
        .select("setup", F.exp(F.col("prior") * _LOG_WEIGHT_UNIT))
        .first()
    )
    return (
        scored_pages
        if fallback is None
        else scored_pages.fillna(dict(zip(["suggested", "confidence"], fallback)))
    )


def _compute_setup_odds(
    setups: DataFrame, keys: list[str], weight: Column | None, output_col: str
) -> DataFrame:
    """Return a struct per key with the ``best`` setup and the summed ``odds`` of all setups relative to it.

    Without a ``weight``, setups get a baseline score that assumes no words matched. With one, only the odds
    in excess of that baseline are summed.
    """
    baseline_score = F.expr("prior + per_word * words")
    scored = setups.withColumn(
        "score", baseline_score if weight is None else baseline_score + weight
    )
    odds = F.exp(
        (F.col("score") - F.max("score").over(Window.partitionBy(*keys)))
        * _LOG_WEIGHT_UNIT
    )
    scored = scored.withColumn(
        "odds", odds if weight is None else -odds * F.expm1(-weight * _LOG_WEIGHT_UNIT)
    )
    return scored.groupBy(*keys).agg(
        F.expr(
            f"struct(max(struct(score, setup)) AS best, sum(odds) AS odds) AS {output_col}"
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("notes"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _log_weight(value: Column) -> Column:
    return F.round(F.log(value) / _LOG_WEIGHT_UNIT).cast("bigint")
