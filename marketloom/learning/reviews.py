"""Predict customer dissatisfaction from review text.

The model is naive Bayes: each token shifts the log odds of a low score by a weight estimated from
historical reviews. Training is therefore a single aggregation, regardless of the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import coalesce_zero
from marketloom.functions.text import fold_case
from marketloom.learning.training import DEFAULT_CUTOFF, is_before
from marketloom.models.staging import LOW_SCORE_THRESHOLD
from marketloom.session import checkpoint

# Tokens are hashed into this many buckets to bound the model size.
WORD_BUCKETS = 2**18

# Pseudo-count that smooths each token toward the base rate, limiting the effect of rare tokens.
PRIOR_REVIEWS = 30

# A run of letters, combining marks and digits, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

_REVIEW_KEY = ("review_id", "order_id")


def words(text: Column) -> Column:
    """Return the distinct tokens in a text, ignoring case, Unicode form and whitespace."""
    return F.array_distinct(
        F.regexp_extract_all(fold_case(text), F.lit(_TOKEN_PATTERN), 0)
    )


def predict_dissatisfaction(
    reviews: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return ``is_low`` and its predicted ``risk`` for reviews created on or after ``cutoff``.

    Predictions use the title and message. ``reviews`` must be typed and may contain duplicates.
    Reviews with no message or with conflicting rows are dropped.
    """
    examples = checkpoint(_build_examples(reviews, cutoff))
    train_df = examples.filter("is_past")
    test_df = examples.filter("NOT is_past")

    # The broadcast side has at most ``WORD_BUCKETS`` rows.
    weighted_tokens = _explode_tokens(test_df).join(
        F.broadcast(_compute_token_log_odds(train_df)), "bucket", "left"
    )
    totals = weighted_tokens.groupBy(*_REVIEW_KEY, "is_low").agg(
        F.sum("evidence").alias("evidence")
    )
    log_odds = train_df.agg(
        _logit(_smoothed_low_score_rate())
    ).scalar() + coalesce_zero("evidence")
    return totals.select(
        *_REVIEW_KEY, "is_low", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _build_examples(reviews: DataFrame, cutoff: str) -> DataFrame:
    content = F.struct(*(name for name in reviews.columns if name not in _REVIEW_KEY))
    return (
        reviews.dropna(subset=_REVIEW_KEY)
        .groupBy(*_REVIEW_KEY)
        .agg(F.min(content).alias("review"), F.max(content).alias("greatest"))
        .filter(F.col("review") == F.col("greatest"))
        .select(*_REVIEW_KEY, "review.*")
        .dropna(subset=["comment_message", "created_at"])
        .select(
            *_REVIEW_KEY,
            is_before("created_at", cutoff).alias("is_past"),
            (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"),
            words(F.concat_ws(" ", "comment_title", "comment_message")).alias("words"),
        )
    )


def _explode_tokens(examples: DataFrame) -> DataFrame:
    """Return one row per review and token; a review with no tokens gets a single null token."""
    tokens = examples.select(
        *_REVIEW_KEY, "is_low", F.explode_outer("words").alias("word")
    )
    return tokens.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)))


def _compute_token_log_odds(train_df: DataFrame) -> DataFrame:
    """Compute the log-odds contribution of each ``bucket``, as a decimal so sums are exact."""
    tokens = _explode_tokens(train_df)
    bucket_counts = tokens.groupBy("bucket").agg(
        F.count_if("is_low").alias("low"), F.count("*").alias("seen")
    )
    base_rate = F.col("typical")
    smoothed_rate = (F.col("low") + PRIOR_REVIEWS * base_rate) / (
        F.col("seen") + PRIOR_REVIEWS
    )
    log_odds_ratio = (
        (_logit(smoothed_rate) - _logit(base_rate))
        .cast("decimal(8,6)")
        .alias("evidence")
    )
    bucket_stats = bucket_counts.withColumn(
        "typical", tokens.agg(_smoothed_low_score_rate()).scalar()
    )
    return bucket_stats.select("bucket", log_odds_ratio)


def _smoothed_low_score_rate() -> Column:
    """Aggregate the Laplace-smoothed low-score rate, which is never 0 or 1 (0.5 if no rows)."""
    return (F.count_if("is_low") + 1) / (F.count("*") + 2)


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
