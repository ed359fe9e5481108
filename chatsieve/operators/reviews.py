"""Joins of moderator verdicts onto the reviewed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chatsieve.operators.bloom import bloom_prefilter
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.inputs import Inputs
from chatsieve.sources.schemas import MESSAGE_ID, MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint_with_count

# The verdict for a non-abusive message.
CLEAN = "CLEAN"


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest `review` struct for each account and message id. The structs sort chronologically."""
    return reviews.groupBy(*MESSAGE_ID).agg(
        F.max(struct("reviewed_at", "review_id", "verdict")).alias("review")
    )


def latest_review() -> Column:
    return F.max("review").alias("review")


def is_cleared() -> Column:
    """Return whether the `review` verdict is `CLEAN`, or null if there is no review."""
    return col("review.verdict") == CLEAN


def with_review(
    messages: DataFrame, reviews: DataFrame, how: str, n_rows: int | None = None
) -> DataFrame:
    """Add the latest `review`. Senders choose message ids, so the join key can be arbitrarily skewed."""
    return SaltedJoin(messages, MESSAGE_ID, n_rows).join(
        get_latest_reviews(reviews), how
    )


def build_reviewed_corpus(inputs: Inputs) -> Corpus:
    """Build a corpus of all reviewed messages, suspicious or not, with their latest `review`."""
    prefiltered, n_rows = checkpoint_with_count(
        bloom_prefilter(
            inputs.messages.select(*MESSAGE_KEY), inputs.reviews, MESSAGE_ID
        )
    )
    return Corpus(
        with_review(prefiltered, inputs.reviews, "inner", n_rows), None, latest_review()
    )
