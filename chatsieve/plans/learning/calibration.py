"""Calibration of lexical match scores into abuse probabilities."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    count,
    date_sub,
    expr,
    lit,
    size,
    when,
)

from chatsieve.functions.scores import is_abusive
from chatsieve.functions.text import distinct_tokens
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.reviews import is_cleared, get_latest_reviews
from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import MESSAGE_ID, MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder

# Feature expressions, in the same order as the model's coefficients.
FEATURES = (
    "abusive_sim",
    "look_alike_sim",
    "log1p(n_candidates)",
    "log1p(n_lexicon_words)",
    "log1p(n_words)",
    "n_lexicon_words / n_words",
)

# Number of most recent days held out of training and used as the test set.
HELD_OUT_DAYS = 2


def _evidence(context: LexicalMatchContext) -> DataFrame:
    """Build the `evidence` feature array for each `text_id`, using only its own words and candidate pairs."""
    pair_features = (
        context.index.scores(context.texts)
        .groupBy("text_id")
        .agg(
            F.max(when(is_abusive(), col("sim"))).alias("abusive_sim"),
            F.max(when(~is_abusive(), col("sim"))).alias("look_alike_sim"),
            count("*").alias("n_candidates"),
        )
    )
    word_counts = {
        "n_words": size(distinct_tokens()),
        "n_lexicon_words": size(array_distinct("found")),
    }
    features = (
        context.lexicon.find(context.texts, "found")
        .withColumns(word_counts)
        .join(pair_features, "text_id", "left")
    )
    return features.fillna(0).select(
        "text_id", array(*map(expr, FEATURES)).alias("evidence")
    )


def _label_and_split_messages(inputs: Inputs) -> DataFrame:
    """Return the `abuse` label and `held_out` flag for each reviewed or recent message id."""
    (last_day,) = inputs.messages.select(F.max("log_day")).first()
    recent = inputs.messages.where(
        col("log_day") > date_sub(lit(last_day).cast("date"), HELD_OUT_DAYS)
    )
    reviewed = get_latest_reviews(inputs.reviews).select(
        *MESSAGE_ID, (~is_cleared()).cast("double").alias("abuse")
    )
    return reviewed.join(
        recent.selectExpr(*MESSAGE_ID, "true AS held_out").distinct(),
        list(MESSAGE_ID),
        "full",
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("evidence")))


def _fit_logistic_regression(train_df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression by iteratively reweighted least squares (IRLS), which converges in a few passes."""
    # A pseudo-observation with all-zero features and label 0.5 keeps the fit finite on empty or single-class data.
    prior = train_df.sparkSession.range(1).select(
        array_repeat(lit(0.0), len(FEATURES)), lit(0.5), lit(1)
    )
    weighted_samples = train_df.groupBy("evidence").agg(
        avg("abuse").alias("abuse"), count("*").alias("weight")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="abuse",
        weightCol="weight",
        predictionCol="probability",
        regParam=0.01,
    )
    return regression.fit(_with_features(checkpoint(weighted_samples.union(prior))))


def _compute_held_out_mse(predictions: DataFrame) -> DataFrame:
    """Compute held-out mean squared error for the model and a baseline that always predicts the training abuse rate."""
    return (
        predictions.where("abuse IS NOT NULL")
        .selectExpr(
            "count_if(NOT held_out) AS n_training",
            "count_if(held_out) AS n_held_out",
            "avg(abuse) FILTER (WHERE NOT held_out) AS training_share",
            "avg(abuse) FILTER (WHERE held_out) AS held_out_share",
            "avg(pow(probability - abuse, 2)) FILTER (WHERE held_out) AS error",
        )
        .withColumn(
            "baseline_error",
            expr("held_out_share * (1 - 2 * training_share) + pow(training_share, 2)"),
        )
    )


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def match_calibration(
    spark: SparkSession, source: Source, output: str | None = None, *, model: str = ""
) -> DataFrame:
    """Train a model on moderator verdicts and predict the abuse probability of every suspicious message.

    Messages whose id occurs in the last two days are `held_out` of training. Writes the `model`, the
    `scores` and a one-row `report` of the held-out error under `output`. If `model` is the path of a
    saved model, the job loads it and skips training.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    context, labels = run_concurrently(
        spark,
        lambda: LexicalMatchContext(inputs),
        lambda: _label_and_split_messages(inputs),
    )
    salted_join = SaltedJoin(context.corpus.messages, MESSAGE_ID, context.corpus.size)
    messages = salted_join.join(
        labels, "left", rows=context.corpus.attach(_evidence(context))
    ).fillna({"held_out": False})
    messages = checkpoint(
        messages.select(*MESSAGE_KEY, "held_out", "abuse", "evidence")
    )

    train_df = messages.where("abuse IS NOT NULL AND NOT held_out")
    regression = (
        GeneralizedLinearRegressionModel.load(model)
        if model
        else _fit_logistic_regression(train_df)
    )
    predictions = regression.transform(_with_features(messages))
    scores, *_ = run_concurrently(
        spark,
        lambda: write_table(
            predictions.select(*MESSAGE_KEY, "held_out", "probability"),
            f"{output_dir}/scores",
        ),
        lambda: write_table(_compute_held_out_mse(predictions), f"{output_dir}/report"),
        lambda: regression.save(f"{output_dir}/model"),
    )
    return scores
