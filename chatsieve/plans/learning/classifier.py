"""A classifier trained on the exemplars, as a cheaper alternative to pairwise matching."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_max, col, get, lit

from chatsieve.functions.text import ROW_SENTINEL, explode_words, tokens
from chatsieve.jobs import job
from chatsieve.operators.corpus import deduplicate_messages
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint_with_count, resolve_new_output_folder


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens`, appending a sentinel so that even exemplars with no tokens have a feature to train on."""
    return df.withColumn("tokens", array_append(tokens(), ROW_SENTINEL))


def train_classifier(exemplars: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on deduplicated exemplars, using binary bag-of-words features over their full vocabulary."""
    exemplars, n_exemplars = checkpoint_with_count(
        exemplars.select("label", "words").distinct()
    )
    if not n_exemplars:
        return None
    texts = _with_tokens(exemplars)
    vocab_size = texts.select(explode_words("tokens")).distinct().count()
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(
            inputCol="tokens", outputCol="features", binary=True, vocabSize=vocab_size
        ),
        NaiveBayes(labelCol="label_no"),
    ]
    return Pipeline(stages=stages).fit(texts)


def predict_labels(messages: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Return each message's key, its predicted `label` and that label's probability as `confidence`."""
    label = get(
        lit(list(classifier.stages[0].labelsArray[0])), col("prediction").cast("int")
    )
    confidence = array_max(vector_to_array(col("probability")))
    predictions = classifier.transform(_with_tokens(messages))
    return predictions.select(
        *MESSAGE_KEY, label.alias("label"), confidence.alias("confidence")
    )


@job("exemplars", "messages", "lexicon")
def label_classifier(
    spark: SparkSession, source: Source, output: str | None = None, *, model: str = ""
) -> DataFrame:
    """Train a classifier on the exemplars and label every message that contains a lexicon word.

    Writes the `model` and the `labels` under `output`. If `model` is the path of a saved model, the job
    loads it and skips training. With no exemplars to train on, no model is saved and the labels are null.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    messages = deduplicate_messages(WordList(inputs.lexicon).holding(inputs.messages))
    classifier = (
        PipelineModel.load(model) if model else train_classifier(inputs.exemplars)
    )
    if classifier is None:
        unlabelled = messages.selectExpr(
            "*", "string(NULL) AS label", "double(NULL) AS confidence"
        )
        return write_table(unlabelled, f"{output_dir}/labels")
    classifier.save(f"{output_dir}/model")
    return write_table(predict_labels(messages, classifier), f"{output_dir}/labels")
