"""Clustering of unmatched suspicious messages to discover new abuse types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatsieve.functions.scores import LEXICAL_THRESHOLD
from chatsieve.functions.vectors import distance, is_nonzero
from chatsieve.jobs import job
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION, WordVectors
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint_with_count


def _assign_clusters(texts: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add `cluster_id` by running k-means on `direction`, weighting each text by its message count."""
    k_means = KMeans(
        featuresCol="direction",
        weightCol="n_messages",
        predictionCol="cluster_id",
        k=n_clusters,
        seed=seed,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    return k_means.fit(texts).transform(texts)


@job("messages", "exemplars", "lexicon", "online_types", "pretrained_vectors")
def unmatched_message_clusters(
    spark: SparkSession,
    source: Source,
    *,
    n_clusters: int = 20,
    threshold: float = LEXICAL_THRESHOLD,
    dimension: int = PRETRAINED_DIMENSION,
    seed: int = 0,
) -> DataFrame:
    """Cluster suspicious messages that have no strong match, using k-means on their normalized embeddings.

    `distance` is measured to the cluster centroid, so the nearest messages are the most representative.
    """
    inputs = Inputs(spark, source)
    context, vectors = run_concurrently(
        spark,
        lambda: LexicalMatchContext(inputs),
        lambda: WordVectors.pretrained(inputs.pretrained_vectors, dimension),
    )
    unmatched = vectors.embed(
        context.texts.join(
            context.index.pairs(context.texts, threshold), "text_id", "anti"
        )
    )
    nonzero = unmatched.where(is_nonzero()).withColumn(
        "vector", array_to_vector(col("vector"))
    )
    normalized = Normalizer(inputCol="vector", outputCol="direction").transform(nonzero)
    texts, n_texts = checkpoint_with_count(
        normalized.select("text_id", "n_messages", "direction")
    )
    texts = (
        _assign_clusters(texts, n_clusters, seed)
        if n_texts
        else texts.withColumn("cluster_id", lit(0))
    )

    centroid = vector_to_array(
        Summarizer.mean(col("direction"), col("n_messages"))
    ).alias("mean")
    clusters = SideTable.of(
        texts.groupBy("cluster_id").agg(
            centroid, F.sum("n_messages").alias("cluster_size")
        )
    )
    centroid_dist = distance(vector_to_array(col("direction")), "mean").alias(
        "distance"
    )
    assignments = clusters.join_onto(texts, "cluster_id").select(
        "text_id", "cluster_id", centroid_dist, "cluster_size"
    )
    return context.corpus.attach(assignments).select(
        *MESSAGE_KEY, "cluster_id", "distance", "cluster_size"
    )
