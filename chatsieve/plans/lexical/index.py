"""The inverted index for lexical matching, and reports on how well it prunes candidates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    size,
    sort_array,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chatsieve.functions.text import explode_words, count_occurrences
from chatsieve.jobs import job
from chatsieve.operators.candidates import find_candidates
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus, aggregate_by_message
from chatsieve.operators.exemplars import union_messages_and_exemplars, with_online_flag
from chatsieve.operators.lexical import prepare_exemplars
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder

_RECORD_KEY = ("source", *MESSAGE_KEY)


def _union_messages_and_exemplars(inputs: Inputs) -> DataFrame:
    """Union messages and exemplars; `labelled` marks the online exemplars that other rows are matched against."""
    records = union_messages_and_exemplars(
        inputs.messages,
        with_online_flag(inputs.exemplars, inputs.online_types),
        "online",
    )
    return records.selectExpr(*_RECORD_KEY, "coalesce(online, false) AS labelled")


def _deduplicate_suspicious(df: DataFrame, lexicon: WordList) -> DataFrame:
    return lexicon.holding(df).groupBy(*df.columns).agg(count("*").alias("n_rows"))


def _postings(distinct_records: DataFrame, lexicon: WordList) -> DataFrame:
    """Return one row per record and lexicon `word` in it; `n_postings` counts occurrences across duplicate rows."""
    return (
        lexicon.find(distinct_records, "found")
        .select("*", explode_words(array_distinct("found")))
        .withColumn(
            "n_postings", col("n_rows") * count_occurrences(col("word"), "found")
        )
    )


@job("messages", "exemplars", "lexicon", "online_types")
def lexicon_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the message and exemplar rows that contain a lexicon word, with a `labelled` flag.

    Only online exemplars are `labelled`; all other rows are matched against them.
    """
    inputs = Inputs(spark, source)
    filtered = (
        WordList(inputs.lexicon)
        .find(_union_messages_and_exemplars(inputs), "found")
        .where("size(found) > 0")
    )
    return filtered.select(
        *_RECORD_KEY,
        "labelled",
        sort_array(array_distinct("found")).alias("lexicon_words")
    )


@job("messages", "exemplars", "lexicon")
def inverted_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an inverted index mapping each lexicon word to the messages and exemplars that contain it.

    The Parquet files are range-partitioned by `word`, so a filter on it skips most files. The partitioning
    key also includes a record hash, which spreads very frequent words across files to avoid skew.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    lexicon = WordList(inputs.lexicon)
    # Checkpoint so that the sampling pass for range partitioning does not rescan the whole corpus.
    suspicious = checkpoint(
        _deduplicate_suspicious(
            union_messages_and_exemplars(inputs.messages, inputs.exemplars), lexicon
        )
    )
    postings = _postings(suspicious, lexicon).select("word", *_RECORD_KEY, "n_postings")
    return write_table(postings.orderBy("word", xxhash64(*_RECORD_KEY)), output_dir)


@job("messages", "exemplars", "lexicon", "online_types")
def posting_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the postings and candidate pairs for each lexicon word to detect index skew."""
    inputs = Inputs(spark, source)
    lexicon = WordList(inputs.lexicon)
    postings = _postings(
        _deduplicate_suspicious(_union_messages_and_exemplars(inputs), lexicon), lexicon
    )
    word_stats = checkpoint(
        postings.unionByName(inputs.lexicon, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            zeroifnull(F.sum("n_postings")).alias("n_postings"),
            count_if(col("source") == "message").alias("n_messages"),
            count_if("labelled").alias("n_exemplars"),
        )
        .withColumn("n_pairs", col("n_messages") * col("n_exemplars"))
    )
    total_pairs = word_stats.select(F.sum("n_pairs")).scalar()
    return word_stats.withColumn(
        "pair_share", zeroifnull(try_divide("n_pairs", total_pairs))
    )


@job("messages", "exemplars", "lexicon", "online_types")
def candidate_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of candidate exemplars per message to measure how well the lexicon prunes."""
    inputs = Inputs(spark, source)
    lexicon = WordList(inputs.lexicon)
    corpus, exemplars = run_concurrently(
        spark,
        lambda: Corpus(inputs.messages, lexicon),
        lambda: prepare_exemplars(inputs, lexicon).where("online"),
    )
    texts = corpus.texts()
    candidates = find_candidates(
        texts,
        exemplars.select("exemplar_id", explode_words(array_distinct("index_words"))),
    )
    fanouts = candidates.groupBy("text_id").agg(
        F.sum(size("candidates")).alias("n_candidates")
    )
    suspicious = texts.join(fanouts, "text_id", "left").withColumn(
        "n_with_lexicon", col("n_messages")
    )
    non_suspicious = aggregate_by_message(lexicon.lacking(inputs.messages)).selectExpr(
        "1L AS n_messages"
    )
    histogram = (
        suspicious.unionByName(non_suspicious, allowMissingColumns=True)
        .fillna(0)
        .groupBy("n_candidates")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_with_lexicon").alias("n_with_lexicon"),
        )
    )
    # Unpartitioned windows are safe: the histogram has at most n_exemplars + 1 rows, regardless of corpus size.
    cumulative, total = (
        F.sum("n_messages").over(w)
        for w in (Window.orderBy("n_candidates"), Window.partitionBy())
    )
    return histogram.withColumn("cumulative_share", cumulative / total)
