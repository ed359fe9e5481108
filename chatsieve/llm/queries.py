"""Queries that run each operator with default settings on a full table from a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from chatsieve.llm.decontamination import flag_contamination
from chatsieve.llm.extraction import ContentExtractor
from chatsieve.llm.labels import held_out, sample_training_examples
from chatsieve.llm.layouts import generate_synthetic_pages
from chatsieve.llm.license_templates import BASE_PHRASES
from chatsieve.llm.licenses import scan_licenses
from chatsieve.llm.neighbours import ProjectionIndex
from chatsieve.llm.packing import pack_pieces, split_token_pieces
from chatsieve.llm.quality import MIN_QUALITY, QualityClassifier
from chatsieve.llm.sharding import assign_shards, record_size, write_shards
from chatsieve.llm.simhash import find_near_duplicate_groups
from chatsieve.llm.token_counts import (
    chars_within_budget,
    count_prefix_tokens,
    total_tokens,
)
from chatsieve.llm.toxicity import MAX_TOXICITY, ToxicityClassifier
from chatsieve.sources.inputs import table_path
from chatsieve.sources.workspace import resolve_new_output_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_training_examples(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    """Read the documents and labels tables and sample training examples for `label_col`."""
    return sample_training_examples(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        label_col,
    )


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return ProjectionIndex(embeddings_df).search(
        embeddings_df.where("vec_id % 100 = 0")
    )


def token_counts(spark: SparkSession, folder: str, *, limit: int = 512) -> DataFrame:
    """Return each document's token count and the number of characters that fit within `limit` tokens."""
    return count_prefix_tokens(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        total_tokens().cast("long").alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        chars_within_budget(limit).alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    text = ContentExtractor(generate_synthetic_pages(spark)).main_text()
    extracted_df = read_table(spark, folder, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier, excluding held-out labels, and score every document."""
    classifier = QualityClassifier(load_training_examples(spark, folder, "quality"))
    return _predict_with_threshold(
        read_table(spark, folder, "documents"), classifier.score(), MIN_QUALITY
    )


def balanced_shards(
    spark: SparkSession, folder: str, output: str | None = None, *, n_shards: int = 40
) -> DataFrame:
    """Write the documents to size-balanced shards, save the slot map, and return the shard assignments."""
    output = resolve_new_output_folder(spark, output)
    assigned_df = assign_shards(
        read_table(spark, folder, "documents"), n_shards, f"{output}/slot_map"
    )
    return write_shards(assigned_df, f"{output}/shards").select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier, excluding held-out labels, and score every document."""
    classifier = ToxicityClassifier(load_training_examples(spark, folder, "toxic"))
    return _predict_with_threshold(
        read_table(spark, folder, "documents"), classifier.score(), MAX_TOXICITY
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    pieces_df = split_token_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses it mentions and summarise the positions of base phrase matches."""

    def join_distinct_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin([label for label, _ in BASE_PHRASES]),
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        join_distinct_labels(base_matches).alias("base_labels"),
        join_distinct_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
