"""Schema definitions for all inputs."""

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "chat_lines": "line_id BIGINT, log_day DATE, line STRING",
    "messages": "uin STRING, msgid STRING, words STRING, sent_at TIMESTAMP, log_day DATE",
    "message_edits": "uin STRING, msgid STRING, words STRING, sent_at TIMESTAMP, log_day DATE",
    "reviews": "review_id BIGINT, uin STRING, msgid STRING, verdict STRING, reviewed_at TIMESTAMP",
    "exemplars": "label STRING, words STRING, added_on DATE",
    "lexicon": "word STRING",
    "obvious_words": "label STRING, word STRING",
    "online_types": "label STRING",
    "segment_words": "word STRING",
    "pretrained_vectors": "word STRING, vec ARRAY<FLOAT>",
}

# Field order for the inputs that can also be read as TSV.
TEXT_FIELDS = {
    "chat_lines": ("line",),
    "messages": ("uin", "msgid", "words"),
    "exemplars": ("label", "words"),
    "lexicon": ("word",),
    "obvious_words": ("label", "word"),
    "online_types": ("label",),
    "segment_words": ("word",),
}

# Deduplication key for messages. An edit changes `words`, so it counts as a separate message.
MESSAGE_KEY = ("uin", "msgid", "words")

# Identifier shared by all versions of a message, and the join key for reviews.
MESSAGE_ID = ("uin", "msgid")


def column_names(name: str) -> list[str]:
    """Return the input's column names in schema order."""
    return [field.split()[0] for field in TABLE_SCHEMAS[name].split(", ")]


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from the query plan."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
