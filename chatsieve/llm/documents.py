"""Identify and filter documents, even when ids are null or duplicated.

A document table must have `doc_id` and `text` columns. Additional columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64

from chatsieve.operators.side_table import SideTable


def identity() -> Column:
    """Build the `identity` column, a composite key of document id and text hash. It sorts by id, nulls last."""
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_hash.alias("text_hash")
    ).alias("identity")


def _joined(docs: DataFrame, identities: SideTable, how: str) -> DataFrame:
    """Join on `identity`, nesting the document columns in a `row` struct to avoid column name collisions."""
    return identities.select("identity").join_onto(
        docs.select(identity(), struct("*").alias("row")), "identity", how
    )


def exclude_by_identity(docs: DataFrame, identities: SideTable) -> DataFrame:
    """The rows whose `identity` is not listed. No text is shuffled if the list was measured as small."""
    return _joined(docs, identities, "anti").select("row.*")


def select_one_per_identity(docs: DataFrame, identities: SideTable) -> DataFrame:
    """Semi-join `docs` with `identities` and deduplicate by `identity`, keeping an arbitrary row."""
    return (
        _joined(docs, identities, "semi").dropDuplicates(["identity"]).select("row.*")
    )
