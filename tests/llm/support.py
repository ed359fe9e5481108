"""Test helpers and small corpora. All text is synthetic."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatsieve.session import settings

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    row identity key salt score size count words start offset length piece ids shard position fingerprint item_id
    toxic quality label place number
""".split()

_SYLLABLES = "ba ko mi lu ren tas vel no shi dra pe gon ul fi".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, truncated to `n_words` words."""
    rng, words = Random(seed), []
    while len(words) < n_words:
        sentence = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(rng.randint(4, 14))
        ]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words[:n_words])


def tricky_texts() -> st.SearchStrategy[list[str]]:
    """Return a Hypothesis strategy for short lists of texts that exercise tokenizer edge cases."""
    fragments = [
        *" \n\t\xa0\x1c\x85'.!<|-=0aeslré汉🙂",
        "  ",
        "'ll",
        "'re",
        "the",
        "ing",
        "aaa",
        "<|endoftext|>",
    ]
    text_strategy = st.lists(st.sampled_from(fragments), max_size=25).map(
        "".join
    ) | st.text(max_size=30)
    return st.lists(
        text_strategy | st.text("aelst éжß.!\n", max_size=40), min_size=1, max_size=3
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, a very long word, and duplicate rows, IDs and texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (None, generate_prose(904, 30)),
        (None, None),
        (905, generate_prose(905, 40_000)),
        (906, "ab" * 10_000),
        (907, generate_prose(907, 40)),
        (907, generate_prose(907, 40)),
        (907, generate_prose(908, 40)),
        (909, generate_prose(907, 40)),
        (910, "Ünïcödé 汉字 🙂 \x00 İ"),
    ]


def documents(spark: SparkSession, rows, *, clashing: bool = False) -> DataFrame:
    docs = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(2)
    return (
        docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})
        if clashing
        else docs
    )


def labelled(spark: SparkSession, positives, negatives) -> DataFrame:
    rows = [
        *((text, True) for text in positives),
        *((text, False) for text in negatives),
    ]
    return spark.createDataFrame(rows, "text STRING, label BOOLEAN").coalesce(2)


def held_out_accuracy(
    scores_df: DataFrame, folder: str, label_column: str, threshold: float
) -> list[float]:
    """Validate the output columns and return per-class accuracy (labels 0 and 1) on the held-out rows."""
    labels = {
        row["doc_id"]: row[label_column]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    rows = scores_df.collect()
    correct_by_label = ([], [])
    assert len(rows) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in labels:
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    return [
        sum(correct_flags) / len(correct_flags) for correct_flags in correct_by_label
    ]


def count_ids(rows) -> Counter:
    """Count occurrences of each ID in a DataFrame's `doc_id` column or in the first field of each tuple."""
    return Counter(
        row[0]
        for row in (
            rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with AQE and auto-broadcast off, so only the operators' size checks cause broadcasts."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, overrides):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
