"""Resumable end-to-end pipeline from a raw chat export to exemplar matches."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs import job
from chatsieve.operators.chat import (
    get_cleaned_lines,
    build_segmentation_dictionary,
    get_rejected_lines,
    segmented,
)
from chatsieve.operators.top_three import top_three
from chatsieve.sources.inputs import Inputs, Source, drop_malformed_rows
from chatsieve.sources.outputs import read_or_materialize
from chatsieve.sources.workspace import resolve_output_folder


@job(
    "chat_lines",
    "segment_words",
    "exemplars",
    "lexicon",
    "online_types",
    "obvious_words",
)
def screen_raw_chat(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Screen a raw export end to end: validate, clean, segment into words and match as in `lexical_top3`.

    Each stage writes a Parquet table under `output`: `quarantine`, `cleaned`, `segmented` and `matched`. Rerunning
    the job with the same folder resumes after the last completed stage.
    """
    folder = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)

    def segment_lines(lines: DataFrame) -> DataFrame:
        return segmented(
            lines,
            build_segmentation_dictionary(inputs.raw("segment_words"), inputs.lexicon),
        ).drop("cleaned")

    read_or_materialize(
        spark,
        f"{folder}/quarantine",
        lambda: get_rejected_lines(inputs.raw("chat_lines")),
    )
    cleaned_lines = read_or_materialize(
        spark,
        f"{folder}/cleaned",
        lambda: get_cleaned_lines(inputs.raw("chat_lines")).drop("text"),
    )
    messages = read_or_materialize(
        spark, f"{folder}/segmented", lambda: segment_lines(cleaned_lines)
    )
    return read_or_materialize(
        spark,
        f"{folder}/matched",
        lambda: top_three(drop_malformed_rows(messages), inputs),
    )
