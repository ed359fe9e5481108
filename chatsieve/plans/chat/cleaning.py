"""Jobs that load and clean raw chat lines and report on the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    posexplode,
    trim,
    when,
)

from chatsieve.functions.barrier import with_pushdown_barrier
from chatsieve.functions.cleaning import (
    EMOJI_NAMES,
    extract_bracketed_names,
    remove_emoji,
)
from chatsieve.jobs import job
from chatsieve.operators.chat import (
    LINE_FIELDS,
    get_accepted_lines,
    get_cleaned_lines,
    parse_lines,
)
from chatsieve.operators.corpus import n_accounts
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.line_ids import FIXED_SPLIT_SETTINGS
from chatsieve.sources.outputs import write_tsv
from chatsieve.sources.versioned import VersionedTable
from chatsieve.sources.workspace import resolve_new_output_folder, resolve_output_folder

LOADED_SCHEMA = "line_id BIGINT, log_day DATE, n_fields INT, accepted BOOLEAN, uin STRING, msgid STRING, text STRING, line STRING"

_OUTCOME_COLUMNS = {
    "chat": ("line_id", "log_day", *LINE_FIELDS),
    "quarantine": ("line_id", "log_day", "line", "n_fields"),
}


@job("chat_lines")
def clean_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean a chat export: remove emoji codes, then keep only digits, spaces, commas and common CJK characters.

    Lines without exactly three fields are dropped. Writes `uin`, `msgid` and `cleaned` as
    TSV, without a shuffle.
    """
    folder = resolve_new_output_folder(spark, output)
    lines = get_cleaned_lines(Inputs(spark, source).raw("chat_lines"))
    return write_tsv(lines.select("uin", "msgid", "cleaned"), folder)


def read_loaded_lines(table: VersionedTable, outcome: str) -> DataFrame:
    """Read the `chat` or `quarantine` rows written by `load_chat_lines`, scanning only the matching partitions."""
    return table.read(
        partition for partition in table.parts if partition.startswith(outcome)
    ).select(*_OUTCOME_COLUMNS[outcome])


@job("chat_lines")
def load_chat_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw lines into a typed table partitioned by day, quarantining those with the wrong number of fields.

    `output` is a single versioned table with `chat_DAY` and `quarantine_DAY` partitions, so both are updated atomically;
    read either with `read_loaded_lines`. Each day in the input overwrites both of its partitions, even if one is now
    empty; other days are unchanged. Returns every stored line with its validation status.
    """
    table = VersionedTable(spark, resolve_output_folder(spark, output), LOADED_SCHEMA)
    lines = parse_lines(Inputs(spark, source).raw("chat_lines"))
    is_accepted = col("accepted")
    partition_key = concat_ws(
        "_", when(is_accepted, "chat").otherwise("quarantine"), "log_day"
    )
    with settings(spark, FIXED_SPLIT_SETTINGS):
        written_partitions = table.write(
            lines.withColumn("line", when(~is_accepted, col("line"))), partition_key
        )
    replaced_partitions = (
        f"{outcome}_{name.partition('_')[2]}"
        for name in written_partitions
        for outcome in _OUTCOME_COLUMNS
    )
    table.publish(dict.fromkeys(replaced_partitions) | written_partitions)
    return table.read().drop("line")


@job("chat_lines")
def emoji_code_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences, lines and accounts for each bracketed code in raw chat.

    Names of codes that are not `listed` leak into cleaned text, so frequent ones should be added to `EMOJI_NAMES`.
    """
    lines = get_accepted_lines(
        Inputs(spark, source).raw("chat_lines").where("contains(line, '[')")
    )
    codes_per_line = lines.select(
        "uin", with_pushdown_barrier(extract_bracketed_names("text")).alias("names")
    )
    return (
        codes_per_line.select("*", posexplode("names").alias("position", "name"))
        .groupBy("name")
        .agg(
            col("name").isin(EMOJI_NAMES).alias("listed"),
            count("*").alias("n_uses"),
            count_if(expr("array_position(names, name) = position + 1")).alias(
                "n_lines"
            ),
            n_accounts(),
        )
    )


@job("chat_lines")
def cleaning_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily counts of characters removed by each cleaning rule and of messages left blank."""
    lines = get_cleaned_lines(Inputs(spark, source).raw("chat_lines"))
    chars_in, chars_without_emoji, chars_out = (
        F.sum(length(text)) for text in ("text", remove_emoji("text"), "cleaned")
    )
    return lines.groupBy("log_day").agg(
        count("*").alias("n_lines"),
        chars_in.alias("chars_in"),
        (chars_in - chars_without_emoji).alias("chars_emoji"),
        (chars_without_emoji - chars_out).alias("chars_other"),
        chars_out.alias("chars_out"),
        count_if(trim("cleaned") == "").alias("n_emptied"),
    )
