"""Data quality checks on the daily message batches, to run before any matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, when

from chatsieve.functions.clock import utc_date
from chatsieve.functions.text import digest, is_well_formed
from chatsieve.jobs import job
from chatsieve.operators.corpus import n_accounts
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_ID, MESSAGE_KEY

_ROW_COUNTS = ("n_rows", "n_new", "n_late", "n_untimed")
_REPORT_COLUMNS = (
    "n_rows",
    "n_malformed",
    "n_new",
    "n_repeats",
    "n_edited",
    "n_late",
    "n_untimed",
    "n_accounts",
)


def _count_daily_versions(messages: DataFrame) -> DataFrame:
    """Compute `_ROW_COUNTS` per message and day. Malformed rows get null keys, so they aggregate to one row per day."""
    is_valid = col("sound")
    key_columns = {"uin": col("uin"), "msgid": col("msgid"), "text_id": digest("words")}
    is_first_day = col("log_day") == F.min("log_day").over(
        Window.partitionBy("text_id", *MESSAGE_ID)
    )
    return (
        messages.withColumn("sound", is_well_formed(*MESSAGE_KEY))
        .groupBy(
            *(when(is_valid, value).alias(name) for name, value in key_columns.items()),
            "log_day",
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(is_valid & (utc_date("sent_at") < col("log_day"))).alias("n_late"),
            count_if(is_valid & isnull("sent_at")).alias("n_untimed"),
        )
        .withColumn("n_new", (isnotnull("uin") & is_first_day).cast("long"))
    )


@job("messages")
def message_intake_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily counts of accounts and of malformed, new, duplicate, edited, late and missing-timestamp rows.

    A row is late if it was sent on a UTC date before its batch date. A message ID counts as edited from the day
    its second distinct text appears. Texts are hashed during the scan and duplicates are aggregated to one row per
    day before any window function, so each window partition has at most one row per day.
    """
    aggregates = [F.sum(column).alias(column) for column in _ROW_COUNTS]
    return (
        _count_daily_versions(Inputs(spark, source).raw("messages"))
        .groupBy(*MESSAGE_ID, "log_day")
        .agg(*aggregates)
        .withColumn(
            "n_versions",
            F.sum("n_new").over(Window.partitionBy("msgid", "uin").orderBy("log_day")),
        )
        .groupBy("log_day")
        .agg(
            *aggregates,
            F.sum(when(isnull("uin"), col("n_rows")).otherwise(0)).alias("n_malformed"),
            count_if(col("n_versions") > 1).alias("n_edited"),
            n_accounts(),
        )
        .withColumn("n_repeats", expr("n_rows - n_malformed - n_new"))
        .select("log_day", *_REPORT_COLUMNS)
    )
