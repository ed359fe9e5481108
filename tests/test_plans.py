"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from chatsieve.operators.bloom import bloom_prefilter
from chatsieve.operators.chat import get_cleaned_lines
from chatsieve.operators.corpus import Corpus, aggregate_by_message
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.side_table import BROADCAST_LIMIT_SETTING
from chatsieve.operators.top_three import top_three
from chatsieve.operators.vector import FREQUENCY_CAP, build_pretrained_index
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import PRETRAINED_DIMENSION
from chatsieve.plans.moderation.decisions import flag_changing_edits
from chatsieve.plans.moderation.worklists import review_sample
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs
from chatsieve.sources.schemas import MESSAGE_ID


@pytest.fixture
def data(spark, awkward) -> Inputs:
    return Inputs(spark, awkward)


@pytest.fixture
def plan_of(spark, capsys):
    """Capture physical plans with AQE and auto-broadcast off, so only the jobs' size checks trigger a broadcast."""

    def explain(df) -> str:
        with settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
        )
        return plan

    return explain


def shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, excluding reused exchanges."""
    matches = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\w+", "", keys) for keys in matches]


def test_cleaning_uses_no_shuffle_or_python_udf(data, plan_of):
    assert not re.search(
        "Exchange|Python", plan_of(get_cleaned_lines(data.raw("chat_lines")))
    )


def test_text_line_is_split_once_for_all_validations(spark, tmp_path, plan_of):
    (tmp_path / "messages.tsv").touch()
    assert (
        plan_of(
            Inputs(spark, {"messages": str(tmp_path / "messages.tsv")}).messages
        ).count("split(")
        == 1
    )


def test_lexicon_filter_runs_during_scan_with_column_pruning(data, plan_of):
    plan = plan_of(WordList(data.lexicon).holding(data.messages).select("uin"))
    assert not re.search("Exchange|Generate|Join", plan)
    assert "ReadSchema: struct<uin:string,msgid:string,words:string>" in plan


def test_lexical_match_shuffles_texts_and_messages_once_without_shuffling_pairs(
    data, plan_of
):
    plan = plan_of(top_three(data.messages, data))
    assert [keys for keys in shuffle_keys(plan) if "text_id" in keys] == [
        "text_id",
        "text_id",
    ]
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_vector_match_does_not_shuffle_pairs_or_vectors(data, plan_of):
    index = build_pretrained_index(data, PRETRAINED_DIMENSION, FREQUENCY_CAP)
    plan = plan_of(index.top_three(Corpus(data.messages, index.vocabulary)))
    after_scoring, before_scoring = plan.split("ArrowEvalPython")
    assert shuffle_keys(before_scoring) == ["text_id", "word"]
    # One shuffle for the messages, and one for the results after aggregation to one row per text.
    assert shuffle_keys(after_scoring) == ["text_id", "text_id"]
    assert re.search(r"Exchange .*\n.*partial_collect_list", after_scoring)


def test_messages_are_counted_without_shuffling_their_text(data, plan_of):
    assert shuffle_keys(plan_of(aggregate_by_message(data.messages))) == [
        "uin, content_id"
    ]


def test_line_id_generation_is_pruned_when_unused(spark, tmp_path, plan_of):
    (tmp_path / "lines.txt").touch()
    lines_df = get_cleaned_lines(
        Inputs(spark, {"chat_lines": str(tmp_path / "lines.txt")}).raw("chat_lines")
    )
    assert not re.search("Exchange|Python", plan_of(lines_df.drop("line_id")))


def test_bloom_prefilter_drops_unreviewed_messages_before_shuffle(data, plan_of):
    filtered_df = bloom_prefilter(data.messages, data.reviews, MESSAGE_ID)
    assert [
        keys for keys in shuffle_keys(plan_of(filtered_df)) if "msgid" in keys
    ] == []
    reviewed_df = data.messages.join(data.reviews, list(MESSAGE_ID), "semi")
    assert filtered_df.count() == reviewed_df.count() < data.messages.count()


def test_only_versions_of_flagged_messages_are_shuffled(spark, awkward, plan_of):
    # Spark would otherwise inject its own runtime Bloom filter for such a small messages table.
    with settings(
        spark, {"spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "0"}
    ):
        assert re.search(
            r"BroadcastHashJoin .*bloom_word.*LeftSemi",
            plan_of(flag_changing_edits(spark, awkward)),
        )


def test_training_reads_materialized_corpus_and_preserves_all_copies_of_skewed_text(
    spark, plan_of
):
    df = spark.range(250_003).selectExpr(
        "'u' AS uin", "'m' AS msgid", "if(id < 2, 'rare', 'flood') AS words"
    )
    texts_df = Corpus(df, None).delivered_texts()
    assert "Range" not in plan_of(texts_df)
    assert sorted(texts_df.groupBy("words").count().collect()) == [
        ("flood", 250_001),
        ("rare", 2),
    ]
    assert texts_df.distinct().count() == 250_003


def test_stream_uses_broadcast_or_salted_join_for_word_list_too_long_to_inline(spark):
    stream_df = (
        spark.readStream.format("rate").load().selectExpr("string(value) AS word")
    )
    for limit, strategy in ((10_000, "broadcast"), (0, "salt")):
        with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            joined_df = WordList(
                spark.range(100).selectExpr("string(id) AS word")
            ).listed(stream_df)
        assert set(
            re.findall(
                "broadcast|salt", joined_df._jdf.queryExecution().analyzed().toString()
            )
        ) == {strategy}


def test_top_k_applies_partial_limit_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(review_sample(spark, awkward))
    assert re.search(
        r"Exchange hashpartitioning\(label.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_tables_over_size_limit_are_not_broadcast(data, plan_of):
    context = LexicalMatchContext(data)
    plan = plan_of(context.corpus.attach(context.index.best(context.texts)))
    assert "Broadcast" not in plan
    assert "text_id, salt" in shuffle_keys(plan)
