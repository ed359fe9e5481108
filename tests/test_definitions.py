"""Tests that every job with a SQL definition matches that definition, regardless of execution strategy."""

import pytest

from chatsieve.definitions import load_job_sql
from chatsieve.jobs import discover_jobs
from tests.samples import generate_edge_case_tables
from tests.support import assert_matches_sql, make_source, paths_for

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]

FILE_TO_FILE_JOBS = [
    "clean_messages",
    "keyword_importance",
    "lexical_match_as_written",
    "lexical_top3",
    "pretrained_vector_top3",
    "segment_messages",
    "vector_match_as_written",
]

# Together, these jobs cover every operator code path for inputs too large to broadcast.
NO_BROADCAST_JOBS = [
    "candidate_fanout",
    "keyword_importance",
    "lexical_match_as_written",
    "message_vectors",
    "obvious_word_companions",
    "pretrained_vector_top3",
    "raw_keyword_hits",
    "segment_messages",
    "stream_account_bursts",
    "stream_account_strikes",
    "stream_keyword_hits_hourly",
    "token_frequency",
]

# These jobs cover every salted join between tables that grow with the corpus.
HOT_KEY_JOBS = [
    "account_rings",
    "account_risk_propagation",
    "lexical_top3",
    "review_queue",
    "reworded_campaigns",
    "vector_pairs",
]


def check_job_matches_sql(spark, job_name: str, source) -> int:
    return assert_matches_sql(
        JOBS[job_name](spark, paths_for(JOBS[job_name], source)), JOBS[job_name], source
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert check_job_matches_sql(spark, name, awkward) > 0


@pytest.mark.parametrize("name", FILE_TO_FILE_JOBS)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert check_job_matches_sql(spark, name, data_dir / "sf0.01") > 0


@pytest.mark.parametrize("name", NO_BROADCAST_JOBS)
@pytest.mark.usefixtures("nothing_is_small")
def test_matches_sql_without_broadcasts(spark, awkward, name):
    check_job_matches_sql(spark, name, awkward)


@pytest.mark.parametrize("name", HOT_KEY_JOBS)
@pytest.mark.usefixtures("keys_are_hot")
def test_matches_sql_with_salted_joins(spark, awkward, name):
    check_job_matches_sql(spark, name, awkward)


def test_offline_exemplars_are_matched_even_without_messages(spark, tmp_path):
    assert (
        check_job_matches_sql(
            spark,
            "lexical_top3",
            make_source(tmp_path, **generate_edge_case_tables() | {"messages": []}),
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, tmp_path, name):
    source = make_source(tmp_path)
    if name in JOBS_WITH_SQL:
        check_job_matches_sql(spark, name, source)
    else:
        assert JOBS[name](spark, paths_for(JOBS[name], source)).collect() == []
