"""Verify that results are unchanged when Spark recomputes lost shuffle output."""

import pytest

from chatsieve.llm import queries
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "job", [queries.balanced_shards, queries.packed_sequences, queries.simhash_groups]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    folder = str(data_dir / "sf0.001")
    expected = sorted(job(spark, folder).collect())
    with losing_shuffle_output(spark):
        assert sorted(job(spark, folder).collect()) == expected
