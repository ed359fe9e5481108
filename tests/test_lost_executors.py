"""Tests that results stay exact when Spark recomputes lost shuffle output."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from chatsieve.plans.accounts.rings import account_rings
from chatsieve.plans.lexical.matching import lexical_top3
from chatsieve.plans.vector.matching import pretrained_vector_top3
from chatsieve.streaming.keywords import stream_keyword_hits_hourly
from tests.support import assert_matches_sql


@contextmanager
def losing_shuffle_output(
    spark, times: int = 12, every_seconds: float = 0.5
) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def remove_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnExecutor(spark._jsc.sc().env().executorId())

    fault_injector = Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job",
    [lexical_top3, pretrained_vector_top3, account_rings, stream_keyword_hits_hourly],
)
@pytest.mark.usefixtures("keys_are_hot")
def test_matches_sql_after_shuffle_output_loss(spark, awkward, job):
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, awkward), job, awkward)
