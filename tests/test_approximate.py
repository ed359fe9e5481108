"""Tests that the approximate and sampling jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from chatsieve.plans.corpus.sketches import approx_frequent_words, approx_word_reach
from chatsieve.plans.moderation.tuning import approx_score_quantiles
from chatsieve.plans.moderation.worklists import review_sample
from chatsieve.plans.vector.matching import approx_vector_top3
from tests.brute_force import ReferenceTables, direction, tokens
from tests.samples import SHOW_AND_COUPON
from tests.support import assert_same_rows, make_source


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, data_dir) -> str:
    return awkward if request.param == "awkward" else str(data_dir / "sf0.01")


def test_frequent_words_within_error_bounds(spark, folder):
    counts = ReferenceTables(folder).corpus_tf
    total = counts.total()
    estimates = {
        row.word: row for row in approx_frequent_words(spark, folder).collect()
    }
    assert {
        word for word, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    for word, row in estimates.items():
        assert row.total_tokens == total
        assert counts[word] >= total / 2000
        assert abs(row.approx_tf - counts[word]) <= total / 2000


def test_word_reach_within_error_bounds(spark, folder):
    tables = ReferenceTables(folder)
    reach = Counter(
        word
        for _, word in {
            (uin, word) for uin, _, words in tables.messages for word in tokens(words)
        }
    )
    rows = approx_word_reach(spark, folder).collect()
    assert {row.word: row.corpus_tf for row in rows} == tables.corpus_tf
    assert min(row.approx_accounts for row in rows) >= 1
    outliers = [
        row.word
        for row in rows
        if abs(row.approx_accounts - reach[row.word]) > max(2, reach[row.word] / 10)
    ]
    assert len(outliers) <= len(rows) / 100
    assert all(reach[word] < 1000 for word in outliers)


def test_score_quantiles_within_error_bounds(spark, awkward):
    tables = ReferenceTables(awkward)
    sims = defaultdict(list)
    for match in filter(
        None, (tables.best_match(words) for _, _, words in tables.suspicious)
    ):
        sims[match.label].append(match.sim)
    rows = approx_score_quantiles(spark, awkward).collect()
    assert {row.label: row.n_messages for row in rows} == {
        label: len(scores) for label, scores in sims.items()
    }
    for row in rows:
        sorted_sims = sorted(sims[row.label])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low_rank = bisect_left(sorted_sims, estimate - 1e-6)
            high_rank = bisect_right(sorted_sims, estimate + 1e-6)
            assert low_rank < high_rank
            assert low_rank <= (quantile + 0.01) * row.n_messages + 1
            assert high_rank >= (quantile - 0.01) * row.n_messages - 1


def check_nearest_exemplars(spark, source: str) -> None:
    tables = ReferenceTables(source)
    unit_vectors = {
        exemplar: direction(exemplar[1], tables.vectors)
        for exemplar in tables.exemplars
    }
    matrix = np.array(
        [vector for vector in unit_vectors.values() if vector is not None]
    )
    k = min(3, len(matrix))
    matches = defaultdict(list)
    in_exact_top_k = []
    for row in approx_vector_top3(spark, source).collect():
        matches[row[:3]].append(row)
    assert matches.keys() == {
        message
        for message in tables.messages
        if direction(message[2], tables.vectors) is not None
    }

    for message, rows in matches.items():
        query_vector, rows = direction(message[2], tables.vectors), sorted(
            rows, key=lambda row: row.match_rank
        )
        sims = [row.sim for row in rows]
        assert [row.match_rank for row in rows] == list(range(1, k + 1))
        assert len({row[3:5] for row in rows}) == k
        assert sims == sorted(sims, reverse=True)
        assert np.allclose(
            sims,
            [query_vector @ unit_vectors[row[3:5]] for row in rows],
            rtol=0,
            atol=1e-9,
        )
        in_exact_top_k.extend(sims >= np.sort(matrix @ query_vector)[-k] - 1e-6)
    assert np.mean(in_exact_top_k) >= 0.9


def test_nearest_exemplars(spark, folder):
    check_nearest_exemplars(spark, folder)


@pytest.mark.usefixtures("nothing_is_small")
def test_nearest_exemplars_without_broadcasts(spark, awkward):
    check_nearest_exemplars(spark, awkward)


def test_nearest_exemplars_with_fewer_than_three_candidates(spark, tmp_path):
    vectors = [("live", [1.0] * 32), ("good", [-1.0] * 31 + [3.0])]
    check_nearest_exemplars(
        spark, make_source(tmp_path, **SHOW_AND_COUPON, pretrained_vectors=vectors)
    )


def test_review_sample_draws_up_to_ten_distinct_messages_per_stratum(spark, awkward):
    tables = ReferenceTables(awkward)
    strata = defaultdict(set)
    samples = defaultdict(list)
    for message in tables.suspicious:
        if match := tables.best_match(message[2]):
            strata[match.label, min(9, round(match.sim * 1e6) // 100_000)].add(message)
    for row in review_sample(spark, awkward).collect():
        samples[row.label, row.band].append(row)

    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        size = len(strata[stratum])
        assert sorted(row.draw for row in rows) == list(range(1, min(10, size) + 1))
        assert len({row[3:6] for row in rows} & strata[stratum]) == len(rows)
        assert {row.n_stratum for row in rows} == {size}


def test_review_sample_is_not_biased_by_duplicates_or_row_order(spark, tmp_path):
    # Synthetic data: 200 messages delivered ten times each, followed by 200 delivered once.
    messages = [("loud", str(i % 200), "live") for i in range(2000)]
    messages += [("quiet", str(i), "live") for i in range(200)]

    def draw_sample(name: str, rows: list[tuple]):
        source = make_source(tmp_path / name, **SHOW_AND_COUPON | {"messages": rows})
        return review_sample(spark, source, per_stratum=100)

    sample_df = draw_sample("forwards", messages)
    assert 35 <= sample_df.where("uin = 'quiet'").count() <= 65
    assert_same_rows(sample_df, draw_sample("backwards", messages[::-1]))
