"""Tests that batched exemplar selection matches sequential greedy set cover."""

from collections import defaultdict

from chatsieve.definitions import load_job_sql
from chatsieve.plans.exemplars.condensing import condense_exemplars
from chatsieve.plans.lexical.matching import lexical_pairs
from tests.support import assert_same_rows, run_sql


def greedy_cover(label: str, covered_by: dict[str, set]) -> list[tuple]:
    uncovered, rows = set().union(*covered_by.values()), []
    n_flagged = len(uncovered)
    while uncovered:
        neg_gain, words = min(
            (-len(messages & uncovered), words)
            for words, messages in covered_by.items()
        )
        uncovered -= covered_by[words]
        rows.append(
            (
                label,
                len(rows) + 1,
                words,
                len(covered_by[words]),
                -neg_gain,
                1 - len(uncovered) / n_flagged,
            )
        )
    return rows


def test_condense_exemplars_matches_greedy_set_cover(spark, data_dir):
    source = str(data_dir / "sf0.01")
    coverage_by_label = defaultdict(lambda: defaultdict(set))
    pairs = run_sql(
        f"FROM ({load_job_sql(lexical_pairs)}) WHERE round(sim, 6) >= 0.5 ORDER BY match_rank",
        source,
    )
    best_labels = {}
    for pair in pairs.to_pylist():
        message = pair["uin"], pair["msgid"], pair["words"]
        if best_labels.setdefault(message, pair["label"]) == pair["label"] and not pair[
            "label"
        ].endswith("_NEG"):
            coverage_by_label[pair["label"]][pair["exemplar_words"]].add(message)
    expected = [
        row
        for label, covered_by in coverage_by_label.items()
        for row in greedy_cover(label, covered_by)
    ]
    assert_same_rows(condense_exemplars(spark, source), expected)
