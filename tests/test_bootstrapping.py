"""Tests that compare the iterative bootstrapping jobs with pure-Python reference implementations.

All chat text is synthetic.
"""

from collections import Counter, defaultdict
from itertools import count

from chatsieve.plans.exemplars.growth import exemplar_bootstrap
from chatsieve.plans.wordlists.growth import lexicon_bootstrap
from tests.brute_force import ReferenceTables, tokens
from tests.support import assert_same_rows, make_source


def reference_lexicon_growth(tables: ReferenceTables) -> list[tuple]:
    messages = [set(tokens(words)) for _, _, words in tables.messages]
    doc_freq = Counter(word for words in messages for word in words)
    known_words = set(tables.obvious)
    rows = []
    for round_no in count(1):
        suspect_freq = Counter(
            word
            for words in messages
            if len(words & known_words) >= 2
            for word in words - known_words
        )
        new_words = [
            word
            for word in suspect_freq
            if doc_freq[word] >= 5 and 5 * suspect_freq[word] >= 4 * doc_freq[word]
        ]
        if not new_words:
            break
        rows += [
            (word, round_no, doc_freq[word], suspect_freq[word]) for word in new_words
        ]
        known_words.update(new_words)
    return rows


def reference_promotions(tables: ReferenceTables) -> list[tuple]:
    n_senders = Counter(
        words for _, words in {(uin, words) for uin, _, words in tables.suspicious}
    )
    exemplars, rows = set(tables.online_exemplars), []
    for round_no in (1, 2, 3):
        candidates, exemplar_texts = defaultdict(list), {
            words for _, words in exemplars
        }
        for words in sorted(
            n_senders.keys() - exemplar_texts, key=lambda text: (-n_senders[text], text)
        ):
            match = tables.best_match(words, exemplars)
            if (
                match
                and not match.label.endswith("_NEG")
                and 0.5 <= round(match.sim, 6) < 0.8
            ):
                candidates[match.label].append(
                    (
                        words,
                        match.label,
                        round_no,
                        match.words,
                        match.sim,
                        n_senders[words],
                    )
                )
        rows += [
            row
            for label_candidates in candidates.values()
            for row in label_candidates[:10]
        ]
        exemplars.update((label, words) for words, label, *_ in rows)
    return rows


def test_lexicon_bootstrap_matches_reference(spark, awkward):
    expected = reference_lexicon_growth(ReferenceTables(awkward))
    assert len({row[1] for row in expected}) > 1
    assert_same_rows(lexicon_bootstrap(spark, awkward), expected)


def test_lexicon_bootstrap_iterates_until_convergence(spark, tmp_path):
    # Each text in the chain is sent four times as often as the next, so exactly 80% of its new word's messages are suspect.
    text_counts = {"a b c": 80, "a c d": 20, "a d e": 5, "a b rare": 4}
    messages = [
        (str(i), "m", words)
        for words, n_senders in text_counts.items()
        for i in range(n_senders)
    ]
    source = make_source(
        tmp_path, messages=messages, obvious_words=[("A", "a"), ("B", "b")]
    )
    assert_same_rows(
        lexicon_bootstrap(spark, source),
        [("c", 1, 100, 80), ("d", 2, 25, 20), ("e", 3, 5, 5)],
    )


def test_exemplar_bootstrap_matches_reference(spark, awkward):
    expected = reference_promotions(ReferenceTables(awkward))
    assert len({row[2] for row in expected}) > 1
    assert_same_rows(exemplar_bootstrap(spark, awkward), expected)


def test_exemplar_bootstrap_promotes_one_campaign_variant_per_round(spark, tmp_path):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 8)) for start in (0, 3, 6, 9, 12)
    ]
    source = make_source(
        tmp_path,
        messages=[("u", "m", words) for words in texts],
        exemplars=[("A", texts[0])],
        lexicon=[f"w{i}" for i in range(20)],
        online_types=["A"],
    )
    promoted_df = exemplar_bootstrap(spark, source).select(
        "round_no", "words", "parent_words"
    )
    assert_same_rows(
        promoted_df,
        [(round_no, texts[round_no], texts[round_no - 1]) for round_no in (1, 2, 3)],
    )
