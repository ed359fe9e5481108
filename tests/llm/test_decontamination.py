import re

import pyarrow.parquet as pq
import pytest

from chatsieve.llm import queries
from chatsieve.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    documents,
    count_ids,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)

# The questions and their variants are synthetic test data.
QUESTION_TEMPLATE = "{} buys {} of pears and gives {} to {}. If {} keeps the rest for {} shop, how much does {} have less?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12 kg", "5 kg", "Ann", "Tom", "his", "Ann"
)
SERIES = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"

CONTAMINATED_DOCS = {
    1: BENCHMARK_QUESTION,
    2: f"{generate_prose(2, 50)}\n{BENCHMARK_QUESTION} {generate_prose(3, 50)}",
    3: QUESTION_TEMPLATE.format(
        "Mary Jane", "3.5 pounds", "two pounds", "Li", "Mary Jane", "her", "Li"
    ),
    4: BENCHMARK_QUESTION.upper().replace(" ", " \n "),
    5: BENCHMARK_QUESTION.lower().replace(".", "").replace(",", ""),
    6: BENCHMARK_QUESTION.replace("keeps", "holds"),
    7: BENCHMARK_QUESTION[: BENCHMARK_QUESTION.index("for")],
    8: f"The series runs {SERIES} and on.",
    9: BENCHMARK_QUESTION.title(),
}
CLEAN = {
    11: generate_prose(11, 300),
    12: QUESTION_TEMPLATE.format("Bob", "7 tons", "2 cups", "Eve", "Max", "his", "Zoe"),
    13: QUESTION_TEMPLATE.format("Bob", "7 tons", "2 tons", "Bob", "Bob", "his", "Bob"),
    14: "A grocer keeps the rest for his shop, how odd.",
    15: " ".join(map(str, range(100))),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (7, BENCHMARK_QUESTION),
        (7, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (8, SERIES),
        (10, None),
        (11, ""),
        (None, "Too short."),
    ]
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def test_detects_question_variants_and_ignores_inconsistent_or_short_matches(
    spark, benchmark
):
    leaks = {
        row.doc_id: row
        for row in find_leaks(
            documents(spark, (CONTAMINATED_DOCS | CLEAN).items()), benchmark
        ).collect()
    }
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == dict.fromkeys(
        CONTAMINATED_DOCS, 7
    ) | {8: 8}
    assert leaks[2][2:] == (50, 75, 26, 0)
    assert leaks[3][2:] == (0, 25, 26, 9)


@pytest.mark.usefixtures("nothing_is_small")
def test_drops_contaminated_documents_without_broadcast(spark, benchmark):
    docs = documents(spark, (CONTAMINATED_DOCS | CLEAN).items(), clashing=True)
    assert count_ids(drop_contaminated(docs, benchmark)) == count_ids(CLEAN.items())


def test_sample_results_are_consistent_with_ngram_overlap(spark, tables, sample_texts):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    items = pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*(extract_ngrams(item, 6) for item in items))
    result_df = queries.benchmark_contamination(spark, tables)
    flagged_ids = set(count_ids(result_df.where("contaminated")))
    assert result_df.count() == len(sample_texts)
    assert (
        flagged_ids
        >= {
            doc_id
            for doc_id, text in sample_texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
    assert flagged_ids <= {
        doc_id
        for doc_id, text in sample_texts.items()
        if extract_ngrams(text, 6) & benchmark_ngrams
    }


def test_plan_uses_broadcast_join_and_tokenizes_once(spark, tables, benchmark):
    plan = get_physical_plan(
        find_leaks(queries.read_table(spark, tables, "documents"), benchmark)
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|SortMergeJoin", plan
    )
    assert plan.count("regexp_extract_all") == 1


def test_handles_edge_case_rows(spark, benchmark):
    contaminated_rows = [
        (None, BENCHMARK_QUESTION),
        (907, BENCHMARK_QUESTION),
        (907, BENCHMARK_QUESTION),
    ]
    docs = documents(spark, edge_case_rows() + contaminated_rows, clashing=True)
    flagged_df = flag_contamination(docs, benchmark)
    clean_df = drop_contaminated(docs, benchmark)
    assert count_ids(flagged_df) == count_ids(docs) and count_ids(
        flagged_df.where("contaminated")
    ) == count_ids(contaminated_rows)
    assert clean_df.dtypes == docs.dtypes and count_ids(clean_df) == count_ids(
        edge_case_rows()
    )


def test_handles_empty_tables(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        documents(spark, CONTAMINATED_DOCS.items()), benchmark.limit(0)
    ).count() == len(CONTAMINATED_DOCS)
