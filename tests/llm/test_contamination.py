"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from tallylake.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from tallylake.operators.frames import create_local_df
from tests.llm.support import collect_by_doc_id, make_documents_df, text
from tests.support import rows

RACE_QUESTION_TEMPLATE = (
    "{0} runs {1} {2} before lunch while {3} runs {4} {5} after lunch, so how much further than "
    "{6} does {7} run if both keep their pace?"
)
ORIGINAL_QUESTION = RACE_QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Ann"
)
SHORT_QUESTION = "which planet has the most rings"
ARITHMETIC_QUESTION = "12 + 7 - 3 * 4 + 19 - 8 / 2 + 6 + 1 = 30"
CHINESE_QUESTION = "小明有三个苹果又买了五个请问他现在一共有多少个"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, ARITHMETIC_QUESTION),
    (4, text("long", 60)),
    (5, CHINESE_QUESTION),
]
BENCHMARK_ITEMS += [(6, None), (7, ""), (8, "the most"), (None, text("no id", 20))]

# Maps each passage to the expected item IDs and whether the match is re-parameterised.
CASES = {
    ORIGINAL_QUESTION: ([1], False),
    ORIGINAL_QUESTION.upper().replace(" ", " |\n"): ([1], False),
    RACE_QUESTION_TEMPLATE.format(
        "Émile", "twelve", "km", "Kim", "1,200.5", "km", "Émile", "Kim"
    ): ([1], True),
    RACE_QUESTION_TEMPLATE.format("Eve", 4, "km", "Kim", 9, "km", "Max", "Joe"): (
        [],
        False,
    ),
    RACE_QUESTION_TEMPLATE.format("Eve", 4, "km", "Eve", 9, "km", "Eve", "Eve"): (
        [],
        False,
    ),
    RACE_QUESTION_TEMPLATE.format("Eve", 4, "km", "Kim", 9, "hours", "Eve", "Kim"): (
        [],
        False,
    ),
    f"{SHORT_QUESTION}? {ARITHMETIC_QUESTION}": ([2, 3], False),
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": ([], False),
    text("long", 13): ([4], False),
    text("long", 12): ([], False),
    f"题目{CHINESE_QUESTION}答案": ([5], False),
    "which planet has the most moons": ([], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_flags_verbatim_and_consistently_reparameterised_items(spark, benchmark):
    texts = [
        f"{text(n, 40)} {passage} {text(-n, n % 2 * 40)}"
        for n, passage in enumerate(CASES)
    ]
    results = collect_by_doc_id(
        flag_contamination(make_documents_df(spark, texts), benchmark)
    )
    actual = [
        (results[n].item_ids, results[n].reparameterised) for n in range(len(CASES))
    ]
    assert dict(zip(CASES, actual)) == CASES
    assert all(row.contaminated == bool(row.item_ids) for row in results.values())


def test_matches_slot_heavy_questions_with_different_values(spark):
    drive_template = (
        "{} drove {} {} in {} hours. {} drove {} {} in {} hours. Who drove faster?"
    )
    run_template = (
        "{0} ran {1} {2} on {3} and {4} {2} on {5}. How many {2} did {6} run?"
    )
    mean_template = "the mean of {} is what"
    items = [
        drive_template.format("Tom", 120, "miles", 2, "Ann", 90, "miles", 3),
        run_template.format("Tom", 3, "miles", "Monday", 5, "Tuesday", "Tom"),
        mean_template.format(list(range(30))),
        "Convert 5 miles to km",
    ]
    cases = {
        drive_template.format("Eve", 200, "km", 4, "Kim", 150, "km", 5): [(0, 17)],
        drive_template.format("Eve", 200, "km", 4, "Eve", 150, "km", 5): [],
        run_template.format("Eve", 4, "km", "Friday", 7, "Sunday", "Eve"): [(1, 17)],
        run_template.format("Eve", 4, "km", "Friday", 7, "Sunday", "Kim"): [],
        mean_template.format(list(range(50, 80))): [(2, 35)],
        str(list(range(50, 90))): [],
        "Walk 9 days to weeks": [],
        "Convert 5 Miles To Km": [(3, 5)],
    }
    benchmark_df = create_local_df(
        spark, enumerate(items), "item_id bigint, text string"
    )
    leaks_df = MatchConfig().leaks(make_documents_df(spark, list(cases)), benchmark_df)
    assert rows(leaks_df, "document.doc_id", "item_id", "n_matched") == [
        (doc_id, *leak)
        for doc_id, expected in enumerate(cases.values())
        for leak in expected
    ]


def test_drops_contaminated_documents_regardless_of_match_position(spark, benchmark):
    long_text = f"{text(1, 200_000)} {ORIGINAL_QUESTION}"
    docs_df = make_documents_df(
        spark, [long_text, text("no id", 20), "clean", "", None]
    )
    assert rows(drop_contaminated(docs_df, benchmark), "doc_id") == [(2,), (3,), (4,)]
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == 5
