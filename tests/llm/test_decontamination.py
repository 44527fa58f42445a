"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from rideflow.llm import queries
from rideflow.llm.decontamination import find_benchmark_leaks, flag_contamination
from rideflow.llm.templates import template_windows
from tests.llm.support import (
    make_corpus,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, collect_sorted_values

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and buys {m} apples for {b}. On the way home {who} gives "
    "{k} of the {m2} apples to {b2}. How many apples does {a2} have left after walking {n} {unit}?"
)


def make_question(
    a="Tom", b="Ann", n=3, m=12, k=5, unit="miles", who="he", **overrides
) -> str:
    values = dict(a=a, b=b, n=n, m=m, k=k, unit=unit, who=who, a2=a, b2=b, m2=m)
    return QUESTION_TEMPLATE.format(**values | overrides)


def make_benchmark(spark, *texts):
    items = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def test_numbers_names_and_units_become_typed_placeholders(spark):
    texts = [
        "If Zoë pays $1,250.50 now, she gets two KG",
        "if Émile PAYS € 3 now he gets 0.5 litres",
        "If Zoë pays $1,250.50 now, she gets two Toms",
        "If Zoë owes $1,250.50 now, she gets two KG",
    ]
    windows_df = template_windows(documents(spark, texts).select("doc_id", "text"), 10)
    first, *others = windows_df.orderBy("doc_id").collect()
    assert [other.key == first.key for other in others] == [True, False, False]
    assert len(first.values) == 5 and others[2].values == first.values


@pytest.mark.usefixtures("inside_the_jvm")
def test_detects_only_copies_and_consistent_variants(spark):
    contaminated = {
        "copy": make_question(),
        "other values": make_question("Maria", "Ivan", 7.5, 40, "nine", "km", "she"),
        "shouted": make_question().upper().replace(" ", "\n "),
        "one more word": make_question().replace("way home", "long way home"),
        "two variants": f"{make_question(a='Lee', m=8)} {make_question(b='Lee', k=8)}",
    }
    clean = {
        "inconsistent": make_question("Maria", "Ivan", a2="Zed", b2="Kim", m2=99),
        "two names for one": make_question(a2="Zed", b2="Kim"),
        "one name for two": make_question(a="Kim", b="Kim", n=4, m=4, k=4),
        "a fragment": " ".join(make_question().split()[:10]),
        "unrelated": "",
    }
    texts = [
        f"{generate_text(20, name)}. {text} {generate_text(20)}"
        for name, text in (contaminated | clean).items()
    ]
    leaks = find_benchmark_leaks(
        documents(spark, texts), make_benchmark(spark, make_question())
    ).collect()
    assert sorted(row.doc_id for row in leaks) == list(range(len(contaminated)))
    assert {row.doc_id: row.changed_slots for row in leaks} == {
        0: 0,
        1: 6,
        2: 0,
        3: 0,
        4: 2,
    }
    assert {row.coverage for row in leaks} == {1.0}


def test_numeric_item_matches_only_identical_numbers(spark):
    numbers = " ".join(map(str, range(100, 120)))
    texts = [f"see {numbers}", " ".join(map(str, range(500, 900)))]
    leaks_df = find_benchmark_leaks(
        documents(spark, texts), make_benchmark(spark, numbers)
    )
    assert collect_sorted_values(leaks_df, "doc_id") == [0]


def test_items_shorter_than_window_match_in_full_alongside_long_items(spark):
    items = [
        "Convert 12 miles into 12 equal laps",
        "Why did Tom thank Ann?",
        make_question(),
    ]
    passages = [
        "convert 12 miles into 12 equal laps",
        "Convert 7 km into 7 equal laps",
        "Why did Maria thank Ivan?",
        make_question(),
        "Convert 7 km into 9 equal laps",
        "Convert 12 miles into 12 equal",
        "Why did Kim thank Kim?",
    ]
    texts = [
        f"{generate_text(20, passage)}. {passage} {generate_text(20)}"
        for passage in passages
    ]
    leaks_df = find_benchmark_leaks(
        documents(spark, [*texts, items[1]]), make_benchmark(spark, *items)
    )
    assert collect_sorted_values(
        leaks_df, "doc_id", "item_id", "changed_slots", "coverage"
    ) == [
        (0, 0, 0, 1.0),
        (1, 0, 2, 1.0),
        (2, 1, 2, 1.0),
        (3, 2, 0, 1.0),
        (7, 1, 0, 1.0),
    ]


@pytest.mark.usefixtures("inside_the_jvm")
def test_variants_of_slot_heavy_items_require_full_template_match(spark):
    def make_sort_question(start: int, count: int) -> str:
        return f"Sort {', '.join(map(str, range(start, start + count)))} by size"

    items = [
        "Convert 12 miles to kilometers",
        "Add 345, 678, 910 and 112",
        "Tom owes Ann $5, Ann owes Kim $7",
        make_sort_question(100, 20),
    ]
    contaminated = [
        "Convert 7 miles to kilometers",
        "Add 1, 22, 333 and 4",
        "Lee owes Zoe €2, Zoe owes Max €9",
        make_sort_question(500, 20),
    ]
    clean = [
        "Convert 7 miles in hours",
        "Pages 1, 22, 333 and 4",
        "Add 5, 5, 5 and 5",
        "Lee owes Lee $2, Lee owes Lee $2",
        make_sort_question(500, 19),
    ]
    texts = [
        f"{generate_text(20, passage)}. {passage} {generate_text(20)}"
        for passage in [*contaminated, *clean]
    ]
    leaks_df = find_benchmark_leaks(
        documents(spark, [*texts, make_sort_question(500, 9)]),
        make_benchmark(spark, *items),
    )
    assert collect_sorted_values(
        leaks_df, "doc_id", "item_id", "changed_slots", "coverage"
    ) == [
        (0, 0, 1, 1.0),
        (1, 1, 4, 1.0),
        (2, 2, 6, 1.0),
        (3, 3, 20, 1.0),
    ]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    leaks = [
        (6, f"{generate_text(100_000, 6)} {make_question()}"),
        (7, make_question()),
        (7, make_question()),
    ]
    benchmark_df = make_benchmark(
        spark, None, "", "too short to tell", make_question(), make_question()
    )
    flagged_df = flag_contamination(
        make_corpus(spark, [*edge_case_rows(), *leaks, (8, "too short to tell")]),
        benchmark_df,
    )
    clean = [(doc_id, False, 0, None) for doc_id in (None, 0, 1, 2, 3, 4, 4, 5)]
    assert collect_sorted_values(
        flagged_df, "doc_id", "contaminated", "items", "item_id"
    ) == [
        *clean,
        *((doc_id, True, 2, 3) for doc_id, _ in leaks),
        (8, False, 0, None),
    ]


def test_handles_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), make_benchmark(spark, make_question())
    ).isEmpty()
    flagged_df = flag_contamination(
        documents(spark, [make_question()]), make_benchmark(spark)
    )
    assert collect_sorted_values(flagged_df, "contaminated") == [False]


def test_sample_matches_substring_search(spark, sample):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    items = [normalize(item["text"]) for item in read_table_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    expected = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    contaminated_df = queries.benchmark_contamination(spark, sample).filter(
        "contaminated"
    )
    assert expected and collect_sorted_values(contaminated_df, "doc_id") == expected
