"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from rideflow.llm import queries
from rideflow.llm.url_filter import (
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_rows, read_table_rows, collect_sorted_values


def make_pages(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def make_rules(spark, rows=queries.URL_RULES):
    rows = [dict(zip(("verdict", "host", "path"), row, strict=True)) for row in rows]
    return make_df(spark, "verdict string, host string, path string", rows)


def make_labelled_urls(spark, rows):
    return make_df(
        spark, "url string, verdict string", [{"url": u, "verdict": v} for u, v in rows]
    )


def generate_urls(count: int) -> list[tuple[str, str]]:
    rng, urls = random.Random(count), []
    for i in range(count):
        site, *segments = generate_text(rng.randint(2, 5), f"{count} {i}").split()
        benign = f"{site}.{rng.choice(['test', 'example'])}/{'/'.join(segments)}"
        numbered = f"{site}-{rng.getrandbits(20)}.test/"
        tracking = "&".join(
            f"{segment}={rng.getrandbits(30):x}" for segment in segments
        )
        spam = rng.choice([numbered, f"{site}.test/?{tracking}", f"{site}.invalid/a"])
        urls += [(f"https://{benign}", "allow"), (f"https://{spam}", "block")]
    return urls


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_labelled_urls(spark, generate_urls(300)), max_examples=400, trees=5
    )


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "x://awww.example.com/en/#f": ("awww.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/"),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    result_df = apply_rules(make_pages(spark, cases), make_rules(spark))
    expected = [(page_id, *parts) for page_id, parts in enumerate(cases.values())]
    assert (
        collect_sorted_values(result_df, "page_id", "host", "path", "rule") == expected
    )


def test_ties_resolve_to_block_and_rules_with_nulls_are_ignored(spark):
    rules = [("allow", "A.test", "/"), ("block", "a.test", "/"), (None, "a.test", "/x")]
    result_df = apply_rules(
        make_pages(spark, ["http://a.test/x"]), make_rules(spark, rules)
    )
    assert collect_sorted_values(result_df, "verdict") == ["block"]


def test_extracts_lexical_features(spark):
    rule_results_df = apply_rules(
        make_pages(spark, ["a://b-1.c/d/e?f=2&g#h&i"]), make_rules(spark, [])
    )
    (features,) = collect_rows(rule_results_df.withColumns(lexical_features()))
    count_columns = ("length", "host_depth", "path_depth", "host_hyphens", "parameters")
    assert [features[name] for name in count_columns] == [23, 2, 2, 1, 2]
    assert (features["digit_ratio"], 2 ** features["host_entropy"]) == pytest.approx(
        (2 / 23, 5)
    )


def test_model_classifies_unseen_urls_without_overriding_rules(spark, model):
    unseen = generate_urls(200)
    pages_df = make_pages(
        spark, ["https://ours.invalid/a", *(url for url, _ in unseen)]
    )
    rule_results_df = apply_rules(
        pages_df, make_rules(spark, [("allow", "ours.invalid", "/")])
    )
    allowlisted, *predictions = collect_sorted_values(
        classify_urls(rule_results_df, model), "page_id", "verdict", "block_score"
    )
    assert allowlisted[1] == "allow" and allowlisted[2] > 0.5
    assert sum(
        row[1] == verdict for row, (_, verdict) in zip(predictions, unseen)
    ) >= 0.95 * len(unseen)


def test_assigns_verdict_to_every_edge_case_row(spark, model):
    pages_df = make_pages(
        spark, [None, "", "http://" + "a." * 20_000 + "com/" + "é" * 50_000]
    )
    actual = collect_rows(
        classify_urls(apply_rules(pages_df.union(pages_df), make_rules(spark)), model)
    )
    assert len(actual) == 6
    assert all(row["verdict"] and 0 <= row["block_score"] <= 1 for row in actual)
    assert classify_urls(
        apply_rules(make_pages(spark, []), make_rules(spark)), model
    ).isEmpty()


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [([], "allow"), ([("u", "allow"), ("u", "block"), ("v", None)], "block")],
)
def test_empty_or_single_class_labels_yield_constant_verdict(spark, labels, verdict):
    rule_results_df = apply_rules(
        make_pages(spark, ["http://a.test/"]), make_rules(spark, [])
    )
    result_df = classify_urls(
        rule_results_df, fit_url_model(make_labelled_urls(spark, labels))
    )
    assert collect_sorted_values(result_df, "verdict") == [verdict]


def test_sample_verdicts_follow_rules_with_model_fallback(spark, sample):
    urls = {row["page_id"]: row["url"] for row in read_table_rows(sample, "pages")}
    actual = collect_rows(queries.url_verdicts(spark, sample))
    assert sorted(row["page_id"] for row in actual) == sorted(urls)
    for row in actual:
        matching_rules = {
            host + path: verdict
            for verdict, host, path in queries.URL_RULES
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        }
        assert f"://{row['host']}{row['path']}" in urls[row["page_id"]]
        assert row["rule"] == max(matching_rules, key=len, default=None)
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == matching_rules.get(row["rule"], model_verdict)
