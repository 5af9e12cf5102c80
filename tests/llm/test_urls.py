"""Tests for rule-based URL filtering and the fallback n-gram models trained on rule matches."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from stationcast.llm import queries, queries_sql, urls
from stationcast.llm.urls import (
    ALLOW,
    BLOCK,
    ModelSettings,
    Rule,
    drop_blocked_urls,
    judge_urls,
)
from stationcast.sources.tables import create_small_table
from tests.llm.corpus import (
    sort_rows,
    collect_sorted_tuples,
    with_colliding_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows, run_sql


def make_pages_df(spark, rows):
    return with_colliding_columns(
        create_small_table(spark, rows, "page_id long, url string")
    )


def make_url(page_id, domain_suffix):
    """Generate a synthetic URL, using spam keywords for odd page IDs."""
    rng = random.Random(page_id)
    spam_words = rng.choices(["casino", "bets", "777", "pills", "free", "xxx"], k=3)
    first, second, third = spam_words if page_id % 2 else generate_words(3, page_id)
    return f"http://{first}-{second}.{domain_suffix}/{third}"


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/de/" + "x" * 20_000
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
        ),
        (2, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
        (3, "http://badexample.org/es/", "badexample.org", "/es/", "org/"),
        (4, "http://example.org?to=http://a.com/de/", "example.org", "", None),
        (5, "http://É.com/FR/", "É.com", "/FR/", None),
        (6, f"x://com{long_path}", "com", long_path, "com/de/"),
        (7, "example.org/es/", "", "", None),
        (8, "", "", "", None),
        (None, None, "", "", None),
        (None, None, "", "", None),
    ]
    results = judge_urls(
        make_pages_df(spark, [case[:2] for case in cases]), queries.URL_RULES
    ).toArrow()
    expected = sort_rows((page_id, *fields) for page_id, _, *fields in cases)
    assert (
        collect_sorted_tuples(results.select(["page_id", "host", "path", "rule"]))
        == expected
    )
    verdicts = dict(collect_sorted_tuples(results.select(["page_id", "verdict"])))
    assert [verdicts[page_id] for page_id in (1, 2, 3, 6)] == [
        BLOCK,
        BLOCK,
        ALLOW,
        BLOCK,
    ]
    assert set(verdicts.values()) == {ALLOW, BLOCK}


def test_unmatched_hosts_are_classified_by_ngram_models(spark):
    rows = [
        (page_id, make_url(page_id, "invalid" if page_id % 2 else "test"))
        for page_id in range(600)
    ]
    rows += [(page_id, make_url(page_id, "example")) for page_id in range(600, 800)]
    classified_df = judge_urls(
        make_pages_df(spark, rows),
        [Rule(ALLOW, "test", "/"), Rule(BLOCK, "invalid", "/")],
    )
    unmatched_rows = collect_sorted_tuples(
        classified_df.where("rule IS NULL"), "page_id", "verdict"
    )
    assert len(unmatched_rows) == 200
    assert (
        sum((verdict == BLOCK) == page_id % 2 for page_id, verdict in unmatched_rows)
        >= 196
    )


def test_filter_trains_on_labels_without_rules_and_preserves_columns(spark):
    labels = [
        (make_url(page_id, "test"), BLOCK if page_id % 2 else ALLOW)
        for page_id in range(600)
    ]
    labels += [
        (None, ALLOW),
        (make_url(1, "test"), None),
        (make_url(2, "test"), "unsure"),
    ]
    labels_df = create_small_table(spark, labels, "url string, verdict string")
    rows = [(page_id, make_url(page_id, "test")) for page_id in range(600, 620)] * 2 + [
        (None, None)
    ]
    filtered_df = drop_blocked_urls(make_pages_df(spark, rows), labelled=labels_df)
    assert_same_rows(filtered_df, make_pages_df(spark, rows[::2]))


def test_scores_url_with_invalid_utf8(spark):
    # The last URL deliberately contains invalid UTF-8.
    rows = [
        (1, b"http://aa.org/aa"),
        (2, b"http://bb.com/de/bb"),
        (3, b"http://a.org/\xff\xc3"),
    ]
    raw_df = create_small_table(spark, rows, "page_id long, url binary")
    classified_df = judge_urls(
        raw_df.withColumn("url", raw_df["url"].cast("string")), queries.URL_RULES
    )
    scored_df = classified_df.where("score IS NOT NULL")
    assert collect_sorted_tuples(scored_df, "page_id", "verdict") == [
        (1, ALLOW),
        (2, BLOCK),
        (3, ALLOW),
    ]


def test_counts_ngrams_by_code_point_for_any_address_length(spark):
    addresses = ["", "a\n🙂é🙂", "é/" * 500_000]
    padded = [urls.START * 2 + address + urls.END for address in addresses]
    expected = Counter(text[i : i + 3] for text in padded for i in range(len(text) - 2))
    examples_df = create_small_table(spark, zip(addresses), "address string")
    assert dict(collect_sorted_tuples(urls.count_ngrams(examples_df, 2))) == expected


def test_minority_class_is_pruned_relative_to_its_own_size(spark):
    rows = [(ALLOW, "aa", 10**12), (BLOCK, "bb", 4)]
    ngrams_df = create_small_table(
        spark, rows, "verdict string, gram string, count long"
    )
    assert urls.fit_models(ngrams_df, ModelSettings(order=1))[BLOCK]["b"] == (
        {"b": 0.5},
        0.5,
    )


@pytest.mark.parametrize("max_grams", [100_000, 12])
def test_context_probabilities_sum_to_one_even_when_pruned(spark, max_grams):
    rows = [(ALLOW, address) for address in ("abab", "abb", "baab", "a", "bbba")] * 2
    examples_df = create_small_table(spark, rows, "verdict string, address string")
    settings = ModelSettings(order=2, max_grams=max_grams)
    model = urls.fit_models(urls.count_ngrams(examples_df, 2), settings)[ALLOW]
    assert model[""][0] == pytest.approx(
        {"a": 14 / 46, "b": 18 / 46, urls.END: 10 / 46}
    )
    assert (
        sum(len(probs) for context, (probs, _) in model.items() if len(context) == 2)
        == 16
    )
    for probs, backoff_weight in model.values():
        assert sum(probs.values()) + backoff_weight == pytest.approx(1)


def test_rare_ngram_is_retained_when_counts_are_skewed(spark):
    rows = [(BLOCK, "aa", 10**12), (BLOCK, "bb", 4)]
    ngrams_df = create_small_table(
        spark, rows, "verdict string, gram string, count long"
    )
    assert urls.fit_models(ngrams_df, ModelSettings(order=1))[BLOCK]["b"] == (
        {"b": 0.5},
        0.5,
    )


def test_join_scoring_of_large_models_matches_broadcast_scoring(spark):
    rows = [
        (page_id, make_url(page_id, "invalid" if page_id % 2 else "test"))
        for page_id in range(100)
    ]
    rows += [
        (page_id, make_url(page_id, "é🙂.example")) for page_id in range(100, 130)
    ] + [(None, None)] * 30
    rules = [Rule(ALLOW, "test", "/"), Rule(BLOCK, "invalid", "/")]
    broadcast_df, joined_df = (
        judge_urls(
            make_pages_df(spark, rows),
            rules,
            ModelSettings(order=3, max_grams=max_grams),
        )
        for max_grams in (100_000, 100)
    )
    assert joined_df.dtypes == broadcast_df.dtypes
    assert_same_rows(joined_df, broadcast_df)


def test_log_likelihood_interpolates_orders_and_averages_per_character():
    model = {"": ({"a": 0.5}, 0.5), "a": ({urls.END: 0.75}, 0.25)}
    expected = (math.log(0.5 + 0.5 / 256) + math.log(0.75 + 0.25 * 0.5 / 256)) / 2
    assert urls.mean_log_likelihood(model, "a", order=2) == pytest.approx(expected)


def test_calibration_recovers_logistic_coefficients(spark):
    rng = random.Random(1)
    scores = [rng.uniform(-2, 2) for _ in range(5000)]
    rows = [
        (s, BLOCK if rng.random() < 1 / (1 + math.exp(1 - 3 * s)) else ALLOW)
        for s in scores
    ]
    coefficients = urls.calibrate(
        create_small_table(spark, rows, "score double, verdict string")
    )
    assert coefficients == pytest.approx((3, -1), abs=0.2)


def test_only_rules_block_when_training_data_has_one_class(spark):
    rows = [(1, "http://a.com/de/1"), (2, "http://a.net/de/1")]
    classified_df = judge_urls(make_pages_df(spark, rows), queries.URL_RULES)
    assert collect_sorted_tuples(classified_df, "page_id", "verdict", "score") == [
        (1, BLOCK, None),
        (2, ALLOW, None),
    ]


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [Rule(ALLOW, "a.com", "/"), Rule(BLOCK, "com", "/de")]
    classified_df = judge_urls(make_pages_df(spark, [(1, "http://a.com/de")]), rules)
    assert collect_sorted_tuples(classified_df, "verdict") == [(BLOCK,)]


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(make_pages_df(spark, []), []).count() == 0


def test_report_rule_verdicts_match_reference_sql(spark, medium_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    classified_df = queries.url_filter(spark, medium_dir)
    rule_matches_df = classified_df.select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_rows(rule_matches_df, run_sql(queries_sql.URL_RULE_MATCHES, medium_dir))
