"""Test URL rules on handwritten cases and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from orderlens.llm import url_filter
from orderlens.llm.queries import URL_RULES
from orderlens.llm.url_filter import classify_urls, match_rules, train_url_model
from tests.llm.corpus import (
    collect_and_check_passthrough,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_tuples

URL_RULE_CASES = [
    (
        "https://A.Example.ORG/es/x?q=/#f",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("http://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("x://É.com/fr/://y.org/", "É.com", "/fr/://y.org/", "com/fr/", "allow"),
    ("https://example.org", "example.org", "", None, None),
    ("https://example.org?/es/", "example.org", "", None, None),
    ("https://a.net/" + "é1/" * 20_000, "a.net", "/" + "é1/" * 20_000, None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, verdict string")
    )


def generate_labelled_urls(rng, count):
    for _ in range(count):
        domain, page = generate_text(rng, 2).split()
        benign_url = f"https://{domain}.{rng.choice(['com', 'org', 'top'])}/{page}/{rng.randrange(99)}"
        spam_urls = [
            f"http://{rng.getrandbits(60):x}.com/{page}",
            f"https://{domain}.com/{page}/{page}.exe",
            f"{benign_url}?a=1&b={domain}&c=3&d=4",
        ]
        yield (
            (benign_url, "allow")
            if rng.random() < 0.6
            else (rng.choice(spam_urls), "block")
        )


def test_longest_matching_rule_takes_precedence(spark):
    matched_df = match_rules(
        pages(spark, [(row[0], "stale") for row in URL_RULE_CASES]), URL_RULES
    )
    actual = collect_and_check_passthrough(
        matched_df, "url", "host", "path", "rule", "verdict"
    )
    assert actual == sort_rows(URL_RULE_CASES)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = {"a.org/": "allow", "org/xy": "block"}
    matched_df = match_rules(pages(spark, [("http://a.org/xy", None)]), rules)
    assert collect_tuples(matched_df, "rule", "verdict") == [("org/xy", "block")]


def test_model_classifies_held_out_urls_and_rules_override_predictions(spark):
    rng = random.Random(1)
    edge_cases = [(None, "block"), ("", "allow"), ("http://unlabelled.org/", None)]
    model = train_url_model(
        pages(spark, [*generate_labelled_urls(rng, 1500), *edge_cases]),
        max_urls=800,
        trees=5,
    )

    held_out = dict(generate_labelled_urls(rng, 500))
    urls = [*held_out, *(row[0] for row in URL_RULE_CASES)]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in urls]), {"org/e": "block"}, model
    )
    assert not any(
        operator in physical_plan(classified_df) for operator in ("Exchange", "Python")
    )
    actual = {
        url: rest
        for url, *rest in collect_and_check_passthrough(
            classified_df, "url", "rule", "verdict"
        )
    }
    unmatched_urls = [url for url in held_out if actual[url][0] is None]
    assert sum(actual[url][1] == held_out[url] for url in unmatched_urls) > 0.97 * len(
        unmatched_urls
    )
    assert {verdict for rule, verdict in actual.values() if rule} == {"block"}
    assert {verdict for _, verdict in actual.values()} == {"allow", "block"}


@pytest.mark.parametrize(
    "verdicts, expected", [([], "allow"), ([None, "block"], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, verdicts, expected):
    model = train_url_model(
        pages(spark, [("http://a.org/", verdict) for verdict in verdicts])
    )
    assert collect_tuples(
        classify_urls(pages(spark, [(None, None)]), {}, model), "verdict"
    ) == [(expected,)]
    assert classify_urls(pages(spark, []), URL_RULES, model).isEmpty()


def test_entropy(spark):
    urls_df = pages(
        spark, [(text, None) for text in ["", "aaaa", "abab", "é/1\U0001f5b1/"]]
    )
    for text, entropy in collect_tuples(
        urls_df.select("url", url_filter._entropy(urls_df.url))
    ):
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert entropy == pytest.approx(-sum(p * math.log2(p) for p in probabilities))
