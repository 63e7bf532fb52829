"""Test site rules against hand-computed results and mined rules against brute-force counts.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql
from millrace.llm.url_filter import (
    content_verdict,
    mine_rules,
    with_mined_verdict,
    with_site_rule,
)
from tests.llm.corpus import query_corpus_rows, physical_plan
from tests.support import make_df, sort_rows, collect_rows

LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = [
        (None, "", "", None, None),
        ("a.net/en/", "", "", None, None),
        ("http://a.net", "a.net", "", None, None),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, None),
        ("http://a.net:80/x", "a.net:80", "/x", None, None),
        (
            "x://É.Example.NET/en/A?q=/b#c",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.com/de", "example.com", "/de", None, None),
        (
            "://example.com/de/\n://b/",
            "example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        ("http://a.org?to=/fr/", "a.org", "", None, None),
    ]
    pages = make_df(spark, "url string, host int", [(row[0], 1) for row in expected])
    assert collect_rows(with_site_rule(pages, queries.SITE_RULES)) == sort_rows(
        expected
    )


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("basket", [1, 10])
def test_mined_rules_match_brute_force_counts(spark, basket):
    rng = random.Random(0)
    labelled = []
    itemset_counts = Counter()
    rule_counts = Counter()
    for _ in range(600):
        words = sorted(
            rng.sample(["free", "bets", "news", "pills", "school", "shop"], 3)
        )
        is_blocked = (
            {"free", "bets"} <= set(words) or "pills" in words and rng.random() < 0.97
        )
        verdict = "block" if is_blocked else "allow"
        labelled.append((f"http://{'-'.join(words)}/{rng.randrange(99)}", verdict))
        itemsets = [itemset for n in (1, 2, 3) for itemset in combinations(words, n)]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = {
        rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items() if n >= 30
    }
    confidences = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.95
    }
    expected = [
        (
            [f"host:{word}" for word in words],
            verdict,
            rule_counts[words, verdict],
            confidence,
        )
        for (words, verdict), confidence in confidences.items()
        if not any(
            set(other_words) < set(words)
            and other_verdict == verdict
            and other_confidence >= confidence
            for (other_words, other_verdict), other_confidence in confidences.items()
        )
    ]
    rules = mine_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, labelled),
        min_support=0.05,
        tokens_per_url=basket,
    )
    assert collect_rows(
        rules, "tokens", "verdict", "support", "confidence"
    ) == sort_rows(expected)

    unseen = [
        ("https://BETS.free.example/", "block"),
        ("https://free.example/bets", "allow"),
    ]
    unseen += [
        (None, "allow"),
        ("", "allow"),
        ("http://pills/" + "long/" * 20_000, "block"),
    ] * 2
    pages = make_df(spark, LABELLED_URLS_SCHEMA, unseen).withColumns(
        {"mined_rule": F.lit(1), "has": F.lit(2)}
    )
    classified_df = with_mined_verdict(pages, rules)
    assert classified_df.columns == [
        "url",
        "verdict",
        "has",
        "mined_rule",
        "mined_verdict",
    ]
    assert collect_rows(classified_df, "url", "mined_verdict") == sort_rows(unseen)


def test_mines_frequent_url_with_many_tokens_without_enumerating_all_subsets(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled = [(f"http://bad/{path}", "block")] * 25_000 + [
        ("http://good/", "allow")
    ] * 500
    rules = mine_rules(
        make_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*labelled, (None, "block"), ("http://bad/", None)],
        )
    )
    assert (
        collect_rows(rules, "verdict", "support")
        == [("allow", 500)] + [("block", 25_000)] * 65
    )


def test_finds_rule_among_least_informative_tokens_of_long_url(spark):
    site = "http://" + ".".join(a + b for a in "abcdef" for b in "abcde")
    labelled = [(f"{site}/free/bets", "block")] * 40 + [(f"{site}/", "allow")] * 4
    labelled += [(f"{site}/{word}", "allow") for word in ("free", "bets")] * 4
    labelled += [(f"http://news/{word}", "allow") for word in ("free", "bets")] * 30
    rules = mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, labelled))
    expected = [(["host:news"], "allow", 60), (["path:bets", "path:free"], "block", 40)]
    assert collect_rows(rules, "tokens", "verdict", "support") == expected


def test_allows_all_urls_when_there_are_no_labels(spark):
    empty_df = make_df(spark, LABELLED_URLS_SCHEMA, [])
    rules = mine_rules(empty_df)
    classified_df = with_mined_verdict(
        make_df(spark, "url string", [("http://a/",)]), rules
    )
    assert collect_rows(classified_df) == [("http://a/", None, "allow")]
    assert with_mined_verdict(with_site_rule(empty_df, []), rules).collect() == []


def test_selects_highest_ranked_matching_rule(spark):
    rng = random.Random(1)
    words = ["a", "b", "c", "d", "e"]
    itemsets = [itemset for n in (1, 2, 3) for itemset in combinations(words, n)]
    rules = [
        (
            f"host:{itemset[-1]}",
            [f"host:{word}" for word in itemset],
            rng.choice(["allow", "block"]),
        )
        + (rng.choice([5, 6]), rng.choice([0.96, 1.0]))
        for itemset in itemsets
    ]
    expected = []
    for itemset in [*itemsets, words]:
        matches = [
            rule
            for rule in rules
            if set(rule[1]) <= {f"host:{word}" for word in itemset}
        ]
        best = min(
            matches, key=lambda rule: (-rule[4], -rule[3], len(rule[1]), rule[1])
        )
        expected.append((f"http://{'.'.join(itemset)}/", " ".join(best[1]), best[2]))
    schema = "key string, tokens array<string>, verdict string, support long, confidence double"
    pages = make_df(spark, "url string", [row[:1] for row in expected])
    assert collect_rows(
        with_mined_verdict(pages, make_df(spark, schema, rules))
    ) == sort_rows(expected)


def test_content_verdict_uses_only_descriptive_html_elements(spark):
    expected = [
        (None, None),
        ("", None),
        ("<TITLE>Best Casino</TITLE>", "block"),
        ('<footer class="x"><b>Cheap</b> pills', "block"),
        (
            '<title>Alphabets</title><p>A casino.</p><h1><a href="/poker">News</a></h1>',
            "allow",
        ),
        ("<title>" + "<i>long " * 50_000, "allow"),
    ]
    pages = make_df(spark, "html string", [row[:1] for row in expected])
    assert collect_rows(pages.withColumn("label", content_verdict())) == sort_rows(
        expected
    )


def test_sample_pages_match_reference_sql_and_held_out_labels(spark, data_root):
    result = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    site_verdicts = result.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    expected = query_corpus_rows(queries_sql.SITE_RULE_VERDICTS, data_root / "sf0.1")
    assert collect_rows(site_verdicts, *result.columns[:5]) == expected
    assert set(collect_rows(result.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }
    assert "Python" not in physical_plan(result)

    held_out = result.filter("held_out")
    confusion_matrix = Counter(collect_rows(held_out, "label", "mined_verdict"))
    errors = confusion_matrix["allow", "block"] + confusion_matrix["block", "allow"]
    assert confusion_matrix["block", "block"] > max(10, 9 * errors)
