import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from claimsift.llm.url_filter import UrlRule, filter_urls, score_urls
from tests.llm.corpus import assert_input_columns_preserved, generate_words, table
from tests.support import collect_rows

RULES = [
    UrlRule("test", "/", allow=False),
    UrlRule("library.test", "/books/", allow=True),
]


def good_url(number: int, ending: str) -> str:
    return f"https://www.library.{ending}/books/{'-'.join(generate_words(3, number))}"


def bad_url(number: int, ending: str) -> str:
    return (
        f"http://x{number * 7919 % 1000}.prizes.{ending}/win.php?id={number * 104729}"
    )


def make_urls_df(spark, urls):
    return table(spark, [{"url": url} for url in urls], "url string")


def mean_log_likelihood(url: str, examples: list[str], order: int) -> float:
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[i - n : i] for n in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    log_likelihood = 0.0
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_rules_take_precedence_and_models_generalize_to_unmatched_hosts(spark):
    edge_cases = {
        "HTTP://A.Library.TEST/books/É?q=/x#y": (
            "a.library.test",
            "/books/É",
            "library.test/books/",
            "allow",
        ),
        "http://mylibrary.test/books/": ("mylibrary.test", "/books/", "test/", "block"),
        "http://library.test/Books/://x": (
            "library.test",
            "/Books/://x",
            "test/",
            "block",
        ),
        "http://É.test?/": ("É.test", "", None),
        "http://long.example/"
        + "z" * 50_000: ("long.example", "/" + "z" * 50_000, None),
        "library.test/books/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    labelled_urls = [
        make_url(i, "test") for make_url in (good_url, bad_url) for i in range(80)
    ]
    unmatched_urls = [
        make_url(i, "example")
        for make_url in (good_url, bad_url)
        for i in range(100, 130)
    ]
    urls = [*labelled_urls, *unmatched_urls, *edge_cases, *edge_cases]
    rows = collect_rows(
        filter_urls(make_urls_df(spark, urls).withColumn("verdict", lit(1)), RULES)
    )
    assert_input_columns_preserved(rows)
    assert Counter(row["url"] for row in rows) == Counter(urls)
    for row in rows:
        actual = row["host"], row["path"], row["rule"], row["verdict"]
        assert row["verdict"] in ("allow", "block")
        if expected := edge_cases.get(row["url"]):
            assert actual[: len(expected)] == expected
        else:
            assert row["verdict"] == ("allow" if "books" in row["url"] else "block")
            assert (row["rule"] is None) == (row["url"] in unmatched_urls)


@pytest.mark.parametrize("grams_in_tasks", [0, 500, 100_000])
def test_log_ratios_match_reference_implementation(spark, as_if_large, grams_in_tasks):
    urls = [make_url(i, "test") for make_url in (good_url, bad_url) for i in range(25)]
    urls_df = make_urls_df(spark, urls).withColumn(
        "is_example", expr("pmod(xxhash64(url), 5) != 0")
    )
    rows = collect_rows(
        score_urls(
            urls_df,
            col("url").contains("books"),
            order=3,
            grams_in_tasks=grams_in_tasks,
        )
    )
    positives, negatives = (
        [row["url"] for row in rows if row["is_example"] and word in row["url"]]
        for word in ("books", "win")
    )
    for row in rows:
        expected = mean_log_likelihood(row["url"], positives, 3) - mean_log_likelihood(
            row["url"], negatives, 3
        )
        assert row["log_ratio"] == pytest.approx(expected)


@pytest.mark.parametrize("urls", [[], ["http://a.example/"]])
def test_allows_all_urls_without_training_examples(spark, urls):
    result_df = filter_urls(make_urls_df(spark, urls), []).select(
        "accept_probability", "verdict"
    )
    assert list(map(tuple, result_df.collect())) == [(0.5, "allow")] * len(urls)
