import random

import pytest

from millwright.llm.queries import URL_RULES, url_verdicts
from millwright.llm.urls import UrlModel, classify_urls, label_by_terms, train_url_model
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import documents, generate_text

PAGES_SCHEMA = "page_id long, url string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17\n": (
            "example.org",
            "/en/17\n",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?next=http://example.com/de/": (
            "example.org",
            "",
            None,
            "allow",
        ),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"://com/de/{'x' * 50_000}": ("com", f"/de/{'x' * 50_000}", "com/de/", "block"),
    }
    pages_df = documents(
        spark,
        [(page_id, url) for url in cases for page_id in (1, 1, None)],
        PAGES_SCHEMA,
    )
    expected = [
        (page_id, *result) for result in cases.values() for page_id in (1, 1, None)
    ]
    assert_same_rows(
        classify_urls(pages_df, URL_RULES, UrlModel(0.0)).drop("score"), expected
    )


def test_large_blocklist_supports_host_only_and_mixed_case_rules(spark):
    rules = {f"Site{i}.example": "block" for i in range(5000)} | {
        "site7.example/open": "allow"
    }
    cases = {
        "http://site7.example": ("Site7.example", "block"),
        "http://a.SITE7.example/open/1": ("site7.example/open", "allow"),
        "http://site4999.example/open": ("Site4999.example", "block"),
        "http://mysite7.example/": (None, "allow"),
    }
    classified_df = classify_urls(
        documents(spark, enumerate(cases), PAGES_SCHEMA), rules, UrlModel(0.0)
    )
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert_same_rows(classified_df.select("page_id", "rule", "verdict"), expected)


def test_rejects_invalid_verdict(spark):
    with pytest.raises(ValueError, match="blok"):
        classify_urls(
            documents(spark, [], PAGES_SCHEMA), {"example.org/": "blok"}, UrlModel(0.0)
        )


def test_model_generalises_to_held_out_urls(spark):
    # Synthetic URLs: readable article paths (allowed) and random hosts with tracking parameters (blocked).
    def make_labelled_url(seed: int) -> tuple[str, bool]:
        rng = random.Random(seed)
        words = generate_text(seed, 4).split()
        if seed % 3:
            return (
                f"https://{words[0]}.example/{'/'.join(words[rng.randint(1, 3) :])}{'?p=2' * (seed % 2)}",
                False,
            )
        query = "&".join(
            f"{word}={rng.randrange(999)}" for word in words[: rng.randrange(4)]
        )
        return (
            f"http://{rng.getrandbits(32):x}.{rng.choice(['invalid', 'example'])}/{words[0]}?{query}",
            True,
        )

    training_rows = [
        *map(make_labelled_url, range(900)),
        (None, True),
        ("http://a.example/", None),
    ]
    model = train_url_model(
        spark.createDataFrame(training_rows, "url string, blocked boolean"),
        max_rows=600,
        n_trees=3,
    )
    pages_df = documents(
        spark,
        [
            *[(seed, make_labelled_url(seed)[0]) for seed in range(900, 1200)],
            (1, None),
            (2, "://🙂"),
        ],
        PAGES_SCHEMA,
    )
    verdicts = dict(
        as_tuples(classify_urls(pages_df, {}, model).select("page_id", "verdict"))
    )
    assert len(verdicts) == 302
    assert (
        sum(
            (verdicts[seed] == "block") == make_labelled_url(seed)[1]
            for seed in range(900, 1200)
        )
        >= 290
    )


def test_abusive_hosts_without_a_rule_are_blocked(spark, medium_fleet):
    unmatched_rows = as_tuples(
        url_verdicts(spark, medium_fleet)
        .where("rule IS NULL")
        .select("host", "verdict")
    )
    assert {("-" in host, verdict) for host, verdict in unmatched_rows} == {
        (True, "block"),
        (False, "allow"),
    }


def test_handles_empty_input(spark):
    pages_df = documents(spark, [], PAGES_SCHEMA)
    assert (
        classify_urls(
            pages_df, URL_RULES, train_url_model(label_by_terms(pages_df))
        ).count()
        == 0
    )
