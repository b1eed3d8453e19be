import random

from pyspark.sql.functions import col, lit

from kelpline.llm.url_filter import Rule, UrlModel, fit_url_model, classify_urls
from tests.llm.support import table, uses_python_workers

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
ZERO_WEIGHT_MODEL = UrlModel(0.0, [0.0] * 8)


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs on reserved domains, with a keyword in the host or path that predicts the label."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        blocked = rng.random() < 0.4
        keyword = rng.choice(
            ["casino", "pills", "warez"] if blocked else ["library", "garden", "museum"]
        )
        parts = rng.sample(
            [keyword + rng.choice("sxz-"), "".join(rng.choices("abcdefgh", k=6))], 2
        )
        rows.append(
            (f"https://{parts[0]}{rng.randrange(99)}.example.com/{parts[1]}", blocked)
        )
    return rows


def judged(spark, urls, model=ZERO_WEIGHT_MODEL, rules=()) -> dict:
    urls_df = table(spark, [(url,) for url in urls], "url string").withColumns(
        {"host": lit(1), "rule": lit(2)}
    )
    rows = classify_urls(urls_df, model, rules).collect()
    assert len(rows) == len(urls)
    return {row.url: row for row in rows}


def test_parses_hosts_and_paths(spark):
    expected = {
        "HTTP://WWW.Éxample.ORG/A/b?c=/d#e": ("www.Éxample.org", "/A/b"),
        "http://a.example?next=http://b.example/x": ("a.example", ""),
        "ftp://user@a.example:21/#top": ("user@a.example:21", "/"),
        "a.example/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    rows = judged(spark, [*expected, None, ""])
    assert {url: (row.host, row.path) for url, row in rows.items()} == expected
    assert {
        (row.rule, row.block_probability, row.verdict) for row in rows.values()
    } == {(None, 0.5, "allow")}


def test_longest_matching_rule_overrides_model(spark):
    rules = [
        Rule("allow", "org"),
        Rule("block", "example.org", "/en/1"),
        Rule("allow", "a.example.org", "/en"),
    ]
    expected = {
        "http://example.org/en/2": ("org/", "allow"),
        "http://b.example.org/en/10": ("example.org/en/1", "block"),
        "http://a.example.org/en/10": ("example.org/en/1", "block"),
        "http://anexample.org/en/10": ("org/", "allow"),
        "http://example.org": (None, "block"),
        "http://example.borg/": (None, "block"),
    }
    rows = judged(spark, list(expected), UrlModel(3.0, [0.0] * 8), rules)
    assert {url: (row.rule, row.verdict) for url, row in rows.items()} == expected


def test_model_classifies_unseen_urls_without_python_workers(spark):
    model = fit_url_model(
        table(
            spark,
            [*generate_labelled_urls(1, 400), (None, True), ("x", None), ("", False)],
            LABELLED_URLS_SCHEMA,
        )
    )
    result_df = classify_urls(
        table(spark, generate_labelled_urls(2, 400), LABELLED_URLS_SCHEMA), model
    )
    assert (
        result_df.filter((col("verdict") == "block") == col("blocked")).count() >= 395
    )
    assert not uses_python_workers(result_df)

    long_url = "http://abc.example.com/" + "a" * 200_000
    rows = judged(spark, [long_url, long_url + "/casino"], model)
    assert (
        rows[long_url + "/casino"].block_probability > rows[long_url].block_probability
    )


def test_handles_empty_inputs(spark):
    model = fit_url_model(table(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        judged(spark, ["http://casino.example/"], model)[
            "http://casino.example/"
        ].verdict
        == "allow"
    )
    assert judged(spark, [], model) == {}
