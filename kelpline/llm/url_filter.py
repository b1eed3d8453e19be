"""URL filtering by explicit rules and, where none fits, by logistic regression on hashed character n-grams.

Features and scores are built-in functions, so judging URLs is one pass without a shuffle or any Python.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from kelpline.llm.expressions import (
    nested_literal,
    index_range,
    let,
    lower_ascii,
    null_to_empty,
)
from kelpline.llm.optimize import minimize

NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """Give the ``verdict``, 'allow' or 'block', to a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The log odds that a URL should be blocked: a bias and one weight per hash bucket."""

    bias: float
    weights: list[float]


def extract_host(url: Column | str) -> Column:
    """What follows the first '://' up to '/', '?' or '#', with A to Z lower-cased; empty without '://'."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to '?' or '#'."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _ngram_buckets(part: str, text: Column, buckets: int) -> Column:
    """The buckets of a text's n-grams. Its ends are marked, and all digits read alike."""

    def of(characters: Column) -> Column:
        def grams(size: int) -> Column:
            return transform(
                index_range(F.size(characters) - size + 1),
                lambda start: pmod(
                    F.hash(lit(part), F.slice(characters, start + 1, size)),
                    lit(buckets),
                ),
            )

        return concat(*map(grams, NGRAM_SIZES))

    return let(
        split(
            concat(lit("^"), regexp_replace(lower(text), "[0-9]", "0"), lit("$")), ""
        ),
        of,
    )


def url_features(url: Column | str, buckets: int) -> Column:
    """The distinct hash buckets of the character n-grams of a URL's host and path."""
    return array_union(
        _ngram_buckets("host", extract_host(url), buckets),
        _ngram_buckets("path", extract_path(url), buckets),
    )


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 14,
    max_examples: int = 20_000,
    penalty: float = 1e-6,
) -> UrlModel:
    """Fit the regression to a table of ``url`` and the boolean ``blocked``.

    At most ``max_examples`` distinct rows, drawn by hash, are used. Each URL's features are scaled to length 1, so
    a short telling word needs large weights and the penalty on them has to be small. Rows with a null are ignored,
    and a table without others gives a model that allows everything.
    """
    sample = (
        labelled.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
    )
    rows = (
        sample.limit(max_examples)
        .select(url_features("url", buckets), "blocked")
        .collect()
    )
    if not rows:
        return UrlModel(0.0, [0.0] * buckets)
    sizes, blocked = np.array([(len(features), label) for features, label in rows]).T
    example = np.repeat(np.arange(len(rows)), sizes)
    used, bucket = np.unique(
        np.array([each for features, _ in rows for each in features], int),
        return_inverse=True,
    )
    value = sizes[example] ** -0.5

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        odds = np.bincount(example, weights[bucket] * value, len(rows)) + weights[-1]
        error = ((1 + np.tanh(odds / 2)) / 2 - blocked) / len(rows)
        gradient = np.append(np.bincount(bucket, error[example] * value), error.sum())
        mean = np.mean(np.logaddexp(0, odds) - blocked * odds)
        return mean + penalty / 2 * weights @ weights, gradient + penalty * weights

    fitted = minimize(loss, len(used) + 1).round(6)
    weights = np.zeros(buckets)
    weights[used] = fitted[:-1]
    return UrlModel(float(fitted[-1]), weights.tolist())


def block_probability(url: Column | str, model: UrlModel) -> Column:
    """The model's probability that a URL should be blocked."""
    weights = nested_literal(model.weights, "array<double>")

    def odds(features: Column) -> Column:
        total = aggregate(
            features, lit(0.0), lambda so_far, bucket: so_far + weights[bucket]
        )
        return model.bias + total / sqrt(greatest(F.size(features), lit(1)))

    return 1 / (1 + exp(-let(url_features(url, len(model.weights)), odds)))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The ``name`` and ``verdict`` of the longest rule that fits; between equally long ones, a block."""

    def unless(other: Column, rule: Rule) -> Column:
        fits = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        named = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return other.when(fits, named)

    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return reduce(
        unless,
        ranked,
        when(lit(False), lit(None).cast("struct<name:string,verdict:string>")),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the ``rule`` that fits, ``block_probability`` and the ``verdict``.

    The verdict is the rule's, or else 'block' if the probability is above the threshold and 'allow' if not, ties
    included. A null URL, or one without '://', has an empty host and path and is judged by the bias alone. Long
    URLs count whole. Each row is judged by its URL alone, so null ids, repeated rows and empty tables need no
    rule. Input columns with those five names are replaced.
    """
    parts = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "block_probability": block_probability("url", model),
    }
    rule = _match_longest_rule(col("host"), col("path"), rules)
    learned = when(col("block_probability") > threshold, "block").otherwise("allow")
    return pages.withColumns(parts).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], learned)}
    )
