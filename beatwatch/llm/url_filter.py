"""Classify URLs by rule, falling back to their similarity to blocked URLs when no rule matches. Runs in Spark SQL.

One variable-order character Markov model with Witten-Bell smoothing is trained on the URLs that the rules allow, and
another on those they block. A URL's ``log_ratio`` is its per-character log-likelihood under the block model minus that
under the allow model. Platt scaling, fitted on held-out rule-labelled URLs, converts it to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    get,
    left,
    length,
    lit,
    log,
    regexp_extract,
    right,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from beatwatch.functions.draws import uniform
from beatwatch.llm.rows import ascii_lower, join_results, with_struct_fields
from beatwatch.operators.frames import unique_column_name
from beatwatch.operators.joins import join_lookup
from beatwatch.workspace import materialize_to_parquet

ALLOW = "allow"
BLOCK = "block"

_VERDICTS = (ALLOW, BLOCK)
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256

# Log ratios are summed as fixed-point integers so that row order can't change a verdict.
_FIXED_POINT_SCALE = 10**6
_CALIBRATION_DIGITS = 2
_NEWTON_STEPS = 50
_L2_PENALTY = 0.01


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModelConfig:
    """URL model settings. Contexts have up to ``max_order`` characters and need at least ``min_count`` occurrences.

    ``calibration_share`` of labelled URLs are held out. A URL is blocked if its probability exceeds ``block_above``.
    """

    max_order: int = 5
    min_count: int = 2
    calibration_share: float = 0.2
    block_above: float = 0.5
    seed: int = 0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: UrlModelConfig = UrlModelConfig(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict`` to every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues up to
    ``?`` or ``#``. The models use both in full. The longest matching rule applies, with ties broken by list order;
    ``rule`` holds its host and path. The models determine the verdict only when no rule matches.

    A URL that is null or lacks ``://`` gets an empty host and path and a null score, and is allowed. URLs are
    deduplicated by host and path for training. Unless the rules yield training examples for both verdicts, scores are
    null and every unmatched URL is allowed. Existing output columns are overwritten and all others are preserved.
    Empty input gives empty output. ``id_col`` is only used to spread the rows of a hot join key across tasks.
    """
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = parse_host_and_path(col(url_col))
    distinct_urls = materialize_to_parquet(
        pages.select(host.alias("host"), path.alias("path"))
        .distinct()
        .select(
            concat("host", "path").alias("key"),
            _match_rule(rules)["verdict"].alias("label"),
        )
        .filter(col("key") != "")
        .withColumn(
            "held_out",
            uniform("url calibration", config.seed, "key") < config.calibration_share,
        )
    )
    parsed = with_struct_fields(pages, struct(host.alias("host"), path.alias("path")))
    scored = join_results(
        parsed,
        concat("host", "path"),
        _score_urls(distinct_urls, config),
        spread_by=id_col,
    )

    rule_col = unique_column_name(scored, "fitting_rule")
    model_verdict = when(
        col("block_probability") > config.block_above, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": col(rule_col)["name"],
        "verdict": coalesce(col(rule_col)["verdict"], model_verdict),
    }
    return (
        scored.withColumn(rule_col, _match_rule(rules))
        .withColumns(output_columns)
        .drop(rule_col)
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def fit_platt_scaling(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit Platt scaling to (score, allowed count, blocked count) rows and return the slope and intercept.

    Weak L2 regularization towards slope 1 and intercept 0 keeps the fit finite on small or perfectly separable data.
    """
    scores, n_allowed, n_blocked = np.array(histogram, float).reshape(-1, 3).T
    design = np.column_stack([scores, np.ones_like(scores)])
    n_urls = n_allowed + n_blocked
    params = prior = np.array([1.0, 0.0])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            n_urls @ np.logaddexp(0, logits)
            - n_blocked @ logits
            + _L2_PENALTY * np.sum((weights - prior) ** 2) / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (n_urls * probs - n_blocked) + _L2_PENALTY * (
            params - prior
        )
        hessian = (
            design.T * n_urls * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
    return float(params[0]), float(params[1])


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching the ``host`` and ``path`` columns, or null."""
    host, path = col("host"), col("path")
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _score_urls(urls: DataFrame, config: UrlModelConfig) -> DataFrame:
    """Return ``key``, ``log_ratio`` and ``block_probability`` per URL, or no rows if a class has no training data."""
    train_label = when(~col("held_out"), col("label"))
    if urls.agg(count_distinct(train_label)).first()[0] < len(_VERDICTS):
        null_score = lit(None).cast("double")
        return urls.select(
            "key", null_score.alias("log_ratio"), null_score.alias("block_probability")
        ).limit(0)

    # Each n-gram is one character plus its full context. Splitting first keeps the cost linear in the URL length.
    characters = split(concat(lit(_START * config.max_order), "key", lit(_END)), "")
    ngrams = (
        urls.withColumn("characters", characters)
        .withColumn("address_no", xxhash64("key"))
        .withColumn("place", explode(sequence(lit(0), length("key"))))
        .withColumn(
            "gram",
            concat(
                *(
                    get("characters", col("place") + k)
                    for k in range(config.max_order + 1)
                )
            ),
        )
    )
    counts = materialize_to_parquet(
        ngrams.groupBy("gram").agg(
            *(count_if(train_label == v).alias(v) for v in _VERDICTS)
        )
    )
    ngram_ratios = materialize_to_parquet(_ngram_log_ratios(counts, config))
    url_ratios = (
        join_lookup(
            ngrams.select("address_no", "gram"),
            ngram_ratios,
            ["gram"],
            spread_by="address_no",
        )
        .groupBy("address_no")
        .agg((F.sum("units") / count("*") / _FIXED_POINT_SCALE).alias("log_ratio"))
    )
    scored_urls = materialize_to_parquet(
        urls.join(url_ratios, xxhash64("key") == col("address_no"))
    )

    # Log ratios are bounded by the logarithm of the counts, so this histogram has a few thousand rows at most.
    histogram = (
        scored_urls.filter(col("held_out") & col("label").isNotNull())
        .groupBy(F.round("log_ratio", _CALIBRATION_DIGITS))
        .agg(*(count_if(col("label") == v) for v in _VERDICTS))
        .collect()
    )
    slope, intercept = fit_platt_scaling(sorted(histogram))
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    return scored_urls.select(
        "key", "log_ratio", probability.alias("block_probability")
    )


def _ngram_log_ratios(counts: DataFrame, config: UrlModelConfig) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character, as fixed-point ``units``.

    Each order's estimate is interpolated with the next lower order's. The alphabet size bounds both the continuations
    of a context and the extensions of an n-gram, so neither the window nor the joins have a hot key.
    """
    ngram = col("gram")
    suffixes = counts.withColumn(
        "order", explode(sequence(lit(0), lit(config.max_order)))
    )
    context_window = Window.partitionBy(left(ngram, col("order")))

    def build_smoothing_terms(verdict: str) -> Column:
        """Return the n-gram's discounted probability and the backoff weight for the shorter context."""
        total = F.sum(verdict).over(context_window)
        n_distinct = count_if(col(verdict) > 0).over(context_window)
        denom = when(total >= max(1, config.min_count), total + n_distinct)
        discounted = coalesce(col(verdict) / denom, lit(0.0))
        backoff = coalesce(n_distinct / denom, lit(1.0))
        return struct(discounted.alias("own"), backoff.alias("rest")).alias(
            f"{verdict}_blend"
        )

    smoothing_terms = materialize_to_parquet(
        suffixes.groupBy("order", right(ngram, col("order") + 1).alias("gram"))
        .agg(*(F.sum(v).alias(v) for v in _VERDICTS))
        .select("order", "gram", *map(build_smoothing_terms, _VERDICTS))
    )
    interpolated = [
        (col(f"{v}_blend.own") + col(f"{v}_blend.rest") * col(v)).alias(v)
        for v in _VERDICTS
    ]
    unigrams = smoothing_terms.filter(col("order") == 0).withColumns(
        dict.fromkeys(_VERDICTS, lit(_UNSEEN_CHAR_PROBABILITY))
    )
    probs = unigrams.select("gram", *interpolated)
    for order in range(1, config.max_order + 1):
        order_terms = smoothing_terms.filter(col("order") == order).withColumn(
            "shorter", right(ngram, lit(order))
        )
        probs = order_terms.join(
            probs.withColumnRenamed("gram", "shorter"), "shorter"
        ).select("gram", *interpolated)
    return probs.select(
        "gram",
        F.round(log(col(BLOCK) / col(ALLOW)) * _FIXED_POINT_SCALE)
        .cast("bigint")
        .alias("units"),
    )
