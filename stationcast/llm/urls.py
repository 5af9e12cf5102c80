"""Rule-based URL filtering, with a fallback classifier for URLs that match no rule.

One character-level Markov model is trained on allowed URLs and another on blocked URLs, labelled by
the rules or by a label table. Other URLs are scored by their per-character log-likelihood ratio. A
logistic regression fitted on held-out URLs calibrates that score into a block probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    struct,
    substring,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from stationcast.llm.expressions import lower_ascii
from stationcast.llm.storage import store

ALLOW, BLOCK = "allow", "block"
RULE_MATCH_TYPE = "struct<rule: string, verdict: string>"

# Control characters mark where an address starts and ends.
START, END = "\x02", "\x03"
UNSEEN_CHAR_PROBABILITY = 1 / 256

# Bin width used to aggregate held-out scores for calibration.
SCORE_STEP = 1e-3

# Decimal sums are deterministic regardless of aggregation order.
LOG_RATIO_TYPE = "decimal(18, 14)"

# Maps each context to (discounted probabilities of retained characters, backoff weight).
CharModel = dict[str, tuple[dict[str, float], float]]


class Rule(NamedTuple):
    """A verdict for `host` and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Parse a rule such as `block:example.org/ads/`."""
        verdict, _, address = text.partition(":")
        host, slash, path = address.partition("/")
        return cls(verdict, host, slash + path)


@dataclass(frozen=True)
class ModelSettings:
    """Training and scoring settings for the allow and block models.

    Contexts have up to `order` characters, and each is smoothed with `smoothing` pseudo-counts from
    the next shorter one. Characters that follow a context fewer than `min_count` times are pruned.
    One URL in `calibration_folds` is held out for calibration.

    `max_grams` affects only the execution strategy, never the model. Models averaging at most that
    many entries per order are broadcast, and larger ones are joined to the URLs.
    """

    order: int = 5
    smoothing: float = 4.0
    min_count: int = 2
    max_grams: int = 100_000
    calibration_folds: int = 5
    block_above: float = 0.5


@dataclass(frozen=True)
class CharModels:
    """A model `table` (`verdict`, `context`, `shares`, `left_over`) and entry counts by verdict."""

    table: DataFrame
    n_entries: dict[str, int]

    def rows_of(self, verdict: str) -> DataFrame:
        """Return the context rows of the model for `verdict`."""
        return self.table.where(col("verdict") == verdict).drop("verdict")

    def __getitem__(self, verdict: str) -> CharModel:
        """Collect the full model for `verdict` to the driver."""
        rows = self.rows_of(verdict).collect()
        return {context: (char_probs, backoff) for context, char_probs, backoff in rows}


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if `url` is null or lacks `://`."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return lower_ascii(host), path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest match on `host` and `path`, or null."""
    dotted_host = concat(lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(RULE_MATCH_TYPE),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast(RULE_MATCH_TYPE))


def _explode_ngrams(order: int) -> Column:
    """Explode `address` into one `gram` ending at each character, including the end marker."""
    padded = concat(lit(START * order), "address", lit(END))
    # Extract all n-grams in one pass. `substring` would rescan from the start for each one.
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return explode(ngrams).alias("gram")


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count each `gram` of `order` + 1 characters in `address`, grouped by the other columns."""
    group_cols = examples.drop("address").columns
    return (
        examples.select(*group_cols, _explode_ngrams(order))
        .groupBy(*group_cols, "gram")
        .count()
    )


def fit_models(ngrams: DataFrame, settings: ModelSettings) -> CharModels:
    """Fit one variable-order Markov model per `verdict` in `ngrams`, with no size limit.

    Characters that follow a context fewer than `min_count` times are pruned, and their probability
    mass backs off to shorter contexts.
    """
    order = settings.order
    contexts = array(*[substring("gram", order + 1 - n, n) for n in range(order + 1)])
    char_counts = (
        ngrams.select("*", explode(contexts).alias("context"))
        .groupBy("verdict", "context", substring("gram", order + 1, 1).alias("char"))
        .agg(F.sum("count").alias("count"))
    )
    meets_min_count = col("count") >= settings.min_count
    by_context = char_counts.groupBy("verdict", "context").agg(
        (F.sum("count") + settings.smoothing).alias("mass"),
        F.sum(when(meets_min_count, col("count"))).alias("n_kept"),
        collect_list(when(meets_min_count, struct("char", "count"))).alias("kept"),
    )
    mass = col("mass")
    char_probs = transform_values(
        map_from_entries("kept"), lambda _, count: count / mass
    )
    backoff = (mass - col("n_kept")) / mass
    columns = (
        "verdict",
        "context",
        char_probs.alias("shares"),
        backoff.alias("left_over"),
    )
    table = store(by_context.where(size("kept") > 0).select(*columns), "url-models")
    return CharModels(
        table, dict(table.groupBy("verdict").agg(F.sum(size("shares"))).collect())
    )


def mean_log_likelihood(model: CharModel, address: str, order: int) -> float:
    """Return the per-character log-likelihood of `address` and its end marker under `model`."""
    padded = START * order + address + END
    total = 0.0
    for pos in range(order, len(padded)):
        char = padded[pos]
        probability = UNSEEN_CHAR_PROBABILITY
        for start in range(pos, pos - order - 1, -1):
            if (entry := model.get(padded[start:pos])) is None:
                break
            probability = entry[0].get(char, 0.0) + entry[1] * probability
        total += math.log(probability)
    return total / (len(address) + 1)


def _score_with_udf(df: DataFrame, models: CharModels, order: int) -> DataFrame:
    local_models = {verdict: models[verdict] for verdict in (ALLOW, BLOCK)}
    broadcast_models = df.sparkSession.sparkContext.broadcast(local_models)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_model = broadcast_models.value[BLOCK]
        allow_model = broadcast_models.value[ALLOW]
        for addresses in batches:
            scores = [
                mean_log_likelihood(block_model, address, order)
                - mean_log_likelihood(allow_model, address, order)
                for address in addresses.to_pylist()
            ]
            yield pa.array(scores, pa.float64())

    return df.withColumn("score", score("address"))


def _score_ngrams(ngrams: DataFrame, models: CharModels, order: int) -> DataFrame:
    """Score distinct `ngrams` by the block/allow log-probability ratio of their last character.

    Probabilities are interpolated from the shortest suffix to the longest. Each distinct suffix is
    computed once, so the number of rows per join key is bounded by the alphabet size.
    """
    length = F.length("gram")
    suffix_array = array(*[right("gram", lit(n + 1)) for n in range(order + 1)])
    suffixes = ngrams.select(explode(suffix_array).alias("gram")).distinct()
    suffixes = suffixes.withColumn("context", left("gram", length - 1))
    prob = coalesce(try_element_at("shares", right("gram", lit(1))), lit(0.0))
    entry = struct(
        prob.alias("share"), coalesce("left_over", lit(1.0)).alias("left_over")
    )
    for verdict in (ALLOW, BLOCK):
        joined = suffixes.join(models.rows_of(verdict), "context", "left")
        suffixes = joined.select(*suffixes.columns, entry.alias(verdict))
    suffixes = store(
        suffixes.withColumn("shorter", right("gram", length - 1)), "url-endings"
    )

    def interpolate(verdict: str) -> Column:
        params = col(verdict)
        return (params["share"] + params["left_over"] * col("chance")[verdict]).alias(
            verdict
        )

    base_probs = struct(
        *[lit(UNSEEN_CHAR_PROBABILITY).alias(name) for name in (ALLOW, BLOCK)]
    )
    probs = struct(interpolate(ALLOW), interpolate(BLOCK)).alias("chance")
    level = suffixes.where(length == 1).withColumn("chance", base_probs)
    for n_chars in range(2, order + 2):
        lower_order = level.select(col("gram").alias("shorter"), probs)
        level = suffixes.where(length == n_chars).join(lower_order, "shorter")
    log_ratio = (log(interpolate(BLOCK)) - log(interpolate(ALLOW))).cast(LOG_RATIO_TYPE)
    return ngrams.join(level.select("gram", log_ratio.alias("score")), "gram")


def _skew_join_scores(
    df: DataFrame, scores: DataFrame, key: str, max_broadcast: int
) -> DataFrame:
    """Join `score` to `df` on `key`, broadcasting hot keys (by `count`) to avoid shuffling them."""
    scores = store(scores, "url-scores")
    n_rows = scores.agg(F.sum("count")).first()[0] or 0
    is_hot_key = col("count") > max(n_rows / max_broadcast, 1)
    hot_scores = broadcast(scores.where(is_hot_key).select(key, "score"))
    cold_rows = df.join(hot_scores, key, "left_anti").join(
        scores.select(key, "score"), key
    )
    return df.join(hot_scores, key).unionByName(cold_rows)


def _score_with_joins(
    df: DataFrame, models: CharModels, settings: ModelSettings
) -> DataFrame:
    with_ids = (
        df.groupBy("address")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    addresses = store(with_ids, "url-addresses")
    occurrences = addresses.select("number", _explode_ngrams(settings.order))
    ngrams = store(occurrences.groupBy("gram").count(), "url-grams")
    ngram_scores = _score_ngrams(ngrams, models, settings.order)
    mean = (F.sum("score").cast("double") / F.count("*")).alias("score")
    address_scores = (
        _skew_join_scores(occurrences, ngram_scores, "gram", settings.max_grams)
        .groupBy("number")
        .agg(mean)
    )
    return _skew_join_scores(
        df, addresses.join(address_scores, "number"), "address", settings.max_grams
    )


def _score_addresses(
    df: DataFrame, models: CharModels, settings: ModelSettings
) -> DataFrame:
    """Add `score`, the per-character block/allow log-likelihood ratio of each `address`."""
    if max(models.n_entries.values(), default=0) <= settings.max_grams * (
        settings.order + 1
    ):
        return _score_with_udf(df, models, settings.order)
    return _score_with_joins(df, models, settings)


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of a block `verdict` on `score` and return (slope, intercept).

    A unit Gaussian prior centred on slope 1 and intercept 0 keeps the fit finite when the classes
    are perfectly separable. Empty input returns the prior mean.
    """
    score_bin = F.round(col("score") / SCORE_STEP) * SCORE_STEP
    bins = scored.groupBy(score_bin).agg(
        F.count("*"), count_if(col("verdict") == BLOCK)
    )
    scores, n_total, n_blocked = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    features = np.stack([scores, np.ones_like(scores)])
    prior = np.array([1.0, 0.0])

    def loss(coef: np.ndarray) -> float:
        logits = coef @ features
        return (
            n_total @ np.logaddexp(0, logits)
            - n_blocked @ logits
            + ((coef - prior) ** 2).sum() / 2
        )

    coef = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -coef @ features))
        gradient = features @ (n_total * probs - n_blocked) + coef - prior
        hessian = (features * n_total * probs * (1 - probs)) @ features.T + np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        candidate = min(
            (coef - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(candidate) > loss(coef) - 1e-9:
            return float(coef[0]), float(coef[1])
        coef = candidate


def _apply_rules(
    pages: DataFrame, rules: Sequence[Rule], *extra_cols: str | Column
) -> DataFrame:
    """Select `extra_cols`, `host`, `path`, and the matching `rule` and `verdict`, if any."""
    if invalid := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule can only {ALLOW} or {BLOCK}, not {sorted(invalid)}")
    host, path = split_url(col("url"))
    parsed = pages.select(*extra_cols, host.alias("host"), path.alias("path"))
    return parsed.withColumn("ruling", _match_longest_rule(rules)).select(
        *parsed.columns, "ruling.*"
    )


def _address(host: str | Column = "host", path: str | Column = "path") -> Column:
    """Build the model input from host and path, replacing invalid UTF-8 so Python can decode it."""
    return make_valid_utf8(concat(host, path)).alias("address")


def _build_training_examples(
    rule_results: DataFrame, labelled: DataFrame | None
) -> DataFrame:
    """Return the `verdict` and `address` of every URL allowed or blocked by a rule or label."""
    examples = rule_results.select("verdict", _address())
    if labelled is not None:
        examples = examples.union(
            labelled.select("verdict", _address(*split_url(col("url"))))
        )
    return examples.where(col("verdict").isin(ALLOW, BLOCK))


def _classify_with_models(
    rule_results: DataFrame, examples: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Train on `examples`, then add `score` and `block_probability` and fill in null verdicts."""
    is_held_out = pmod(xxhash64("address"), lit(settings.calibration_folds)) == 0
    split_examples = examples.withColumn("held_out", is_held_out)
    ngrams = store(count_ngrams(split_examples, settings.order), "url-grams")
    models = fit_models(ngrams, settings)
    with_address = rule_results.select("*", _address())
    probability = lit(None).cast("double")
    scored = with_address.withColumn("score", probability)
    if models.n_entries.keys() == {ALLOW, BLOCK}:
        calibration_models = fit_models(ngrams.where(~col("held_out")), settings)
        slope, intercept = calibrate(
            _score_addresses(
                split_examples.where("held_out"), calibration_models, settings
            )
        )
        scored = _score_addresses(with_address, models, settings)
        probability = 1 / (1 + exp(-(slope * col("score") + intercept)))

    prediction = when(col("block_probability") > settings.block_above, BLOCK).otherwise(
        ALLOW
    )
    return (
        scored.withColumn("block_probability", probability)
        .withColumn("verdict", coalesce("verdict", prediction))
        .drop("address")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ModelSettings = ModelSettings(),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`), returning `host`, `path`, `rule`, `verdict` and `score`.

    The longest matching rule applies, and block rules win ties. If none matches, `rule` is null and
    the URL is blocked if its `block_probability` (the calibrated `score`) exceeds `block_above`.
    The models use the host and path. They are trained on pages that match a rule and on the allow
    and block rows of `labelled` (`url`, `verdict`). If either class has no examples, the score and
    probability are null and unmatched URLs are allowed.

    Null, empty and malformed URLs are scored with an empty host and path. URLs are never truncated.
    Duplicate rows are each counted and returned, null ids are preserved, extra columns are ignored,
    and empty input produces empty output.
    """
    rule_results = store(_apply_rules(pages, rules, "page_id"), "urls")
    return _classify_with_models(
        rule_results, _build_training_examples(rule_results, labelled), settings
    )


def drop_blocked_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ModelSettings = ModelSettings(),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `pages` whose `url` is allowed by `judge_urls`, unchanged.

    The rows are shuffled only if the models are too large to broadcast.
    """
    examples = _build_training_examples(
        store(_apply_rules(pages, rules), "urls"), labelled
    )
    classified = _classify_with_models(
        _apply_rules(pages, rules, struct("*").alias("page")), examples, settings
    )
    return classified.where(col("verdict") == ALLOW).select("page.*")
