"""Detect personal data (PII) by matching known formats and bootstrapping from their contexts.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Any other token that
looks like an identifier is a candidate. The words around each mention form context patterns such as
`call _` or `_ for help`, and patterns and instances form a bipartite graph. Confidence propagates
iteratively: a pattern is scored by the instances it matches, and an instance by its best pattern.

Credentials have no fixed format and rarely share contexts with addresses, so propagation would not
reach them. Candidates that follow a cue such as `password:` are therefore trusted from the start.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.documents import ROW_KEY, join_by_row_key, row_key, valid_utf8_text
from stationcast.llm.storage import store, materialize_with_count
from stationcast.llm.vectors import Batches, slice_text_batches

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match only at the start of a run to avoid quadratic time on long runs of letters or digits.
EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token of eight or more characters that contains a digit or an @.
CANDIDATE = re.compile(r"(?<![\w./@-])(?=[\w./@-]*?[0-9@])[\w./@-]{7,}\w")
# Decimals, versions, dates, year ranges and numbers that failed card validation.
NON_PII = re.compile(
    r"v?\d+(\.\d+)+|\d{1,4}([-/])\d\d?\2\d{1,4}|\d{4}-\d{4}|(\d-?){14,19}"
)

CONTEXT_CHARS = 48
CONTEXT_TOKEN = re.compile(r"[^\W\d]+|[=:#]")

# Keywords that precede a credential or personal number, as in `password: ...` or `api_key = ...`.
CUE_WORDS = (
    "access_token account api_key apikey iban passport passwd password secret ssn token"
)
CUES = tuple(
    f"{word} {separator} _" for word in CUE_WORDS.split() for separator in "=:"
)

MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)
MENTIONS_SCHEMA = pa.schema(
    dict.fromkeys(ROW_KEY, pa.int64()) | {"mentions": pa.list_(MENTION_TYPE)}
)

Span = tuple[int, int, str]


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern during bootstrapping.

    A pattern must match `min_support` distinct trusted instances. Its confidence is the summed
    confidence of all instances it matches, divided by their count plus `prior`, and must reach
    `min_confidence`. An instance's confidence is fixed once it is accepted, so a pattern can't
    reinforce its own matches and confidence decays with each step from the seeds. At most
    `max_steps` steps run. Instances of the patterns in `cues` start with `cue_confidence`.
    """

    min_support: int = 3
    prior: float = 1.0
    min_confidence: float = 0.5
    max_steps: int = 4
    cues: tuple[str, ...] = CUES
    cue_confidence: float = 0.9


def _find_emails(text: str) -> Iterator[re.Match]:
    match = EMAIL_AT_RUN_START.search(text) if "@" in text else None
    while match:
        yield match
        match = EMAIL.match(text, match.end()) or EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _is_ip(found: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in found[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: re.Match) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(found[0]) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: re.Match) -> bool:
    return 10 <= sum(map(str.isdigit, found[0])) <= 15


def find_seed_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that are valid, sorted by start, then `SEED_KINDS`."""
    matches_by_kind = (
        _find_emails(text),
        filter(_is_ip, IP.finditer(text)),
        filter(_is_card, CARD.finditer(text)),
        filter(_is_phone, PHONE.finditer(text)),
    )
    spans = [
        (*match.span(), kind)
        for kind, matches in zip(SEED_KINDS, matches_by_kind, strict=True)
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[0])


def _find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    starts = [start for start, _, _ in seeds]
    max_ends = list(accumulate((end for _, end, _ in seeds), max, initial=0))
    for match in CANDIDATE.finditer(text):
        overlaps_seed = max_ends[bisect_left(starts, match.end())] > match.start()
        if not overlaps_seed and not NON_PII.fullmatch(match[0]):
            yield *match.span(), DISCOVERED_KIND


def _build_mention(text: str, span: Span) -> tuple:
    """Add a value digest and context patterns to `span`. The digest avoids shuffling raw values."""
    start, end, _ = span
    before = CONTEXT_TOKEN.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())
    after = CONTEXT_TOKEN.findall(text[end : end + CONTEXT_CHARS].lower())
    contexts = (
        (before[-1:], []),
        (before[-2:], []),
        ([], after[:1]),
        (before[-1:], after[:1]),
    )
    patterns = {
        " ".join([*left, "_", *right]) for left, right in contexts if left or right
    }
    digest = hashlib.blake2b(text[start:end].encode(), digest_size=16).digest()
    return *span, digest, sorted(patterns)


def _find_mentions(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        mentions = []
        for text in batch["text"].to_pylist():
            seeds = find_seed_spans(text)
            spans = [*seeds, *_find_candidate_spans(text, seeds)]
            mentions.append([_build_mention(text, span) for span in spans])
        yield pa.record_batch(
            [*batch.select(ROW_KEY).columns, mentions], schema=MENTIONS_SCHEMA
        )


def _extract_document_mentions(docs: DataFrame) -> DataFrame:
    """Return each document's `ROW_KEY`, a unique `row_no` and its seed and candidate `mentions`."""
    # Every mention contains a digit or an @, so other texts don't need to leave the JVM.
    text = when(col("text").rlike("[0-9@]"), valid_utf8_text()).otherwise("")
    texts = docs.select(*row_key(), text.alias("text"))
    mentions = texts.mapInArrow(_find_mentions, from_arrow_schema(MENTIONS_SCHEMA))
    return store(
        mentions.withColumn("row_no", monotonically_increasing_id()), "mentions"
    )


def propagate_trust(
    edges: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return the trusted candidates, each with its `confidence` and the `pattern` it came from.

    `edges` has one row per (`pattern`, `instance`) pair, with an `is_seed` flag. Both sides of every
    join are materialized so that Spark can split partitions skewed by a common pattern or instance.
    """
    candidates = edges.where(~col("is_seed"))
    cue_matches = candidates.where(col("pattern").isin(*settings.cues)).groupBy(
        "instance"
    )
    cue_confidence = lit(float(settings.cue_confidence)).alias("confidence")
    trusted = store(
        cue_matches.agg(cue_confidence, F.min("pattern").alias("pattern")),
        "cued-instances",
    )
    confidence = when(col("is_seed"), 1.0).otherwise(col("confidence"))
    # Sum as decimals so that the result doesn't depend on row order.
    total_confidence = F.sum(confidence.cast("decimal(7, 6)")).cast("double")
    for _ in range(settings.max_steps):
        by_pattern = edges.join(trusted.drop("pattern"), "instance", "left").groupBy(
            "pattern"
        )
        scored = by_pattern.agg(
            count(confidence).alias("support"),
            (total_confidence / (count("*") + settings.prior)).alias("confidence"),
        )
        supported = scored.where(col("support") >= settings.min_support)
        high_confidence = supported.where(col("confidence") >= settings.min_confidence)
        patterns = store(high_confidence, "patterns")
        best_pattern = F.max(struct("confidence", "pattern")).alias("best")
        matched = (
            candidates.join(patterns, "pattern").groupBy("instance").agg(best_pattern)
        )
        new_instances = matched.select("instance", "best.*").join(
            trusted, "instance", "left_anti"
        )
        accepted, n_accepted = materialize_with_count(new_instances, "instances")
        if not n_accepted:
            break
        trusted = trusted.unionByName(accepted)
    return trusted


def _span_struct(mention: Column, confidence: Column, pattern: Column) -> Column:
    """Build a span struct whose field order sorts it by start offset, then by kind."""
    return struct(
        mention["start"].alias("start"),
        array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), mention["kind"]).alias(
            "rank"
        ),
        mention["end"].alias("end"),
        mention["kind"].alias("kind"),
        confidence.alias("confidence"),
        pattern.alias("pattern"),
    )


def _find_pii_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return the `ROW_KEY` and PII `spans` for each row of `docs`."""
    doc_mentions = _extract_document_mentions(docs)
    mention = col("mention")
    mentions = doc_mentions.select(
        "row_no", explode("mentions").alias("mention")
    ).withColumns(
        {"instance": mention["instance"], "is_seed": mention["kind"] != DISCOVERED_KIND}
    )
    occurrences = mentions.withColumn("pattern", explode("mention.patterns"))
    edges = occurrences.groupBy("pattern", "instance").agg(
        bool_or("is_seed").alias("is_seed")
    )
    trusted = propagate_trust(store(edges, "pattern-edges"), settings)

    trusted_mentions = mentions.where(~col("is_seed")).join(trusted, "instance")
    discovered = trusted_mentions.groupBy("row_no").agg(
        collect_list(_span_struct(mention, col("confidence"), col("pattern"))).alias(
            "discovered"
        )
    )
    seeds = transform(
        F.filter("mentions", lambda m: m["kind"] != DISCOVERED_KIND),
        lambda m: _span_struct(m, lit(1.0), lit(None).cast("string")),
    )
    sorted_spans = sort_array(concat(seeds, coalesce("discovered", array())))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    return doc_mentions.join(discovered, "row_no", "left").select(
        *ROW_KEY, spans.alias("spans")
    )


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with spans sorted by start, then by kind.

    A span has `start` and `end` (code points, end exclusive), `kind`, `confidence` and `pattern`.
    Seeds are always reported with confidence 1, and seeds of different kinds may overlap. A
    discovered value has the kind `identifier` and is reported at every occurrence, even outside the
    pattern that discovered it. Values count once per pattern, so duplicate texts add no evidence.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    return _find_pii_spans(docs, settings).drop("row_hash")


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts, spans, strict=True)
    masked = (
        _mask_spans(text.as_py(), row_spans.as_py()) if row_spans.is_valid else None
        for text, row_spans in rows
    )
    return pa.array(masked, pa.string())


def mask_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace every span from `find_personal_data` with a placeholder for its kind, like `<email>`.

    Overlapping spans merge into one placeholder, named after the first. Texts without spans,
    including null and empty ones, are unchanged. All rows and other columns are preserved, and
    empty input produces empty output.
    """
    pii_spans = (
        _find_pii_spans(docs, settings)
        .where(size("spans") > 0)
        .dropDuplicates(list(ROW_KEY))
    )
    text_to_mask = when(isnotnull("spans"), make_valid_utf8("document.text"))
    text = coalesce(
        arrow_udf(_mask_texts, "string")(text_to_mask, "spans"), "document.text"
    )
    masked = col("document").withField("text", text).alias("document")
    return (
        join_by_row_key(docs, store(pii_spans, "spans"), "left")
        .select(masked)
        .select("document.*")
    )
