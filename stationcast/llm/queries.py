"""Predefined queries over the text tables in a data directory, each stored as `<name>.parquet`.

documents   `doc_id`, `text`, `lang`, `source` and `n_chars`
benchmark   `item_id` and `text` of the test items that must be excluded from training data
pages       `page_id`, `url` and `html`
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from stationcast.llm.decontamination import flag_contamination
from stationcast.llm.lines import drop_shared_lines
from stationcast.llm.minhash import LSHForestSettings
from stationcast.llm.near_copies import group_near_copies
from stationcast.llm.personal_data import SEED_KINDS, find_personal_data
from stationcast.llm.quality import judge_quality
from stationcast.llm.repeats import remove_repeats
from stationcast.llm.tokenizing import encode_documents
from stationcast.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from stationcast.queries.dataset import table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_path(model_dir: str | None = None) -> str:
    """Return the path to `PIECE_MODEL` in `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (model_dir := model_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return os.path.join(model_dir, PIECE_MODEL)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language and source cutoffs."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to character models trained from them."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning line counts and a digest of the remaining text."""
    deduplicated = drop_shared_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those with known formats."""
    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ],
        sha2(_format_spans(_filter_spans_by_kind(*SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(table(spark, data_dir, "documents"), piece_model_path())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document.

    Return each document's removal counts and a digest of the remaining text.
    """
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    forest = LSHForestSettings(shingle_words=3, min_percent=85)
    return group_near_copies(table(spark, data_dir, "documents"), forest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with word substitutions."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return flag_contamination(docs, benchmark)
