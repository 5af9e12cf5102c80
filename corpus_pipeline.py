"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stationcast.llm.decontamination import drop_contaminated
from stationcast.llm.documents import has_word
from stationcast.llm.lines import drop_shared_lines
from stationcast.llm.near_copies import drop_near_copies
from stationcast.llm.quality import drop_low_quality
from stationcast.llm.queries import piece_model_path
from stationcast.llm.storage import materialize_with_cleanup
from stationcast.llm.tokenizing import encode_documents
from stationcast.queries.dataset import table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`.

    Documents with no words left, such as exact duplicates or null texts, are dropped.
    """
    deduped_df = drop_shared_lines(docs, with_counts=False)
    non_empty_df = deduped_df.where(has_word(col("text")))
    return non_empty_df.withColumn("n_chars", length("text").cast("long"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode."""
    return encode_documents(docs, piece_model_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor recomputes at most part of one stage. Edge-case rows are handled as documented by each
    stage's operator, and empty input produces an empty result.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
