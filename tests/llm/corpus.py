"""Synthetic text and edge-case rows for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from stationcast.sources.tables import create_small_table

SYLLABLES = "ka lo mi ne su ta ri ven dor qua é ßa".split()
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "document row_hash own_id salt lines position dropped words n_words kept part seed item_id "
    "mentions block place node digest component host rule verdict score file_name uri token_ids "
    "_metadata a.b"
).split()


def generate_words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def replace_words(text, positions, seed):
    """Return `text` with the words at `positions` replaced by unique tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Build rows covering nulls, empty and very long texts, duplicates and conflicting IDs."""
    duplicate_text = generate_text(40, "twice")
    shared_text = generate_text(60, "shared")
    long_text = generate_text(30_000, "long")
    texts = [None, "", " \t\n\r ", "one", "Ünï\x00cödé 🙂 ▁ 梦"]
    texts += [long_text, f"{long_text}\nand a last line", shared_text]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2
    rows += [(first_id + 21, generate_text(30, "own")), (first_id + 21, shared_text)]
    return [
        *rows,
        (None, shared_text),
        (None, generate_text(30, "nameless")),
        (None, None),
    ]


def with_colliding_columns(df):
    return df.select("*", *[lit("clash").alias(name) for name in COLLIDING_COLUMNS])


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame from `(doc_id, text[, lang, source])` tuples, plus colliding columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_colliding_columns(
        create_small_table(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
            n_partitions
        )
    )


def collect_sorted_tuples(table, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples for order-independent comparison."""
    if not isinstance(table, pa.Table):
        table = table.select(*columns or "*").toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=repr)


def place(doc_id):
    return float("inf") if doc_id is None else doc_id
