"""Small synthetic corpora and pure-Python reference text helpers for testing the operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic test data, deliberately malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "two WORDS",
    "Été ÉTÉ été İstanbul ΣΑΣ ß 漢字 😀 a\u00a0b c\u2028d e\u0301 \x00 \x1f \x85",
    "line\nline\n\n \n \nline\r\nline",
    "<|endoftext|> it's 12,345.6 ... #*$%&|<> !!",
    "x" * 70_000,
    "again " * 3_000,
]

# Column names that the operators use internally and that could collide with input columns.
CLASHING_NAMES = (
    "_link _found _measures row set size taken draw words document score a.b".split()
)


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate reproducible random words, with an independent sequence for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def documents_table(
    texts: list, keys: Iterable | None = None, **columns: list
) -> pa.Table:
    """Build an Arrow table of documents with extra string columns. ``keys`` default to 0, 1, ..."""
    keys = range(len(texts)) if keys is None else keys
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    base_columns = {
        "doc_id": pa.array(keys, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(base_columns | extra_columns)


def documents(
    spark: SparkSession, texts: list, keys: Iterable | None = None, **columns: list
) -> DataFrame:
    """Return ``documents_table`` as a DataFrame with at most three partitions."""
    return spark.createDataFrame(documents_table(texts, keys, **columns)).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_NAMES``, with that name as its value."""
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES))


def make_labels_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Build a DataFrame of labels with sequential ``doc_id`` values starting at 0."""
    arrays = {name: pa.array(values, pa.int32()) for name, values in columns.items()}
    keys = pa.array(range(len(next(iter(columns.values())))), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": keys} | arrays)).coalesce(1)


def write_corpus_tables(folder: Path, **tables: pa.Table) -> str:
    """Write each input table to ``<name>.parquet`` and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
