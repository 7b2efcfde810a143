"""Small test corpora. All texts, including any credentials in them, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullifzero

from reelrank.workspace import summary_frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Names of the operators' output and intermediate columns, plus some edge-case names.
CONFLICTING_COLUMNS = (
    "text_key label count n size draw n_words matches cuts removed statistics planned budget "
    "epoch document class first listed repeated original digest ballot secrets fingerprint "
    "toxicity quality_score lang_pred evidence row Licenses col x a.b"
).split() + ["two words"]

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(seed: object, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate sentences of eight random words each. Each seed gives a different text."""
    tokens = words(seed, n_words)
    sentences = (" ".join(tokens[i : i + 8]) for i in range(0, n_words, 8))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


# Longer than the chunk of text that a task processes at a time.
LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n "),
    (5, "?!… 12"),
    (6, LONG_TEXT),
    (7, "z" * 50_000),
    (8, "İstanbul ẞ K 𝔘nicode\x00nul 日本語。 😀 end"),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (10, generate_text("one text")),
    (10, generate_text("another text")),
    (None, generate_text("no id")),
    (None, generate_text(1)),
    (None, None),
    (-(2**63), generate_text("lowest")),
    (2**63 - 1, generate_text("highest")),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return summary_frame(spark, full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from ``EDGE_CASE_ROWS``, with some null metadata and ``CONFLICTING_COLUMNS``."""
    rows = [
        (*row, ("en", "de", None)[i % 3], ("web", None, "books", "")[i % 4])
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    docs = documents(spark, rows).withColumn("n_chars", nullifzero("n_chars"))
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_passed_through(result: DataFrame, *output_columns: str) -> None:
    """Assert that each conflicting column appears once, unchanged unless in ``output_columns``."""
    names = [name.lower() for name in result.columns]
    assert all(names.count(name.lower()) == 1 for name in CONFLICTING_COLUMNS)
    unchanged = [
        f"`{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    ]
    assert set(result.select(*unchanged).first()) == {"mine"}


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()
