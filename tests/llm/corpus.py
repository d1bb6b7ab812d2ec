"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "ÉCOLE école İstanbul ẞ K",
    "no break wide\x85next line\x1csplit",
    "日本語のテキスト 😀😀 𝒳 é",
    "nul\x00byte \x00",
    "a\n\na\n \n \na\r\na\n",
    "#*$%&|<> 12 3.4",
]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark, rows: Iterable[dict], schema: pa.Schema = SCHEMA) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(
        spark,
        (
            {
                "doc_id": doc_id,
                "text": text,
                "source": "web",
                "n_chars": len(text or ""),
            }
            for doc_id, text in enumerate(texts)
        ),
    )


def benchmark(spark, items: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return table(spark, (dict(zip(schema.names, item)) for item in items), schema)


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)
