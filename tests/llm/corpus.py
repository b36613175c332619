"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "size",
    "score",
    "words",
    "lines",
    "fingerprint",
    "toxic",
    "weight",
    "start",
    "sections",
    "shard",
    "slot",
    "copies",
    "rows",
    "col",
    "offset",
    "taken",
    "count",
    "item_id",
    "ratio",
    "kept",
    "listed",
    "docs",
    "plan",
    "host",
    "path",
    "possible",
    "canonical_url",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa zö".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` words of text, with ten words per sentence and four sentences per line."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


# (doc_id, text, source) rows covering nulls, blank and very long texts, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\x0b\x0c", None),
    (4, "One", "b"),
    (5, generate_text(60, 5), "b"),
    (5, generate_text(60, 5), "b"),
    (6, generate_text(70, 6), None),
    (6, generate_text(80, 7), "a"),
    (None, generate_text(50, 8), "c"),
    (None, generate_text(40, 9), None),
    (None, None, None),
    (7, generate_text(60, 5), "c"),
    (-8, "ÉCOLE naïve 😀  日本語。\x00 <|endoftext|>  it's\r\n\r\n end  ", "é"),
    (2**62, generate_text(60_000, 10), "a"),
]
