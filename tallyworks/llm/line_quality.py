"""Line-level quality filtering: drop low-quality lines, then reject documents that lose too much.

Filtering by line preserves articles surrounded by boilerplate such as menus and cookie notices.
Rows are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from tallyworks.llm.batches import limit_batch_bytes
from tallyworks.llm.frames import WORD_PATTERN, sanitize_text

# Link and button labels that often appear on their own line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share",
    "print",
)

# Phrases from legal and technical notices that websites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "enable javascript",
    "javascript is disabled",
    "javascript is required",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_NOISE = r"[!?]{2,}|[#*$%&<>{}~^=_\\]+"
_MENU_SEPARATOR = "[|›·•]| [»>/] "
_MAX_BOILERPLATE_LENGTH = 200
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


def is_navigation(line: Column) -> Column:
    """Match a standalone link label or a delimited list of short items."""
    separator_count = regexp_count(line, lit(_MENU_SEPARATOR))
    is_menu_label = line.rlike(rf"(?i)^\W*+({'|'.join(MENU_LABELS)})\W*+$")
    return is_menu_label | (separator_count >= greatest(lit(2), F.length(line) / 30))


def is_boilerplate(line: Column) -> Column:
    """Match short boilerplate notices, but not long paragraphs that mention the same phrases."""
    return (F.length(line) <= _MAX_BOILERPLATE_LENGTH) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Match lines with no sentence terminator in the second half or over 10% symbols and ``!!``."""
    length = F.length(line)
    second_half = substr(line, (length / 2).cast("int") + 1)
    noise_chars = length - F.length(regexp_replace(line, _NOISE, ""))
    return ~second_half.rlike(_SENTENCE_END) | (
        noise_chars > greatest(lit(1), length / 10)
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_removed_ratio: float = 0.4,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Clean lines and apply quality filters. Return one row per document, with ``doc_id`` and:

    - input text statistics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates
      of an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram);
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated;
    - ``kept``: passes the base checks and loses at most ``max_removed_ratio`` of its characters;
    - ``lost_share``, and ``n_<rule>_lines`` per rule: lines counted by the first rule they fail;
    - ``clean_text``: the non-blank, deduplicated lines that pass all ``rules``.

    Edge cases: null or blank texts have zero counts and zero ``lost_share``, and are not kept.
    Texts are never truncated, and a document exactly at a threshold passes. Null IDs and duplicate
    rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    limit_batch_bytes(docs.sparkSession)
    word_stats_udf = arrow_udf(
        _compute_word_stats, ", ".join(f"{name} long" for name in _STATISTICS)
    )

    def classify_line(line: Column) -> Column:
        violations = [when(predicate(line), name) for name, predicate in rules.items()]
        return struct(line.alias("line"), coalesce(*violations, lit("")).alias("fault"))

    def filter_by_violation(rule_name: str) -> Column:
        return F.filter("judged", lambda x: x["fault"] == rule_name)["line"]

    def count_chars(lines_col: str) -> Column:
        return F.length(array_join(lines_col, ""))

    removed_ratio = try_divide(
        count_chars("lines") - count_chars("passed"), count_chars("lines")
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    retains_enough_text = (size("passed") > 0) & (
        col("lost_share") <= max_removed_ratio
    )
    return (
        docs.select("doc_id", sanitize_text())
        .select(
            "doc_id",
            word_stats_udf(col("text").cast("binary")).alias("words"),
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        )
        .select(
            "*",
            "words.*",
            transform(array_distinct("lines"), classify_line).alias("judged"),
        )
        .withColumn("passed", filter_by_violation(""))
        .withColumn("lost_share", coalesce(removed_ratio, lit(0.0)))
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            (size("lines") - size("judged")).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            "base_failed",
            (~col("base_failed") & retains_enough_text).alias("kept"),
            "lost_share",
            *(
                size(filter_by_violation(name)).cast("long").alias(f"n_{name}_lines")
                for name in rules
            ),
            array_join("passed", "\n").alias("clean_text"),
        )
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    stats = []
    for text in texts.to_pylist():
        words = text.split()
        symbol_count = len(text) - len(text.translate(None, SYMBOLS))
        stats.append(
            (
                len(words),
                len(b"".join(words).decode()),
                symbol_count,
                _count_repeated_words(words),
            )
        )
    return pa.array(stats, pa.struct([(name, pa.int64()) for name in _STATISTICS]))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Hash matches are verified by exact comparison."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen, repeat_starts = {}, set()
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            tuple(words[start : start + REPEAT_WINDOW]), start
        )
        if first_start != start:
            repeat_starts.update((first_start, start))
    return int(
        np.minimum(np.diff([*sorted(repeat_starts), len(words)]), REPEAT_WINDOW).sum()
    )
