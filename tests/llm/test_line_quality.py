from collections import Counter

from pyspark.sql.functions import lit, unhex

from tallyworks.llm import jobs
from tallyworks.llm.duckdb_sql import TEXT_STATISTICS_SQL
from tallyworks.llm.line_quality import clean_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, generate_words
from tests.support import assert_matches_sql, sort_rows, rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_text_stats(text):
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    word_chars = sum(len(word.decode()) for word in words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rules_remove_low_quality_lines_and_keep_article(spark):
    article = generate_text(400, 1)
    bad_lines = [
        "Home | News | Sport | Contact",
        "» Next page",
        "This site uses cookies.",
    ]
    bad_lines += [
        "no full stop here",
        "WIN!! NOW!! $$$ cash.",
        "",
        article.split("\n")[0],
    ]
    (result,) = clean_lines(
        documents(spark, [article + "\n" + "\n".join(bad_lines)])
    ).collect()
    assert result.kept and result.clean_text == article
    violation_counts = (
        result.n_navigation_lines,
        result.n_boilerplate_lines,
        result.n_punctuation_lines,
    )
    assert (*violation_counts, result.n_dup_lines) == (2, 1, 2, 1)


def test_keeps_prose_that_resembles_boilerplate(spark):
    lines = [
        f"{generate_text(39, 2)} The privacy policy changed. {generate_text(30, 3)}",
        "„Gut!“ He said “no.”",
    ]
    lines += [
        "It costs $5.",
        "Either A | B holds.",
        "これは文です。",
        "It ends here. [1]",
    ]
    text = "\n".join(lines)
    assert rows(clean_lines(documents(spark, [text])), "clean_text") == [(text,)]


def test_keeps_document_at_threshold_and_drops_above_it(spark):
    valid_line = " ".join(generate_words(40, 4))[:149] + "."
    docs = documents(spark, [f"{valid_line}\n{'x' * length}" for length in (100, 101)])
    assert rows(clean_lines(docs), "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_rejects_short_or_repetitive_documents_regardless_of_line_quality(spark):
    def make_repetitive_text(phrase_length):
        phrase = [f"w{n}" for n in range(phrase_length)]
        return (
            " ".join(
                [*phrase, "and", *phrase, *generate_words(99 - 2 * phrase_length, 5)]
            )
            + "."
        )

    docs = documents(
        spark,
        [
            generate_text(19, 6),
            generate_text(20, 6),
            make_repetitive_text(15),
            make_repetitive_text(16),
        ],
    )
    assert rows(clean_lines(docs), "doc_id", "n_repeat_words", "kept") == [
        (0, 0, False),
        (1, 0, True),
        (2, 30, True),
        (3, 32, False),
    ]


def test_supports_custom_rules(spark):
    rules = {"quoted": lambda line: line.startswith(">")}
    cleaned_df = clean_lines(documents(spark, ["> said\nreply"]), rules)
    assert rows(cleaned_df, "n_quoted_lines", "clean_text") == [(1, "reply")]


def test_edge_case_statistics_match_brute_force(spark, odd_docs, no_docs):
    cleaned_df = clean_lines(odd_docs)
    assert rows(cleaned_df, *BASE_COLUMNS) == sort_rows(
        (doc_id, *compute_text_stats(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        rows(cleaned_df.filter("n_words = 0"), "kept", "clean_text")
        == [(False, "")] * 4
    )
    assert clean_lines(no_docs).count() == 0

    texts = ["a " * 8, "a " * 9, "a b " * 5 + "c", "x\nx\n \n \nx\r\n<x>\n<x>"]
    actual = rows(clean_lines(documents(spark, texts)), *BASE_COLUMNS)
    assert actual == [
        (doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_handles_invalid_utf8(spark):
    # Deliberately malformed text: 0xFF is not valid UTF-8.
    docs = documents(spark, [""]).withColumn(
        "text", unhex(lit("61FF2062")).cast("string")
    )
    assert rows(clean_lines(docs), "n_words", "word_chars") == [(2, 3)]


def test_job_matches_reference_sql_and_quality_labels(spark, corpus):
    quality_df = jobs.line_quality(spark, corpus)
    assert_matches_sql(
        quality_df.select(*BASE_COLUMNS, "base_failed"), corpus, TEXT_STATISTICS_SQL
    )
    labelled_df = quality_df.join(jobs.read_table(spark, corpus, "labels"), "doc_id")
    confusion_matrix = Counter(
        rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
