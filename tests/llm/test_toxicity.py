import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tallyworks.llm import jobs
from tallyworks.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    remove_toxic,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id long, toxic int"
COMMON_WORDS = [f"w{n}" for n in range(300)]
# Synthetic toxic phrases: a unigram, and a bigram whose words are non-toxic on their own.
TOXIC_PHRASES = (["zork"], ["w1", "w2"])


def generate_example(seed, is_toxic):
    rng = random.Random(seed)
    words = rng.choices(COMMON_WORDS, [6] * 3 + [1] * 297, k=80)
    if is_toxic:
        position = rng.randrange(80)
        words[position:position] = TOXIC_PHRASES[seed % 2]
    return words


EXAMPLES = [
    (generate_example(seed, seed % 3 == 0), int(seed % 3 == 0)) for seed in range(450)
]


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(spark, [" ".join(words) for words, _ in EXAMPLES])
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(EXAMPLES)]
    labels += [(None, 1), (1, None), (2, 7), (0, 0), (4, 0), (9999, 1)]
    return with_conflicting_columns(docs), make_df(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def train_reference_models(config=TrainingConfig()):
    """Train pure-Python Kneser-Ney models of P(word w | previous word u) for each class."""
    left_contexts = defaultdict(set)
    raw_counts = Counter()
    for words, label in EXAMPLES:
        for left_word, u, w in zip(["", "", *words], ["", *words], words):
            left_contexts[label, u, w].add(left_word)
            raw_counts.update([label, (label, w), (label, (u, w))])
    bigram_counts = [
        Counter({k[1:]: len(v) for k, v in left_contexts.items() if k[0] == c})
        for c in (0, 1)
    ]
    unigram_counts = [Counter(w for _, w in counts) for counts in bigram_counts]
    background_counts = Counter(w for _, w in bigram_counts[0] + bigram_counts[1])

    def select_toxic_ngrams(counts):
        totals = [class_counts.total() for class_counts in counts]
        selected = set()
        for ngram in counts[1]:
            observed = [class_counts[ngram] for class_counts in counts]
            pooled_rate = sum(observed) / sum(totals)
            g_statistic = 2 * sum(
                k * math.log(k / t / pooled_rate) for k, t in zip(observed, totals) if k
            )
            meets_min_lift = (
                observed[1] / totals[1] >= config.min_lift * observed[0] / totals[0]
            )
            meets_min_lift &= (
                raw_counts[1, ngram] / raw_counts[1]
                >= config.min_lift * raw_counts[0, ngram] / raw_counts[0]
            )
            selected |= (
                {ngram}
                if meets_min_lift and g_statistic >= config.min_evidence
                else set()
            )
        return selected

    toxic_bigrams = select_toxic_ngrams(bigram_counts)
    toxic_unigrams = select_toxic_ngrams(unigram_counts)
    background_counts = Counter(
        {
            w: config.discount if w in toxic_unigrams else n
            for w, n in background_counts.items()
        }
    )
    context_counts = [
        Counter(u for u, _ in counts.elements()) for counts in bigram_counts
    ]

    def probability(label, w, u):
        def apply_discount(count, total):
            return max(count - config.discount, 0) / max(total, 1)

        unigram_probs = {
            x: apply_discount(unigram_counts[label][x], unigram_counts[label].total())
            for x in toxic_unigrams
        }
        backoff_prob = (
            unigram_probs.get(w, 0)
            + (1 - sum(unigram_probs.values()))
            * background_counts[w]
            / background_counts.total()
        )
        bigram_probs = {
            y: apply_discount(bigram_counts[label][x, y], context_counts[label][u])
            for x, y in toxic_bigrams
            if x == u
        }
        return bigram_probs.get(w, 0) + (1 - sum(bigram_probs.values())) * backoff_prob

    return probability, list(background_counts), toxic_bigrams


def test_log_ratios_match_normalised_kneser_ney_models(model):
    probability, vocabulary, toxic_bigrams = train_reference_models()
    assert toxic_bigrams
    for label in (0, 1):
        for prev_word in ("", "w1", "zork"):
            assert sum(
                probability(label, w, prev_word) for w in vocabulary
            ) == pytest.approx(1)

    texts = [generate_example(seed, seed % 3 == 0) for seed in range(1000, 1012)]
    texts += map(list, toxic_bigrams)
    expected = [
        sum(
            math.log(probability(1, w, u) / probability(0, w, u))
            for u, w in zip(["", *words], words)
        )
        / len(words)
        for words in texts
    ]
    actual = model.lookup.mean_log_ratios(pa.array(map(" ".join, texts)))
    assert actual.tolist() == pytest.approx(expected, abs=1e-3)


def test_duplicate_toxic_documents_do_not_make_neutral_words_toxic(spark):
    texts = [" ".join(words) for words, _ in EXAMPLES] + [
        " ".join(EXAMPLES[0][0])
    ] * 300
    labels = [label for _, label in EXAMPLES] + [1] * 300
    fitted_model = fit_toxicity(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, enumerate(labels))
    )
    test_df = documents(spark, [texts[0], texts[0].replace("zork", "")])
    assert rows(remove_toxic(test_df, fitted_model), "doc_id") == [(1,)]


def test_class_imbalance_does_not_make_common_words_toxic(spark):
    examples = [
        (generate_example(seed, seed < 30), int(seed < 30)) for seed in range(3000)
    ]
    docs = documents(spark, [" ".join(words) for words, _ in examples])
    fitted_model = fit_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, enumerate(label for _, label in examples))
    )
    assert (
        fitted_model.lookup.mean_log_ratios(pa.array(["w0", "w0 w0", "w7"])).max() <= 0
    )


def test_calibrates_on_sample_and_fits_weights_on_all_documents(spark, labelled, model):
    fitted_model = fit_toxicity(*labelled, TrainingConfig(calibration_documents=80))
    assert dict(fitted_model.weights.collect()) == pytest.approx(
        dict(model.weights.collect())
    )
    test_df = documents(
        spark, [" ".join(generate_example(seed, seed == 2000)) for seed in (2000, 2001)]
    )
    (_, toxic_score), (_, non_toxic_score) = rows(
        score_toxicity(test_df, fitted_model), "doc_id", "score"
    )
    assert toxic_score > 0.5 > non_toxic_score


def test_scores_edge_case_rows_as_non_toxic(odd_docs, no_docs, model):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert sum(row.log_ratio is None and row.score == 0 for row in scored_rows) == 4
    assert rows(remove_toxic(odd_docs, model)) == rows(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


def test_model_too_large_to_broadcast_gives_same_scores(
    spark, labelled, model, odd_docs, no_docs
):
    join_model = fit_toxicity(*labelled, TrainingConfig(max_sent_weights=1))
    assert join_model.lookup is None
    assert (join_model.slope, join_model.intercept) == pytest.approx(
        (model.slope, model.intercept)
    )

    docs = odd_docs.union(labelled[0]).union(labelled[0])
    expected, actual = (
        score_toxicity(docs, fitted_model)
        .toPandas()
        .sort_values(["doc_id", "score"])
        .to_numpy(float)
        for fitted_model in (model, join_model)
    )
    assert actual == pytest.approx(expected, nan_ok=True)
    assert (
        rows(remove_toxic(docs, join_model))
        == rows(remove_toxic(docs, model))
        != rows(docs)
    )
    assert score_toxicity(no_docs, join_model).count() == 0


def test_model_trained_without_both_classes_removes_nothing(spark, odd_docs):
    untrained_model = fit_toxicity(
        odd_docs, make_df(spark, LABEL_SCHEMA, [(1, 0), (5, 1)])
    )
    assert remove_toxic(odd_docs, untrained_model).count() == len(EDGE_CASE_ROWS)


def test_job_detects_toxic_documents_in_held_out_set(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    grouped_by_label = held_out_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    positive_rates = dict(grouped_by_label.agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
