"""Test the machine learning jobs for accuracy on a held-out year and for data leakage."""

import math
from collections import Counter
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyworks.analytics import jobs
from tallyworks.analytics.budget import forecast_account_movements
from tallyworks.analytics.cost_classes import suggest_cost_class
from tallyworks.analytics.paying_habits import predict_settlement_days
from tallyworks.analytics.segments import segment_customers
from tallyworks.duckdb_sql import POSTINGS_CTE
from tallyworks.sources.books import read_books
from tests.support import make_model, line, rows, run_sql

BILL_LINES_SQL = """
SELECT h.id, account_id[:3], period_id
FROM book_history h JOIN book_documents d ON d.id = document_id
WHERE party_id IS NOT NULL AND regexp_matches(account_id, '^6[01].') AND period_id IS NOT NULL
"""

SETTLEMENTS_SQL = """
SELECT party_id, tally_number, min(dt), max(dt) - min(dt), max(dt)
FROM book_history JOIN book_documents d ON d.id = document_id
WHERE account_id IS NULL AND tallied AND party_id IS NOT NULL AND tally_number IS NOT NULL
  AND dt IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

MOVEMENTS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT account_id, period_id, sum(net) FROM postings WHERE account_id[1] IN ('6', '7') GROUP BY ALL
"""

CUSTOMER_RFM_SQL = """
SELECT party_id, DATE '2024-12-31' - max(dt), count(DISTINCT d.id), sum(credit - debit) AS revenue
FROM book_history JOIN book_documents d ON d.id = document_id
WHERE account_id LIKE '70%' AND party_id IS NOT NULL AND credit - debit IS NOT NULL
  AND dt <= DATE '2024-12-31'
GROUP BY party_id HAVING revenue > 0
"""


@pytest.fixture(scope="module")
def realistic(sample_tables):
    return str(sample_tables / "sf0.01")


def test_cost_class_suggestions_beat_majority_class_baseline(spark, realistic):
    _, lines = run_sql(realistic, BILL_LINES_SQL)
    majority_class = Counter(
        label for _, label, period in lines if period < 202400
    ).most_common(1)[0][0]
    predictions = jobs.suggest_cost_class(spark, realistic).collect()

    accuracy = mean(row.predicted_class == row.actual_class for row in predictions)
    assert (
        accuracy
        > mean(row.actual_class == majority_class for row in predictions) + 0.25
    )
    high_confidence = [row for row in predictions if row.confidence > 0.9]
    assert (
        mean(row.predicted_class == row.actual_class for row in high_confidence)
        > accuracy
    )


def test_every_holdout_bill_line_is_classified_without_label_leakage(spark, odd_tables):
    _, lines = run_sql(odd_tables, BILL_LINES_SQL)
    holdout = [(id, label) for id, label, period in lines if period >= 202400]
    model = read_books(spark, odd_tables)
    predictions = rows(suggest_cost_class(model, 202400))
    assert [row[:2] for row in predictions] == holdout
    assert {row[2] for row in predictions} <= {
        label for _, label, period in lines if period < 202400
    }
    assert all(0 < row[3] <= 1 for row in predictions)

    masked_account = when(col("id").isin([id for id, _ in holdout]), "619").otherwise(
        col("account_id")
    )
    masked_model = model.replace(
        history=model.history.withColumn("account_id", masked_account)
    )
    masked_predictions = rows(suggest_cost_class(masked_model, 202400))
    assert [row[2:] for row in masked_predictions] == [row[2:] for row in predictions]


def test_settlement_predictions_beat_median_baseline(spark, realistic):
    _, settlements = run_sql(realistic, SETTLEMENTS_SQL)
    median_days = median(
        days for *_, days, end_date in settlements if end_date.year < 2024
    )
    predictions = rows(
        jobs.predict_settlement_days(spark, realistic), "actual_days", "predicted_days"
    )
    mae = mean(abs(days - predicted) for days, predicted in predictions)
    assert mae < 0.85 * mean(abs(days - median_days) for days, _ in predictions)


def test_every_holdout_settlement_has_prediction(spark, tables):
    cutoff = date(2024, 9, 1)
    _, settlements = run_sql(tables, SETTLEMENTS_SQL)
    assert any(end_date < cutoff for *_, end_date in settlements)
    predictions = rows(predict_settlement_days(read_books(spark, tables), cutoff))
    assert [row[:4] for row in predictions] == [
        row[:4] for row in settlements if row[2] >= cutoff
    ]
    assert all(0 <= row[4] < math.inf for row in predictions)


def test_settlement_predictions_have_no_target_leakage(spark):
    spans = [
        (date(2023, 1, 1), date(2023, 1, 11)),
        (date(2023, 12, 1), date(2024, 9, 9)),
    ]
    spans += [
        (date(2024, 2, 1), date(2024, 2, 2)),
        (date(2024, 2, 1), date(2024, 12, 1)),
    ]
    model = make_model(
        spark,
        document=[{"dt": day} for span in spans for day in span],
        history=[
            line(
                index + 1, None, 1, party_id="P", tallied=True, tally_number=index // 2
            )
            for index in range(2 * len(spans))
        ],
    )
    predictions_df = predict_settlement_days(model, date(2024, 1, 1))
    assert rows(predictions_df, "predicted_days") == [(10,), (10,)]


def test_no_predictions_without_training_data(spark, odd_tables):
    model = read_books(spark, odd_tables)
    classes_df = suggest_cost_class(model, 0)
    days_df = predict_settlement_days(model, date(1990, 1, 1))
    assert set(rows(classes_df, "predicted_class", "confidence")) == {(None, None)}
    assert set(rows(days_df, "predicted_days")) == {(None,)}
    assert rows(forecast_account_movements(model, 1990)) == []
    assert rows(segment_customers(model, date(1990, 1, 1))) == []


def test_forecast_beats_seasonal_naive_baseline(spark, sample_tables):
    folder = str(sample_tables / "sf0.1")
    movements = {
        (account, period): net
        for account, period, net in run_sql(folder, MOVEMENTS_SQL)[1]
    }
    forecasts = rows(jobs.forecast_account_movements(spark, folder))

    baseline_error = sum(
        abs(net - movements.get((id, period - 100), 0))
        for id, period, net, _ in forecasts
    )
    assert (
        sum(abs(float(actual) - forecast) for *_, actual, forecast in forecasts)
        < baseline_error
    )

    actuals, errors = Counter(), Counter()
    for account, period, actual, forecast in forecasts:
        actuals[account[0], period] += float(actual)
        errors[account[0], period] += float(actual) - forecast
    assert sum(map(abs, errors.values())) < 0.2 * sum(map(abs, actuals.values()))


def test_forecast_extrapolates_trend_and_ignores_target_year_actuals(spark):
    periods = [
        year * 100 + month for year in range(2021, 2025) for month in range(1, 13)
    ][6:]
    monthly_amounts = {2021: 100, 2022: 110, 2023: 120, 2024: 5}
    model = make_model(
        spark,
        document=[{"id": period, "period_id": period} for period in periods],
        history=[
            line(period, "610000", monthly_amounts[period // 100]) for period in periods
        ],
    )
    forecasts = rows(forecast_account_movements(model, 2024))
    assert forecasts == [
        ("610000", period, 5, pytest.approx(130, rel=0.3)) for period in periods[-12:]
    ]
    assert sum(forecast for *_, forecast in forecasts) == pytest.approx(
        12 * 130, abs=12 * 0.005
    )


def test_every_account_with_history_has_twelve_finite_forecasts(spark, odd_tables):
    movements = {
        (account, period): net
        for account, period, net in run_sql(odd_tables, MOVEMENTS_SQL)[1]
    }
    forecasts = rows(jobs.forecast_account_movements(spark, odd_tables))
    assert [row[:3] for row in forecasts] == [
        (account, period, movements.get((account, period), 0))
        for account in sorted(
            {account for account, period in movements if period < 202400}
        )
        for period in range(202401, 202413)
    ]
    assert all(math.isfinite(row[3]) for row in forecasts)


def test_segments_are_compact_and_match_nearest_centroid(spark, realistic):
    customers = rows(jobs.customer_segments(spark, realistic))
    features = np.log1p(np.array([row[1:4] for row in customers], float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in customers])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_every_customer_with_revenue_is_segmented(spark, odd_tables):
    customers = rows(jobs.customer_segments(spark, odd_tables))
    assert [row[:4] for row in customers] == run_sql(odd_tables, CUSTOMER_RFM_SQL)[1]


def test_identical_customers_share_a_segment(spark):
    day = date(2024, 1, 1)
    sales = [line(1, "700000", "-0.10", party_id=party) for party in "abc"]
    segments_df = segment_customers(
        make_model(spark, document=[{"dt": day}], history=sales), day
    )
    assert rows(segments_df, "segment") == [(0,)] * 3
