"""Tests for the rating and price regression models, evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.learning.prices import train_price_model, with_estimated_price
from forecourt.learning.queries import model_price_estimate, rating_from_comment
from forecourt.learning.ratings import train_rating_model, with_predicted_rating
from forecourt.sources.tables import CAR_MODELS, REVIEWS
from tests.support.exports import write_export
from tests.support.rows import create_df, run_sql, values


def relative_error(predictions_df, label_col, prediction_col):
    """Return the test RMSE relative to a baseline that always predicts the training mean."""
    predictions_pdf = predictions_df.withColumn(
        label_col, col(label_col).cast("double")
    ).toPandas()
    train = predictions_pdf[predictions_pdf.subset == "train"]
    test = predictions_pdf[predictions_pdf.subset == "test"]
    error = np.linalg.norm(test[label_col] - test[prediction_col])
    return error / np.linalg.norm(test[label_col] - train[label_col].mean())


def test_rating_model_beats_mean_baseline(spark, medium_export):
    result_df = rating_from_comment(spark, medium_export)
    assert relative_error(result_df, "rating", "predicted_rating") <= 0.8


def test_price_model_beats_mean_baseline(spark, medium_export):
    result_df = model_price_estimate(spark, medium_export)
    assert relative_error(result_df, "price", "estimated_price") <= 0.7


def test_predicts_one_in_range_rating_per_comment(spark, awkward_export):
    comments_sql = "SELECT id, comment FROM src_reviews WHERE comment IS NOT NULL"
    comments = dict(run_sql(awkward_export, comments_sql).fetchall())
    rows = rating_from_comment(spark, awkward_export).collect()
    assert sorted(row.review_id for row in rows) == sorted(comments)
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    assert all(
        (row.subset == "unrated") == (row.rating not in range(1, 6)) for row in rows
    )
    predictions = {(comments[row.review_id], row.predicted_rating) for row in rows}
    assert len(predictions) == len(set(comments.values()))


def test_estimates_positive_price_for_every_car_model(spark, awkward_export):
    rows = model_price_estimate(spark, awkward_export).collect()
    assert len(rows) == len(run_sql(awkward_export, "FROM src_car_models").fetchall())
    assert all(0 < row.estimated_price < np.inf for row in rows)
    assert all((row.subset == "unpriced") == ((row.price or 0) <= 0) for row in rows)


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    reviews = [
        {"id": n, "rating": 4 if n % 5 else 1, "comment": f"w{n % 5}"}
        for n in range(20)
    ]
    result_df = rating_from_comment(spark, write_export(tmp_path, src_reviews=reviews))
    assert values(result_df, "predicted_rating") == pytest.approx([4] * 20)


def test_saved_model_scores_new_comments(spark, tmp_path):
    # These review comments are synthetic test data.
    train_reviews = [
        {"rating": 5, "comment": "superb car"},
        {"rating": 1, "comment": "awful car"},
    ] * 10
    new_reviews = [
        {"comment": comment} for comment in ("AWFUL!", "unheard of", "Superb.")
    ]
    train_rating_model(
        create_df(spark, REVIEWS.schema, train_reviews), str(tmp_path / "model")
    )
    scored_df = with_predicted_rating(
        create_df(spark, REVIEWS.schema, new_reviews), str(tmp_path / "model")
    )
    low, unknown, high = (row.predicted_rating for row in scored_df.collect())
    assert low < 2 < unknown < 4 < high


def test_models_fall_back_without_valid_training_data(spark, tmp_path):
    reviews_df = create_df(spark, REVIEWS.schema, [{"rating": 10, "comment": ""}])
    train_rating_model(reviews_df, str(tmp_path / "ratings"))
    assert (
        with_predicted_rating(reviews_df, str(tmp_path / "ratings"))
        .first()
        .predicted_rating
        == 3
    )

    car_models_df = create_df(spark, CAR_MODELS.schema, [{"model_name": "Orla"}])
    train_price_model(car_models_df, str(tmp_path / "prices"))
    assert (
        with_estimated_price(car_models_df, str(tmp_path / "prices"))
        .first()
        .estimated_price
        is None
    )
