import random

import pytest
from pyspark.sql import functions as F

from forecourt.learning.queries import review_topics
from forecourt.learning.topics import aggregate_topic_ratings
from forecourt.sources.tables import CAR_MODELS, REVIEWS
from tests.support.rows import assert_matches_sql, create_df

REVIEWS_PER_MODEL_SQL = """
SELECT model_name, count(*) AS reviews
FROM src_reviews r JOIN src_car_models m ON m.id = r.model_id GROUP BY ALL
"""

BRAKE_WORDS = ["brakes", "pedal", "discs", "pads", "stopping", "calipers"]
CABIN_WORDS = ["seats", "cabin", "legroom", "leather", "headrest", "armrest"]
FIRE_WORDS = ["battery", "fire", "smoke", "recall"]


def test_every_review_of_a_known_model_is_counted_once(spark, export):
    topics_df = review_topics(spark, export)
    review_counts_df = topics_df.groupBy("model_name").agg(
        F.sum("review_count").alias("reviews")
    )
    assert_matches_sql(review_counts_df, export, REVIEWS_PER_MODEL_SQL)


def test_detects_low_rated_topic_for_each_car_model(spark):
    # Synthetic review comments: one model has poor brakes, the other a poor cabin.
    rng = random.Random(3)
    complaint_topics = {1: BRAKE_WORDS, 2: CABIN_WORDS}
    reviews = []
    for review_id in range(800):
        model_id = rng.choice([1, 2])
        topic = rng.choice([BRAKE_WORDS, CABIN_WORDS])
        rating, sentiment = (
            (1, "awful") if topic is complaint_topics[model_id] else (5, "superb")
        )
        comment = f"The {' and '.join(rng.sample(topic, 3))} are {sentiment}."
        reviews.append((review_id, None, model_id, rating, comment))
    car_models_df = create_df(spark, CAR_MODELS.schema, [(1, "Orla"), (2, "Pim")])

    topics_df = aggregate_topic_ratings(
        create_df(spark, REVIEWS.schema, reviews), car_models_df
    )
    low_rated_topics = (
        topics_df.filter("low_rating_lift > 1.5")
        .select("model_name", "topic_terms")
        .collect()
    )
    assert {name: set(terms.split(", ")) for name, terms in low_rated_topics} == {
        "Orla": set(BRAKE_WORDS),
        "Pim": set(CABIN_WORDS),
    }


@pytest.mark.parametrize("others", [4_000, 40_000])
def test_detects_rare_one_star_topic_regardless_of_corpus_size(spark, others):
    # These review comments are synthetic test data.
    rng = random.Random(4)
    samples = [(1, rng.sample(FIRE_WORDS, 3)) for _ in range(100)]
    for _ in range(others):
        samples.append(
            (rng.randint(1, 5), rng.sample(rng.choice([BRAKE_WORDS, CABIN_WORDS]), 3))
        )
    reviews = [
        (n, None, 1, rating, " ".join(words))
        for n, (rating, words) in enumerate(samples)
    ]
    car_models_df = create_df(spark, CAR_MODELS.schema, [(1, "Orla")])

    topics_df = aggregate_topic_ratings(
        create_df(spark, REVIEWS.schema, reviews), car_models_df
    )
    [low_rated_topic] = topics_df.filter("low_rating_lift > 1.5").collect()
    assert (
        set(low_rated_topic.topic_terms.split(", ")),
        low_rated_topic.review_count,
    ) == (set(FIRE_WORDS), 100)
