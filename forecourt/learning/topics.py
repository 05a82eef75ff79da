"""Extract review topics and find those associated with low ratings for each model name."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from forecourt.functions.measures import percent
from forecourt.functions.text import terms
from forecourt.learning.ratings import has_valid_rating
from forecourt.operators.communities import detect_communities
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n
from forecourt.operators.sizes import repartition_for_compute
from forecourt.plans.reports.catalogue import with_model_name
from forecourt.sources.scratch import written

LABEL_TERMS = 6
MAX_LOW_RATING = 2

# Pair each term with only this many following terms, so the cost is linear in review length.
COOCCURRENCE_WINDOW = 4

# Minimum ratio of observed to expected co-occurrence for terms to form a topic.
MIN_LIFT = 1.5


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add each comment's distinct ``terms``, excluding numbers and stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    distinct_terms = array_distinct(terms("comment"))
    content_terms = F.filter(
        distinct_terms, lambda term: ~term.isin(stop_words) & term.rlike(r"\p{L}")
    )
    return reviews.withColumn("terms", content_terms)


def learn_topics(reviews: DataFrame) -> DataFrame:
    """Return ``term``, ``strength``, ``topic`` and ``cohesion`` from :func:`with_terms` output.

    A topic is a community in the term co-occurrence graph, named after one of its terms. No
    minimum term frequency is applied, and ratings are not used. Terms that co-occur with
    everything, or are too rare to show an association, are left unassigned.
    """
    context_windows = transform(
        "terms",
        lambda term, index: struct(
            term, F.slice("terms", index + 2, COOCCURRENCE_WINDOW)
        ),
    )
    contexts = reviews.select(inline(context_windows).alias("a", "following"))
    edges = contexts.select(
        "a", explode("following").alias("b"), lit(1).alias("weight")
    )
    communities = detect_communities(edges, MIN_LIFT).filter(col("cohesion") > 0)
    return communities.withColumnsRenamed({"node": "term", "community": "topic"})


def assign_dominant_topics(reviews: DataFrame, topics: DataFrame) -> DataFrame:
    """Replace each review's ``terms`` with its dominant ``topic``, or null if it has none.

    Mentions are weighted by topic cohesion, so generic sentiment words, which co-occur with every
    topic, count for less than the topic they describe.
    """
    review_cols = [name for name in reviews.columns if name != "terms"]
    review_terms = reviews.select(*review_cols, explode_outer("terms").alias("term"))
    return (
        lookup_join(review_terms, topics.drop("strength"), ["term"], "left")
        .groupBy(*review_cols, "topic")
        .agg((count("*") * F.max("cohesion")).alias("mentions"))
        .groupBy(*review_cols)
        .agg(F.max(struct("mentions", "topic"))["topic"].alias("topic"))
    )


def build_topic_labels(topics: DataFrame) -> DataFrame:
    """Label each ``topic`` with its most common terms, as ``topic_terms``."""
    top_terms = get_top_n(
        topics, [desc("strength"), asc("term")], LABEL_TERMS, per=["topic"]
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("topic_terms")
    )


def aggregate_topic_ratings(reviews: DataFrame, models: DataFrame) -> DataFrame:
    """Aggregate review counts and ratings by model name and dominant topic.

    ``low_rating_lift`` is the topic's share of low ratings divided by the model name's overall
    share; above 1, it gets more low ratings than usual. Unassigned reviews have a null topic.
    """
    tokenized = written(
        with_terms(repartition_for_compute(reviews)).select(
            "id", "model_id", "rating", "terms"
        )
    )
    topics = learn_topics(tokenized)
    rating = when(has_valid_rating(), col("rating"))
    topic_stats = (
        with_model_name(written(assign_dominant_topics(tokenized, topics)), models)
        .groupBy("model_name", "topic")
        .agg(
            count("*").alias("review_count"),
            count(rating).alias("rated_count"),
            avg(rating).alias("avg_rating"),
            count_if(rating <= MAX_LOW_RATING).alias("low_rating_count"),
        )
    )
    low_count = col("low_rating_count")
    rated_count = col("rated_count")
    model_window = Window.partitionBy("model_name")
    baseline_pct = percent(
        F.sum(low_count).over(model_window), F.sum(rated_count).over(model_window)
    )
    return (
        topic_stats.join(build_topic_labels(topics), "topic", "left")
        .select("model_name", "topic", "topic_terms", *topic_stats.columns[2:])
        .withColumn("low_rating_pct", percent(low_count, rated_count))
        .withColumn("low_rating_lift", try_divide("low_rating_pct", baseline_pct))
    )
