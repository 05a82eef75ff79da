"""Tests for the quality classifier. All spam samples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.byte_cnn import FILTER_BYTES, ByteCNN, split_into_chunks
from forecourt.llm.quality import QualityClassifier
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support.rows import create_df, to_multiset

LABEL_SCHEMA = "doc_id bigint, quality int"


def good(words, seed):
    return " ".join(generate_words(words, seed))


def spam(words, seed):
    return "$$$ ".join(generate_words(words, seed))


@pytest.fixture(scope="module")
def examples(spark):
    texts = [(n, (spam, good)[n % 2](40, n)) for n in range(60)] + [
        (60, None),
        (60, None),
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (60, 1),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
    ]
    dfs = create_documents_df(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    return tuple(map(with_clashing_columns, dfs))


@pytest.fixture(scope="module")
def classifier(examples):
    return QualityClassifier.fit(*examples, steps=60)


def score_texts(spark, classifier, texts):
    scored_df = create_documents_df(spark, enumerate(texts)).select(classifier.score())
    return [row[0] for row in scored_df.collect()]


@pytest.mark.parametrize("size", [0, 3, 127, 128, 129, 253, 254, 1000])
def test_chunks_cover_every_byte_window_without_crossing_text_boundaries(size):
    text = good(size, seed=size)[:size].encode()
    chunks, counts = split_into_chunks(pa.array([b"#" * 5, text, b"#" * 200]))
    text_chunks = [chunk.tobytes() for chunk in chunks[1 : 1 + counts[1]]]
    assert text_chunks and not any(b"#" in chunk for chunk in text_chunks)
    for start in range(size):
        assert any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)


def test_gradients_match_finite_differences():
    texts = pa.array([good(60, 1), spam(30, 2), "é", ""])
    labels = np.array([1.0, 0.0, 0.0, 1.0])
    trained = ByteCNN.trained(texts, labels, steps=3, seed=0)
    network = ByteCNN(*(weight.astype(float) for weight in vars(trained).values()))

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weight, gradient in zip(
        vars(network).values(), network.gradients(*split_into_chunks(texts), labels)
    ):
        delta = np.random.default_rng(0).normal(0, 1e-8, weight.shape)
        loss_before = compute_loss()
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_filter_keeps_edge_case_rows_and_removes_only_spam(spark, classifier):
    expected = [
        (1, None),
        (2, ""),
        (None, good(30, 100)),
        (3, good(200_000, 101)),
        *[(4, "w1 w2")] * 2,
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [*expected, (5, spam(50, 102)), (None, spam(90, 3))])
    )
    actual = classifier.keep_good(df).collect()
    assert_conflicting_columns_preserved(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)


def test_end_of_long_text_affects_score(spark, classifier):
    prefix = good(20_000, 1)
    clean_score, spam_score = score_texts(
        spark, classifier, [prefix, prefix + spam(100_000, 2)]
    )
    assert clean_score > 0.9 and spam_score < 0.3


def test_fit_is_deterministic_and_round_trips_through_save_and_load(
    spark, examples, classifier, tmp_path
):
    docs_df, labels_df = examples
    path = str(tmp_path / "weights.json")
    QualityClassifier.fit(
        docs_df.repartition(3), labels_df.repartition(5), steps=60
    ).save(spark, path)
    sample_texts = [good(9, 1), spam(9, 1)]
    loaded = QualityClassifier.load(spark, path)
    assert score_texts(spark, loaded, sample_texts) == score_texts(
        spark, classifier, sample_texts
    )


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_rows": 5}, 5), ({"max_bytes": 2000}, 10)]
)
def test_training_sample_respects_size_limits(examples, monkeypatch, bound, most):
    monkeypatch.setattr(ByteCNN, "trained", lambda texts, *_: texts)
    assert 0 < len(QualityClassifier.fit(*examples, **bound).network) <= most


def test_scores_default_to_one_half_without_labels(spark):
    untrained = QualityClassifier.fit(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert score_texts(spark, untrained, [None, "text"]) == [0.5, 0.5]
    assert untrained.keep_good(create_documents_df(spark, [])).count() == 0


def test_quality_scores_query_predicts_held_out_labels(spark, large_export):
    labels_df = queries.table(spark, large_export, "labels")
    rows = (
        queries.quality_scores(spark, large_export).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predicted.count(label) >= 0.97 * len(predicted) > 0
