import numpy as np
import pytest

from forecourt.learning.queries import customer_segments
from forecourt.learning.segments import SEGMENT_COUNT, train_segment_model, with_segment
from forecourt.sources.database import DatabaseExport
from forecourt.sources.tables import TRANSACTIONS
from tests.support.exports import write_export
from tests.support.rows import assert_matches_sql, to_multiset, values

CUSTOMER_FEATURES_SQL = """
SELECT customer_id, count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_spent,
       count(*) FILTER (transaction_type = 'service') / count(*) AS service_share
FROM src_transactions WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def test_every_customer_has_expected_features_and_valid_segment(spark, export):
    segments_df = customer_segments(spark, export)
    assert_matches_sql(segments_df.drop("segment"), export, CUSTOMER_FEATURES_SQL)
    assert set(values(segments_df, "segment")) <= set(range(SEGMENT_COUNT))


@pytest.mark.parametrize("size", ["sample", "medium"])
def test_clusters_are_compact_and_converged(spark, request, size):
    segments_pdf = customer_segments(
        spark, request.getfixturevalue(f"{size}_export")
    ).toPandas()
    log_spend = np.log1p(segments_pdf.total_spent.astype(float).clip(lower=0))
    features = np.column_stack(
        [
            np.log1p(segments_pdf.transaction_count),
            log_spend,
            segments_pdf.service_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    assert set(segments_pdf.segment) == set(range(SEGMENT_COUNT))
    centroids = np.array(
        [features[segments_pdf.segment == n].mean(axis=0) for n in range(SEGMENT_COUNT)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.45 * (features**2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    transactions = [{"id": i, "customer_id": i} for i in range(9)]
    segments_df = customer_segments(
        spark, write_export(tmp_path, src_transactions=transactions)
    )
    assert values(segments_df, "segment") == [0] * 9


def test_saved_model_assigns_segment_independently_of_other_customers(
    spark, awkward_export, tmp_path
):
    transactions_df = DatabaseExport(spark, awkward_export).read(TRANSACTIONS)
    model_path = str(tmp_path)
    train_segment_model(transactions_df, model_path)
    single_customer_df = with_segment(
        transactions_df.where("customer_id = 3"), model_path
    )
    assert to_multiset(single_customer_df) == to_multiset(
        with_segment(transactions_df, model_path).where("customer_id = 3")
    )
