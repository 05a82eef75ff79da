"""Text quality classifier for filtering training data, fitted on labelled documents.

The model works on bytes, so it needs no tokenizer or language-specific vocabulary. It is trained on
a bounded sample. Scoring reads each text in full within the scan task, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from forecourt.llm.batches import text_udf
from forecourt.llm.byte_cnn import ByteCNN
from forecourt.llm.columns import null_to_empty
from forecourt.sources.files import Location

THRESHOLD = 0.3
MAX_ROWS = 4_000
MAX_BYTES = 32 << 20
TRAINING_STEPS = 400


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability, from 0 to 1, that a text would be labelled as high quality.

    The text is the only input, so duplicate rows get the same score and other columns are ignored.
    Null is scored as an empty string, and texts are never truncated.
    """

    network: ByteCNN

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_rows: int = MAX_ROWS,
        max_bytes: int = MAX_BYTES,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the ``text`` of the documents whose ``doc_id`` is labelled 0 or 1.

        Documents are sampled by a hash of their id, up to ``max_rows`` untruncated texts and
        ``max_bytes`` in total. Other labels and null ids are ignored, and an id with both labels
        yields an example for each. If the sample is empty, every text scores 0.5.
        """
        sample = _sample_training_data(
            documents, labels, label_column, max_rows, max_bytes, seed
        ).toArrow()
        texts = sample["text"].combine_chunks()
        targets = sample["label"].to_numpy()
        return cls(ByteCNN.trained(texts, targets, steps, seed))

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the quality score of each text."""
        network = self.network
        return text_udf(lambda texts: pa.array(network.probabilities(texts)), "double")(
            text
        )

    def keep_good(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter ``documents`` to the rows that score at least ``threshold``."""
        return documents.filter(self.score(text_column) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new JSON file."""
        weights = {name: weight.tolist() for name, weight in vars(self.network).items()}
        Location(spark, path).write_json(weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by :meth:`save`."""
        weights = Location(spark, path).read_json().items()
        return cls(
            ByteCNN(**{name: np.array(weight, np.float32) for name, weight in weights})
        )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample ``text`` and ``label`` rows. Ids are sampled first to avoid shuffling unused texts."""
    sample_order = [xxhash64(lit(seed), "doc_id"), col("label")]
    valid_labels = labels.filter(col(label_column).isin(0, 1))
    sampled_labels = (
        valid_labels.select("doc_id", col(label_column).cast("double").alias("label"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    num_bytes = octet_length("text")
    order = [*sample_order, col("text")]
    cumulative_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        documents.select("doc_id", null_to_empty("text").alias("text"))
        .filter(num_bytes <= max_bytes)
        .join(broadcast(sampled_labels), "doc_id")
        .orderBy(*order)
        .limit(max_rows)
        .withColumn("bytes", F.sum(num_bytes).over(cumulative_window))
        .filter(col("bytes") <= max_bytes)
        .select("text", "label")
    )
