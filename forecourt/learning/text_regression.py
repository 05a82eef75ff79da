"""Predict a numeric label from free text using ridge regression on hashed terms."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from forecourt.operators.sizes import repartition_for_compute
from forecourt.sources.scratch import cached

# Hold out every fifth id from training so that model error can be measured on unseen rows.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    return col("id") % HOLDOUT_MODULUS == 0


def subset(has_label: Column, default_split: str) -> Column:
    """Return ``train`` or ``test`` for labelled rows and ``default_split`` for unlabelled rows."""
    return when(has_label, when(is_held_out(), "test").otherwise("train")).otherwise(
        default_split
    )


@dataclass(frozen=True)
class TextRegression:
    """A linear model over the terms that ``terms()`` extracts from a row.

    Terms are hashed into a fixed number of ``buckets``. No vocabulary is built, unseen terms need
    no special case, and the model's size does not depend on the data. With ``per_term``, term
    counts are L1-normalised so that predictions do not depend on text length.
    """

    terms: Callable[[], Column]
    buckets: int
    penalty: float
    per_term: bool = False
    max_passes: int = 30

    def train(self, df: DataFrame, label: Column, path: str) -> None:
        """Fit and save a model. If the input is empty, the saved model predicts null."""
        stages = [
            HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=self.buckets)
        ]
        if self.per_term:
            stages.append(Normalizer(p=1.0, inputCol="_counts", outputCol="_shares"))
        features_col = stages[-1].getOutputCol()
        regression = LinearRegression(
            featuresCol=features_col,
            regParam=self.penalty,
            solver="l-bfgs",
            maxIter=self.max_passes,
            tol=1e-4,
        )
        labelled_df = self._with_terms(df).withColumn("label", label.cast("double"))
        with cached(
            PipelineModel(stages).transform(labelled_df).select(features_col, "label")
        ) as train_df:
            if train_df.count():
                model = regression.fit(train_df)
            else:
                model = SQLTransformer(
                    statement="SELECT *, double(NULL) prediction FROM __THIS__"
                )
        PipelineModel([*stages, model]).save(path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``."""
        scored = PipelineModel.load(path).transform(self._with_terms(df))
        return scored.select(*df.columns, "prediction")

    def _with_terms(self, df: DataFrame) -> DataFrame:
        return repartition_for_compute(df).withColumn("_terms", self.terms())
