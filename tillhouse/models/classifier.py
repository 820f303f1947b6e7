"""Logistic regression pipeline shared by all binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import DOUBLE, schema
from tillhouse.sources.scratch import materialize


def train_classifier(
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    bin_width: float = 0.05,
) -> PipelineModel:
    """Train a classifier for the boolean ``label_col`` on numeric and categorical features.

    Double features are rounded to multiples of ``bin_width``; 0 disables rounding. The default is
    about 5% for the log-scaled features the models use. Identical examples are then aggregated into
    one weighted row, so every example contributes, but a solver iteration costs the same for a
    billion examples as for a million.

    Categorical features are hashed, so there is no vocabulary to fit and null or unseen values need
    no special handling. As in Laplace smoothing, one featureless example per class acts as a prior.
    It keeps probabilities strictly between 0 and 1 when the data is sparse or has only one class.
    """
    quantized_features = (
        (
            (F.rint(F.col(name) / bin_width) * bin_width).alias(name)
            if bin_width and dtype == "double"
            else name
        )
        for name, dtype in examples.select(*feature_cols).dtypes
    )
    weighted_examples = examples.groupBy(
        *quantized_features, F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    prior = create_literal_df(
        examples.sparkSession,
        [(0.0, 1.0), (1.0, 1.0)],
        schema(label=DOUBLE, weight=DOUBLE),
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="weight", regParam=0.003, maxIter=50, tol=1e-4),
    ]
    training_df = materialize(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    return Pipeline(stages=stages).fit(training_df)


def predict_probability(
    model: PipelineModel, examples: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` and the positive-class ``probability`` for each example."""
    positive_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *columns, positive_probability.alias("probability")
    )
