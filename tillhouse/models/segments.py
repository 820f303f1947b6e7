"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

MEASURES = ("recency_days", "purchase_count", "spend_usd")


def train_segments(
    summaries_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit k-means on log-transformed, standardised RFM features.

    ``summaries_df`` is the output of ``customers.summarize_customer_purchases`` and must not be
    empty. The model holds the scaler and cluster centres, and adds a ``segment`` column to any
    DataFrame with that schema.
    """
    log_exprs = {f"log_{name}": f"log1p({name}) AS log_{name}" for name in MEASURES}
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(log_exprs.values())} FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(log_exprs), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        # The row solver also handles inputs with fewer distinct customers than segments.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.005,
            solver="row",
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(summaries_df)
