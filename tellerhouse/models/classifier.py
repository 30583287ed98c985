"""Logistic regression over named feature columns, shared by the classification models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.figures import compute_scalar
from tellerhouse.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2**11
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Classifier:
    """A fitted model. String and boolean features are categorical, numeric ones are used as is, and nulls are skipped.

    Categorical features are hashed, so no vocabulary is needed and values unseen in training are handled safely.
    """

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        classes: int = 2,
        l2_penalty: float = 2.0,
    ) -> "Classifier":
        """Fit a model that predicts ``label``, a boolean or zero-based class index, from the feature columns.

        Identical examples are first aggregated into one weighted row, so each optimizer pass reads far fewer rows
        if numeric features are rounded. ``l2_penalty`` is the precision of a Gaussian prior on the
        coefficients. Each class also gets one pseudo-observation with null features, which keeps the fit defined when
        a class has no examples.
        """
        weighted = examples.groupBy(
            *feature_cols, label.cast("double").alias("label")
        ).agg(F.count("*").alias("weight"))
        prior = examples.sparkSession.range(0, classes, numPartitions=1).select(
            F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
        )
        training = materialize(weighted.unionByName(prior, allowMissingColumns=True))
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(feature_cols),
            outputCol="_features",
        )
        regression = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probabilities",
            rawPredictionCol="_margins",
            predictionCol="_class",
            regParam=l2_penalty / compute_scalar(training, F.sum("weight")),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        fitted = regression.fit(hasher.transform(training))
        # The training summary references the SparkSession, which cannot be serialized to executors with the model.
        fitted._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return cls(PipelineModel([hasher, fitted]))

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column containing the array of class probabilities."""
        return self.model.transform(df).select(
            *df.columns, vector_to_array(F.col("_probabilities")).alias(output_col)
        )

    def probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column containing the positive-class probability for a boolean label."""
        return self.probabilities(df, output_col).withColumn(
            output_col, F.col(output_col)[1]
        )
