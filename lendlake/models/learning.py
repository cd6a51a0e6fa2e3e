"""Helpers for fitting models on a time-based training split and scoring all rows."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, count, lit

from lendlake.runtime import checkpoint
from lendlake.scratch import ScratchSpace
from lendlake.sources.files import Folder

TRAIN = "train"
TEST = "test"

# CountVectorizer would otherwise drop categories beyond its default vocabulary size.
_MAX_CATEGORIES = 2**31 - 1


def get_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("data_split") == TRAIN)


def load_or_fit_model(
    stages: list[Estimator | Transformer],
    training: DataFrame,
    can_fit: Column,
    model_folder: str | None,
) -> PipelineModel | None:
    """Load the model saved in ``model_folder``, or fit one on ``training`` and save it there.

    :param can_fit: a boolean aggregate over ``training``. Unless it is true, fitting is skipped and None is returned.
    """
    if model_folder and Folder(training.sparkSession, model_folder).has("metadata"):
        return PipelineModel.load(model_folder)
    if not training.agg(can_fit).first()[0]:
        return None
    model = Pipeline(stages=stages).fit(training)
    if model_folder:
        model.save(model_folder)
    return model


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the model's training summary by saving and reloading it.

    The summary references the SparkSession, which cannot be serialized into tasks once an ``Observation`` has been used.
    """
    if not model.hasSummary:
        return model
    with ScratchSpace(spark, "model") as scratch:
        model.save(path := scratch.path())
        return LogisticRegressionModel.load(path)


def with_probability(
    examples: DataFrame,
    numeric_features: Mapping[str, Column],
    categorical_features: Mapping[str, Column] | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Add the ``probability`` that ``label`` is 1, using a logistic regression fitted on the training rows.

    If there is no saved model and no training data, every probability is 0.5.

    :param numeric_features: expressions by feature name. Values must not be null.
    :param categorical_features: expressions by feature name. Every value seen in training gets a coefficient; unseen
        values are treated as the baseline.
    """
    features = {name: value.cast("double") for name, value in numeric_features.items()}
    assembler_inputs = list(numeric_features)
    stages = []
    if categorical_features:
        features["tags"] = array(
            *(
                concat_ws("=", lit(name), value)
                for name, value in categorical_features.items()
            )
        )
        assembler_inputs.append("tag_flags")
        stages.append(
            CountVectorizer(
                inputCol="tags", outputCol="tag_flags", vocabSize=_MAX_CATEGORIES
            )
        )
    stages.append(VectorAssembler(inputCols=assembler_inputs, outputCol="features"))
    stages.append(
        LogisticRegression(
            family="binomial", regParam=0.003, tol=1e-4, probabilityCol="chances"
        )
    )

    examples = checkpoint(examples.withColumns(features))
    model = load_or_fit_model(
        stages, get_training_rows(examples), count("*") > 0, model_folder
    )
    if model is None:
        return examples.withColumn("probability", lit(0.5))
    model = PipelineModel(
        [
            *model.stages[:-1],
            _strip_training_summary(examples.sparkSession, model.stages[-1]),
        ]
    )
    return model.transform(examples).withColumn(
        "probability", vector_to_array(col("chances"))[1]
    )
