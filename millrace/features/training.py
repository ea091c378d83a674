"""Train a binary classifier on logged features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from millrace.functions.measures import signed_log_scale
from millrace.functions.sql_text import identifier
from millrace.operators.frames import union_by_name
from millrace.sources.storage import checkpoint_rows

# Feature hashing avoids an extra pass to index the categories and handles unseen values.
HASHED_FEATURES = 1 << 12
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def train_classifier(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    reg_param: float,
) -> PipelineModel:
    """Fit a pipeline of feature preprocessing and L2-regularized logistic regression to predict ``label = 1``.

    As in Laplace smoothing, one featureless example is added per class to keep the fit finite if a class is absent.
    """
    classifier = LogisticRegression(
        labelCol="_target",
        family="binomial",
        regParam=reg_param,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    train_df = df.selectExpr(
        *map(identifier, [*numeric_cols, *categorical_cols]),
        "double(label = 1) AS _target",
    )
    prior_df = df.sparkSession.sql("SELECT explode(array(0D, 1D)) AS _target")
    pipeline = Pipeline(
        stages=[*_build_feature_stages(numeric_cols, categorical_cols), classifier]
    )
    return pipeline.fit(
        union_by_name([checkpoint_rows(train_df, "training"), prior_df])
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class. ``df`` must contain the model's feature columns."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _build_feature_stages(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> list[Transformer]:
    """Return the stages that build ``features``. Missing numbers are imputed as 0 and flagged by an indicator."""
    feature_exprs = {}
    for index, name in enumerate(numeric_cols):
        feature_exprs[f"_number_{index}"] = f"coalesce({signed_log_scale(name)}, 0D)"
        feature_exprs[f"_missing_{index}"] = f"double({signed_log_scale(name)} IS NULL)"
    select_list = "".join(f", {expr} AS {name}" for name, expr in feature_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *{select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*feature_exprs, *categorical_cols],
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
    ]
