"""Multivariate drift detection with a classifier trained to distinguish the current period from the reference period.

The classifier is that of Tibshirani et al., "Diagnosis of multiple cancer types by shrunken centroids of gene
expression" (2002). It needs only sums, so one aggregation trains it for every model and every fold at once.
Numeric features are rank-transformed using each model's quantiles, so outliers cannot mask a shift. The difference
between the periods' mean ranks is the feature's univariate ROC AUC minus 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import finite_or_null
from millrace.functions.sql_text import identifier
from millrace.operators.joins import summary_join
from millrace.sources.storage import checkpoint_rows

# Soft threshold, in standard errors, on the difference between a term's means in the two periods. The linear
# rank terms are exempt because there are few of them and they capture weak shifts.
SHRINKAGE = 2.5
QUANTILES = 32

_ROW_KEY = ("prediction_id", "model_name", "is_current")
_TERM_KEY = ("model_name", "fold", "term", "category")
_INTERCEPT_TERM = 0


def predict_period_probabilities(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    folds: int,
) -> DataFrame:
    """Return each row's out-of-fold ``probability`` that ``is_current`` is true.

    Each model's rows are hashed into folds, and each fold is scored with weights fitted on the others. The two
    periods have equal priors, so without drift the probabilities stay near 0.5.
    """
    if folds < 2:
        raise ValueError("holding rows out takes at least two folds")
    folds_df = checkpoint_rows(
        df.withColumn("fold", F.expr(f"int(pmod(xxhash64(prediction_id), {folds}))")),
        "drift-rows",
    )
    terms = _build_terms(folds_df, numeric_cols, categorical_cols)
    return (
        summary_join(terms, _fit_weights(terms, folds, len(numeric_cols)), _TERM_KEY)
        .groupBy(*_ROW_KEY)
        .agg(F.expr("1 / (1 + exp(-coalesce(sum(weight * x), 0))) AS probability"))
    )


def _build_terms(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Expand each row into its non-zero term values ``x``, keyed by ``term`` index and ``category``.

    The terms are an intercept, the centred ranks of numeric features, their squares and pairwise products (which
    detect changes in variance and correlation), missing-value indicators, and one-hot encoded categories.
    Quantiles are computed over both periods together, so they do not leak a row's period.
    """
    centred_cols = [f"_centred_{index}" for index in range(len(numeric_cols))]
    if numeric_cols:
        values_df = df.withColumns(
            {
                name: finite_or_null(column)
                for name, column in zip(centred_cols, numeric_cols, strict=True)
            }
        )
        quantile_levels = [(index + 0.5) / QUANTILES for index in range(QUANTILES)]
        quantiles = F.struct(
            *(
                F.percentile_approx(name, quantile_levels).alias(name)
                for name in centred_cols
            )
        ).alias("_quantiles")
        rank_template = "aggregate(_quantiles.{0}, 0D, (total, quantile) -> total + sign({0} - quantile)) / {1}"
        df = summary_join(
            values_df, values_df.groupBy("model_name").agg(quantiles), ["model_name"]
        ).withColumns(
            {
                name: F.expr(rank_template.format(name, QUANTILES))
                for name in centred_cols
            }
        )
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(centred_cols, 2)]
    missing_indicators = [f"double({name} IS NULL)" for name in centred_cols]
    terms = [
        f"'', {value}"
        for value in ("1D", *centred_cols, *products, *missing_indicators)
    ]
    terms += [
        f"coalesce('=' || {identifier(name)}, ''), 1D" for name in categorical_cols
    ]
    stack_args = ", ".join(f"{index}, {term}" for index, term in enumerate(terms))
    return df.selectExpr(
        *_ROW_KEY, "fold", f"stack({len(terms)}, {stack_args}) AS (term, category, x)"
    ).where("x != 0")


def _fit_weights(terms: DataFrame, folds: int, num_rank_terms: int) -> DataFrame:
    """Fit each fold's non-zero term ``weight`` values on the rows of the other folds."""
    sums = (
        terms.groupBy(*_TERM_KEY, "is_current")
        .agg(F.sum("x").alias("x"), F.expr("sum(x * x) AS squares"))
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
        )
        .groupBy(*_TERM_KEY)
        .agg(
            F.expr("sum(IF(is_current, x, 0)) AS current"),
            F.expr("sum(IF(is_current, 0, x)) AS reference"),
            F.sum("squares").alias("squares"),
        )
    )
    sums = checkpoint_rows(sums, "drift-sums")
    sample_sizes = sums.where(
        f"term = {_INTERCEPT_TERM} AND current > 0 AND reference > 0"
    ).selectExpr(
        "model_name",
        "fold",
        "current AS current_n",
        "reference AS reference_n",
        "current + reference AS n",
    )
    moments = summary_join(
        sums, sample_sizes, ["model_name", "fold"], "inner"
    ).selectExpr(
        *_TERM_KEY,
        "current / current_n - reference / reference_n AS shift",
        "(current / current_n + reference / reference_n) / 2 AS midpoint",
        "squares / n - pow((current + reference) / n, 2) AS variance",
        "1 / current_n + 1 / reference_n AS noise",
    )
    shrinkage = f"IF(term <= {num_rank_terms}, 0, {SHRINKAGE})"
    weights = (
        moments.withColumn(
            "excess", F.expr(f"abs(shift) - {shrinkage} * sqrt(variance * noise)")
        )
        .where("variance > 1e-18 AND excess > 0")
        .withColumn("weight", F.expr("sign(shift) * excess / variance"))
    )
    # Each weight also adjusts the intercept, so that a row midway between the periods scores zero.
    contributions_expr = f"stack(2, term, category, weight, {_INTERCEPT_TERM}, '', -weight * midpoint) AS (term, category, weight)"
    return (
        weights.selectExpr("model_name", "fold", contributions_expr)
        .groupBy(*_TERM_KEY)
        .agg(F.sum("weight").alias("weight"))
    )
