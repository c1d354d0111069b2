"""Ridge regression on categorical factors."""

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from cabtally.functions.numbers import array_literal
from cabtally.sources.scratch import materialize

# Hash buckets per factor, which bounds the model size however many unexpected codes occur.
_SLOTS_PER_FACTOR = 1 << 20


def fit_effects(
    training_df: DataFrame, factors: Sequence[str], target: Column, prior_weight: float
) -> Column:
    """Fit ``target`` as an intercept plus one effect per level of each of the ``factors``.

    Each effect is shrunk towards zero as if by ``prior_weight`` average rows (ridge regression).
    Null is treated as its own level, and unseen levels have no effect. Returns the prediction as a
    column expression over the factors, or a literal 0 if there are no training rows.

    Rows with equal factors are first aggregated into one weighted row, which gives the same
    solution. MLlib then solves the normal equations in one pass, or iterates if there are thousands
    of levels.
    """
    levels = [_hash_slot(name).alias(name) for name in factors]
    aggregated = materialize(
        training_df.groupBy(levels).agg(
            avg(target).alias("label"), count("*").alias("rows")
        ),
        "cells",
    )
    row_count, mean, mean_square = aggregated.selectExpr(
        "sum(rows)",
        "sum(rows * label) / sum(rows)",
        "sum(rows * label * label) / sum(rows)",
    ).first()
    if not row_count or mean_square - mean**2 <= 1e-12 * mean_square:
        return lit(mean or 0.0)
    # MLlib divides the penalty by the label's standard deviation and applies it to the mean loss.
    penalty = prior_weight / row_count * math.sqrt(mean_square - mean**2)

    index_cols, vector_cols = (
        [f"_{kind}_{x}" for x in factors] for kind in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=list(factors), outputCols=index_cols, handleInvalid="keep"
        ),
        # The last index represents unseen levels; the encoder drops it.
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(weightCol="rows", regParam=penalty, standardization=False),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(aggregated).stages

    prediction = lit(regression.intercept)
    coefficients = iter(regression.coefficients.toArray().tolist())
    for name, labels in zip(factors, indexer.labelsArray):
        effects = map_from_arrays(
            array_literal(map(int, labels), "bigint"),
            array_literal(islice(coefficients, len(labels)), "double"),
        )
        prediction += coalesce(try_element_at(effects, _hash_slot(name)), lit(0.0))
    return prediction


def _hash_slot(factor: str) -> Column:
    return pmod(xxhash64(factor), lit(_SLOTS_PER_FACTOR))
