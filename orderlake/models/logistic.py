"""Logistic regression whose fitted model is a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

_REGULARISATION = 1e-3


def fit_probability(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Column:
    """Learn the chance of the boolean `outcome`, as an expression over the columns that `features` use.

    Scoring stays inside generated code and needs no vectors. `examples` is read twice, so it should
    be stored. If it lacks one of the outcomes there is nothing to fit, and the answer is a smoothed base rate.
    """
    rows, positives = examples.agg(count("*"), count_if(outcome)).first()
    if positives in (0, rows):
        return lit((positives + 1) / (rows + 2))

    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    training = examples.select(
        vector.alias("features"), outcome.cast("double").alias("label")
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(training)
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
