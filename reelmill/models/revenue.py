"""Estimate a film's revenue from the rest of its metadata."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
    year,
    zeroifnull,
)

INPUT_COLUMNS = (
    "belongs_to_collection",
    "budget",
    "popularity",
    "release_date",
    "runtime",
    "vote_average",
    "vote_count",
)

_RIDGE_PENALTY = 0.001


def _build_features() -> list[Column]:
    """Build non-null numeric feature columns from the typed metadata.

    Budget is the strongest predictor but is often missing. Interaction terms give films without a
    budget separate weights for the audience features, which then act as a proxy for it.
    """
    log_budget = log("budget")
    audience_features = [log1p("vote_count"), log1p("popularity")]
    other_features = [
        when(col("vote_average").between(0, 10), col("vote_average")),
        log("runtime"),
        when(year("release_date").between(1870, 2100), year("release_date") - 2000),
    ]
    base_features = [log_budget, *audience_features, *other_features]
    features = [
        *map(zeroifnull, base_features),
        *map(isnull, base_features),
        *(
            zeroifnull(when(log_budget.isNull(), feature))
            for feature in audience_features
        ),
        isnotnull("belongs_to_collection"),
    ]
    return [feature.cast("double") for feature in features]


@dataclass(frozen=True)
class RevenueModel:
    """A linear model of log revenue, with the range of log revenues in its training data."""

    intercept: float
    weights: tuple[float, ...]
    lowest: float
    highest: float

    def estimate(self) -> Column:
        """Predict revenue in dollars from the typed metadata, clipped to the training range."""
        terms = (
            feature * weight for feature, weight in zip(_build_features(), self.weights)
        )
        log_revenue = sum(terms, lit(self.intercept))
        return exp(least(greatest(log_revenue, lit(self.lowest)), lit(self.highest)))


def fit_revenue_model(films: DataFrame) -> RevenueModel | None:
    """Fit ridge regression on typed metadata rows with positive revenue; None if there are none."""
    train_df = films.filter(col("revenue") > 0).select(
        array_to_vector(array(*_build_features())).alias("features"),
        log("revenue").alias("label"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return None
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
    return RevenueModel(
        model.intercept, tuple(map(float, model.coefficients)), min_label, max_label
    )
