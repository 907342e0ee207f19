"""Linear models fitted with MLlib and stored as plain weights so that scoring is a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, create_map, lit

from dewline.sources.storage import write_table

# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. The default model scores every row as 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
    ) -> LinearModel:
        vector = array_to_vector(array(*feature_cols))
        model = estimator.fit(
            df.select(vector.alias("features"), label.cast("double").alias("label"))
        )
        weights = [
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        ]
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(feature_cols, weights, strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(*spark.read.parquet(path).select("intercept", "weights").first())

    def save(self, spark: SparkSession, path: str) -> None:
        weights = create_map(
            *[lit(item) for pair in self.weights.items() for item in pair]
        )
        columns = lit(self.intercept).alias("intercept"), weights.cast(
            "map<string,double>"
        ).alias("weights")
        write_table(spark.range(1, numPartitions=1).select(*columns), path)

    def score(self) -> Column:
        return sum(
            (col(name) * self.weights[name] for name in sorted(self.weights)),
            lit(self.intercept),
        )
