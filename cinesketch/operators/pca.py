"""Principal components of an (id, features array<double>) table.

The covariance matrix is accumulated by MLlib across the cluster; only the d x d matrix
and the k loading vectors reach Spark's driver. Projections are centred (the means are
subtracted) and each component's sign makes its largest-magnitude loading positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PcaModel:
    means: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    explained: tuple[float, ...]

    def project(self, features: Column, j: int) -> Column:
        """Centred projection of a features array on component j."""
        w = self.components[j]
        offset = float(sum(m * x for m, x in zip(self.means, w)))
        weights = F.array(*[F.lit(float(x)) for x in w])
        dot = F.aggregate(F.zip_with(features, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dot - F.lit(offset)

    def transform(self, df: DataFrame, id_col: str = "movie_id", features_col: str = "features") -> DataFrame:
        return df.select(
            id_col, *[self.project(F.col(features_col), j).alias(f"pc{j + 1}") for j in range(len(self.components))]
        )


def orient(vector: np.ndarray) -> np.ndarray:
    """Flip a loading vector so that its entry of largest magnitude is positive."""
    idx = int(np.argmax(np.abs(vector)))
    return -vector if vector[idx] < 0 else vector


def fit_pca(df: DataFrame, k: int = 2, features_col: str = "features") -> PcaModel:
    """Top-k eigenvectors of the feature covariance matrix and their variance shares."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    vectors = df.select(array_to_vector(F.col(features_col)).alias("_v"))
    first = df.select(F.size(features_col).alias("d")).first()
    if first is None:
        raise ValueError("no rows to fit principal components on")
    d = int(first["d"])
    means_row = df.agg(F.array(*[F.avg(F.col(features_col)[i]) for i in range(d)]).alias("m")).first()
    means = tuple(float(v) for v in means_row["m"])
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vectors)
    pc = model.pc.toArray()
    explained = np.nan_to_num(np.asarray(model.explainedVariance.toArray(), dtype=float), nan=0.0)
    comps = tuple(tuple(float(x) for x in orient(pc[:, j])) for j in range(k))
    return PcaModel(means, comps, tuple(float(x) for x in explained))


def explained_variance_table(spark, model: PcaModel) -> DataFrame:
    """(component, ratio) for each kept component."""
    rows = [(j + 1, float(r)) for j, r in enumerate(model.explained)]
    return spark.createDataFrame(rows, "component int, ratio double")
