"""Feature preparation: standard scaling and feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population deviation of each column over its non-null values.

    Returns ``(position, feature, mean, scale)``; a zero deviation uses
    scale 1, so a constant column scales to zeros.  One pass, one global
    aggregate with map-side partial results.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                     F.col(f"m_{c}").alias("mean"),
                     F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"))
            for i, c in enumerate(cols)]
    return stats.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def scaler_params(scaler: DataFrame) -> list[tuple[str, float | None, float | None]]:
    """The scaler rows as Python values; one row per feature, so it stays small."""
    return [(r["feature"], r["mean"], r["scale"]) for r in scaler.orderBy("position").collect()]


def apply_scaler(df: DataFrame, params: Sequence[tuple[str, float | None, float | None]],
                 suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each column by ``(x - mean) / scale``.

    The parameters are inlined as literals, so the projection is one
    code-generated expression per column with no join.  Nulls stay null.
    """
    exprs = {}
    for feature, mean, scale in params:
        x = F.col(feature).cast("double")
        if mean is None or scale is None:
            exprs[feature + suffix] = F.lit(None).cast("double")
        else:
            exprs[feature + suffix] = (x - F.lit(float(mean))) / F.lit(float(scale))
    return df.withColumns(exprs)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def all_present(cols: Sequence[str]):
    """Predicate: every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def mean_vectors(df: DataFrame, keys: list[str], vec_col: str, dims: int) -> DataFrame:
    """``keys``, ``rows`` and the element-wise mean of ``vec_col`` per key; reduced before the shuffle."""
    means = F.array(*(F.avg(F.col(vec_col)[i]) for i in range(dims)))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), means.alias(vec_col))
