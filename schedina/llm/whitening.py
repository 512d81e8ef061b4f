"""Whitening vectors: turning them so that their components are uncorrelated and equally spread.

The covariance matrix comes from variances alone. The variance of the sum of
two dimensions is the sum of their variances plus twice their covariance, so
Spark adds up one squared value for every dimension and every pair of them, and
the differences give the whole matrix. Vectors are whole numbers here, so the
sums are exact: values are centred on a whole number near the mean before they
are squared, and what is left is taken off in whole numbers too.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import materialised, ship_package

#: whole numbers per unit of a vector's entries, and the largest entry that can be whitened
STEPS, LARGEST = 256, 2.0**32
#: squares of numbers below this add up within 64 bits for a batch of rows
NARROW = 2**20
_EXACT = "decimal(38,0)"


def whole_vectors(vectors: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``x``, the entries as whole numbers (``floor(steps * entry)``), in place of all other columns but ``vec_id``.

    Rows are left out whose vector is null or empty, or holds an entry that is null, not finite or beyond ``LARGEST``.
    """
    entry = lambda c: c.cast("double")
    usable = F.forall(column, lambda c: F.coalesce(F.abs(entry(c)) <= LARGEST, F.lit(False)))  # NaN is above all numbers
    x = F.transform(column, lambda c: F.floor(entry(c) * steps).cast("long"))
    return vectors.where((F.size(column) > 0) & usable).select("vec_id", x.alias("x"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows as a matrix; shorter ones end with zeros."""
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_numpy())
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows])


def _sums(vectors: DataFrame, width: int, terms) -> list[int]:
    """Exact sums over all rows of the lists of whole numbers that ``terms`` gives for a batch."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + terms(_matrix(batch["x"], width)).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"at": np.arange(len(total)), "part": [str(v) for v in total]})

    parts = vectors.select("x").mapInPandas(added, "at int, part string")
    sums = parts.groupBy("at").agg(F.sum(F.col("part").cast(_EXACT)).cast(_EXACT).alias("s"))
    return [int(r.s) for r in sums.orderBy("at").collect()]  # one number for each dimension or pair


class Whitening:
    """Principal directions of ``n`` whole vectors with the sums ``sums``, fitted by :func:`fit`."""

    def __init__(self, n: int, sums: list[int], covariance: np.ndarray, keep: int):
        self.n, self.sums = n, sums
        values, directions = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:keep]
        trace = np.trace(covariance)
        self.values, self.directions = values[order], directions[:, order]
        self.values[self.values <= len(covariance) * np.finfo(float).eps * max(trace, 0)] = 0  # no spread but rounding
        self.explained = self.values / trace if trace > 0 else np.zeros(len(order))

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole vectors; NaN in directions without spread."""
        near = np.array([s // self.n for s in self.sums])
        rest = np.array([float(Fraction(s, self.n) - s // self.n) for s in self.sums])
        spread = np.where(self.values > 0, np.sqrt(self.values), np.nan)
        return ((x - near) - rest) @ self.directions / spread

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of ``n * x`` from the sums; None beyond 64 bits."""
        most = max(float(np.abs(x).max()) * self.n, max(map(abs, self.sums)))
        if most < 2**30 and most * most * 4 * len(self.sums) < 2**62:
            return ((x * self.n - np.array(self.sums)) ** 2).sum(axis=1).tolist()
        exact = ((x.astype(object) * self.n - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [v if v < 2**63 else None for v in exact]


def fit(vectors: DataFrame, keep: int = 4) -> Whitening | None:
    """Learn from the rows' ``x``; null if there are none. Vectors of less than the greatest length end with zeros."""
    ship_package()
    n, width = vectors.agg(F.count("x"), F.max(F.size("x"))).first()
    if not n:
        return None
    sums = _sums(vectors, width, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() >= NARROW else x.sum(axis=0))
    near = np.array([s // n for s in sums])
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def squares(x: np.ndarray) -> np.ndarray:
        y = (x - near).T.copy()
        if np.abs(y).max() >= NARROW:
            y = y.astype(object)
        # dimension i alone, then its sum with each later one
        return np.concatenate([np.append((y[i] ** 2).sum(), ((y[i] + y[i + 1 :]) ** 2).sum(axis=1)) for i in range(width)])

    rest = [s - n * int(m) for s, m in zip(sums, near)]
    about = dict(zip(pairs, _sums(vectors, width, squares)))
    # n times the squared distances from the true mean, of single dimensions and of sums of two
    spread = {(i, j): n * q - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), q in about.items()}
    covariance = np.zeros((width, width))
    for i, j in pairs:
        both = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = float(Fraction(both, 2 * n * n))
    return Whitening(n, sums, covariance, keep)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, deviation, whitened, explained`` for every row and component of ``vectors`` (``vec_id, x``).

    ``component`` counts from 1 by falling variance; ``whitened`` is null in
    directions without spread, ``deviation`` where it takes more than 64 bits.
    """
    width, components = len(model.sums), len(model.values)
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"], width)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].repeat(components),
                    "component": np.tile(np.arange(1, components + 1), len(batch)),
                    "deviation": pd.array(model.deviation(x), "Int64").repeat(components),
                    "whitened": model.project(x).ravel(),
                    "explained": np.tile(model.explained, len(batch)),
                })

    found = vectors.mapInPandas(projected, f"vec_id {id_type}, component int, deviation long, whitened double, explained double")
    return found.withColumn("whitened", F.nanvl("whitened", F.lit(None).cast("double")))


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity, measured on all of them."""
    width, seen = len(model.sums), model.values > 0

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                w = model.project(_matrix(batch["x"], width))[:, seen]
                yield pd.DataFrame({"at": np.arange(w.shape[1] ** 2), "part": (w.T @ w).ravel()})

    if not seen.any():
        return None
    sums = vectors.select("x").mapInPandas(products, "at int, part double").groupBy("at").agg(F.sum("part").alias("s")).orderBy("at").collect()
    size = int(seen.sum())
    return float(np.abs(np.array([r.s for r in sums]).reshape(size, size) / model.n - np.eye(size)).max())


def whitened_vectors(vectors: DataFrame, keep: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row of ``vectors``.

    The directions are learned from each distinct vector once, so copies don't
    weigh. Repeated rows stay, extra columns are ignored, and a table without
    usable vectors gives no rows. ``identity_error`` is null if nothing is spread.
    """
    rows = whole_vectors(vectors)
    distinct = materialised(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, keep)
    if model is None:
        empty = "cast(null as int) component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        return rows.selectExpr("vec_id", *empty).limit(0)
    found = whiten(rows, model)
    error = F.lit(identity_error(distinct, model)).cast("double").alias("identity_error")
    return found.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))
