"""Per-target next-minute speed-class models: fit, score, evaluate, publish, load.

Each target gets a multinomial logistic model over 11 classes without intercept
or penalty. Fitting runs per target in ``applyInPandas`` (a target's training
set is bounded by the training window, e.g. at most 355 rows for 6 hours);
scoring is a JVM-side dot product against the coefficient table, so models of
any number of targets are applied in one distributed pass.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from roadflow.operators.features import NUM_CLASSES
from roadflow.sinks.tables import path_exists, replace_partitions

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship the per-target fit to Python workers by value, so executors need not
    # have this package installed.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

MODEL_SCHEMA = StructType(
    [
        StructField("num_classes", IntegerType()),
        StructField("num_features", IntegerType()),
        StructField("coefficients", ArrayType(DoubleType())),
    ]
)


def _probabilities(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Probability of each class (rows) for each vector of ``x`` (columns), and the negative log-likelihood of ``y``."""
    z = w @ x.T
    z -= z.max(axis=0)
    p = np.exp(z)
    total = p.sum(axis=0)
    return p / total, float((np.log(total) - z[y, np.arange(len(y))]).sum())


def _nll(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    return _probabilities(w, x, y)[1]


def _zero_sum_basis(classes: int) -> np.ndarray:
    """Orthonormal columns that span the vectors of length ``classes`` with sum zero."""
    basis = np.triu(np.ones((classes, classes - 1)))
    basis[np.arange(1, classes), np.arange(classes - 1)] = -np.arange(1, classes)
    return basis / np.linalg.norm(basis, axis=0)


def _symmetric(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns of a symmetric matrix's upper triangle, and for each cell its place in that triangle."""
    rows, cols = np.triu_indices(size)
    place = np.zeros((size, size), dtype=int)
    place[rows, cols] = place[cols, rows] = np.arange(len(rows))
    return rows, cols, place


def fit_multinomial(x: np.ndarray, y: np.ndarray, classes: int = NUM_CLASSES, max_iter: int = 100, tol: float = 1e-9) -> np.ndarray:
    """Maximum-likelihood multinomial logistic coefficients (classes x features), no intercept.

    Newton steps with a backtracking line search on the unpenalised likelihood,
    starting from zero, so the result is never worse than all-zero coefficients.
    A tiny ridge is used only to solve for the step direction.

    Adding the same vector to all classes changes no probability, so steps sum to zero over the classes and are
    solved for in one dimension less. The Hessian is symmetric in classes and in features: only one of each
    two equal products is computed, those of the features once for all steps.
    """
    n, d = x.shape
    basis = _zero_sum_basis(classes)
    m = classes - 1
    a, b, class_place = _symmetric(m)
    i, j, feature_place = _symmetric(d)
    pairs = np.ascontiguousarray((basis[:, a] * basis[:, b]).T)
    products = x[:, i] * x[:, j]
    squares = x * x
    cells = (class_place[:, None, :, None] * len(i) + feature_place[None, :, None, :]).reshape(m * d, m * d)
    diagonal = np.arange(m * d)
    rows = np.arange(n)

    w = np.zeros((classes, d))
    p, f = _probabilities(w, x, y)
    for _ in range(max_iter):
        residual = p.copy()
        residual[y, rows] -= 1.0
        grad = residual @ x
        if np.abs(grad).max() < 1e-7:
            break
        # sum_n (diag(p_n) - p_n p_n^T) (x) x_n x_n^T, seen in the basis.
        u = basis.T @ p
        h = ((pairs @ p - u[a] * u[b]) @ products).take(cells)
        h[diagonal, diagonal] += 1e-8 * max(1.0, ((p - p * p) @ squares).max())
        try:
            step = basis @ np.linalg.solve(h, (basis.T @ grad).reshape(-1)).reshape(m, d)
        except np.linalg.LinAlgError:
            step = grad
        t = 1.0
        while t > 1e-10:
            cand = w - t * step
            pc, fc = _probabilities(cand, x, y)
            if np.isfinite(fc) and fc <= f:
                break
            t *= 0.5
        else:
            break
        improved = f - fc
        w, p, f = cand, pc, fc
        if improved <= tol * max(1.0, abs(f)):
            break
    return w


def fit_models(train: DataFrame, *runs: str) -> DataFrame:
    """One model per target with at least one training row: (target_id, num_classes, num_features, coefficients).

    ``runs`` names further key columns, such as the time of a training run: each of their values gets its own model.
    """
    keys = ["target_id", *runs]
    rows = train.select(*keys, "features", "label")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["features"].tolist(), dtype=float)
        y = pdf["label"].to_numpy().astype(int)
        # Rounding follows the order of the rows, which a shuffle doesn't keep.
        order = np.lexsort((*x.T, y))
        w = fit_multinomial(x[order], y[order])
        model = pd.DataFrame({"num_classes": [NUM_CLASSES], "num_features": [x.shape[1]], "coefficients": [w.reshape(-1).tolist()]})
        return pd.concat([pdf[keys].head(1).reset_index(drop=True), model], axis=1)

    return rows.groupBy(*keys).applyInPandas(fit, StructType(rows.select(*keys).schema.fields + MODEL_SCHEMA.fields))


def predicted_class(coefficients: F.Column, features: F.Column, num_features: F.Column) -> F.Column:
    """Class of highest score (the smallest on ties); null when the vector does not fit the model."""
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_CLASSES - 1)),
        lambda c: F.aggregate(
            F.sequence(F.lit(0), num_features - 1),
            F.lit(0.0),
            lambda acc, j: acc + F.element_at(coefficients, c * num_features + j + 1) * F.element_at(features, j + 1),
        ),
    )
    # Named by a function of its own, the scores are computed once and not for each of their two uses.
    best = F.get(F.transform(F.array(scores), lambda s: (F.array_position(s, F.array_max(s)) - 1).cast("int")), 0)
    return F.when(F.size(features) == num_features, best)


def score(rows: DataFrame, models: DataFrame, *runs: str) -> DataFrame:
    """Rows with ``prediction``, joined to their target's model (rows of targets without a model are dropped)."""
    m = models.select("target_id", *runs, "num_features", "coefficients")
    joined = rows.join(m, ["target_id", *runs])
    return joined.withColumn("prediction", predicted_class(F.col("coefficients"), F.col("features"), F.col("num_features")))


def evaluate(test: DataFrame, models: DataFrame, *runs: str) -> DataFrame:
    """Hold-out accuracy per target (and training run): (target_id, test_rows, accuracy)."""
    scored = score(test, models, *runs)
    hit = (F.col("prediction").cast("double") == F.col("label")).cast("double")
    return scored.groupBy("target_id", *runs).agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def publish_gate(accuracy: F.Column, threshold: float) -> F.Column:
    """True exactly when accuracy is strictly above ``threshold``; a null accuracy never publishes."""
    return F.coalesce(accuracy > F.lit(threshold), F.lit(False))


def current_models(registry: DataFrame) -> DataFrame:
    """Each target's newest registry entry; equal times go to the greatest path."""
    order = F.struct("trained_at", "path")
    entry = F.struct("trained_at", "accuracy", "path", "camera_order")
    best = registry.groupBy("target_id").agg(F.max_by(entry, order).alias("e"))
    return best.select("target_id", "e.trained_at", "e.accuracy", "e.path", "e.camera_order")


def models_in_force(registry: DataFrame, times: DataFrame, time_col: str = "minute") -> DataFrame:
    """For each row of ``times`` (target_id, a time), the registry entry that was the newest at that time.

    An as-of join: entries and times are put in one order per target, and each time takes the last entry
    up to it; an entry of the same second counts, and equal times go to the greatest path. Entry columns
    are null before a target's first entry.
    """
    entry = ["trained_at", "accuracy", "path", "camera_order"]
    entries = registry.select("target_id", F.col("trained_at").alias("_at"), F.col("path").alias("_path"), F.struct(*entry).alias("_entry"))
    wanted = times.select("target_id", F.col(time_col).alias("_at"), F.lit(None).cast("string").alias("_path"), F.lit(None).cast(entries.schema["_entry"].dataType).alias("_entry"), F.struct(*times.columns).alias("_row"))
    both = entries.unionByName(wanted, allowMissingColumns=True)
    upto = Window.partitionBy("target_id").orderBy("_at", F.col("_path").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_entry", F.last("_entry", ignorenulls=True).over(upto)).where(F.col("_row").isNotNull())
    return found.select("_row.*", *(F.col(f"_entry.{c}").alias(c) for c in entry))


STORED_MODEL_SCHEMA = StructType(
    [StructField("target_id", StringType())]
    + MODEL_SCHEMA.fields
    + [StructField("path", StringType()), StructField("trained", StringType())]
)

_STAMP = "yyyyMMddHHmmss"


def saved_path(root: str) -> F.Column:
    """Where the model of ``target_id`` and ``trained_at`` lies: the folder of its training run, '#', and the target."""
    return F.concat(F.lit(f"{root.rstrip('/')}/trained="), F.date_format("trained_at", _STAMP), F.lit("#"), F.col("target_id"))


def save_models(models: DataFrame, root: str) -> None:
    """Save models (target_id, trained_at, coefficients) in the table at ``root``, one folder for each training time.

    A target's model of the same second is replaced only together with all others of that second.
    """
    rows = models.withColumn("path", saved_path(root)).withColumn("trained", F.date_format("trained_at", _STAMP))
    replace_partitions(rows.select(*STORED_MODEL_SCHEMA.names).repartition("trained"), root, ["trained"])


def load_models(spark: SparkSession, root: str, entries: DataFrame) -> DataFrame:
    """The models of registry ``entries`` (path) that are in the table at ``root``: (path, num_features, coefficients).

    The tables are joined on the path, and on the training time in it, so that Spark can leave out the folders
    of other trainings. Missing and damaged models have no row.
    """
    wanted = entries.select("path", F.regexp_extract("path", r"/trained=([0-9]+)#", 1).alias("trained")).distinct()
    if not path_exists(spark, root):
        return spark.createDataFrame([], STORED_MODEL_SCHEMA).select("path", "num_features", "coefficients")
    reader = spark.read.schema(STORED_MODEL_SCHEMA).option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    return reader.parquet(root).join(wanted, ["trained", "path"]).select("path", "num_features", "coefficients")
