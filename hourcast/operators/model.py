"""The pooled next-hour ridge model: training rows, split, scaling, fit, metrics, scoring.

Fitting is a distributed aggregation of sufficient statistics: one pass gives
the row count, feature sums, the Gram matrix and the feature-target products,
so only a few dozen numbers reach the driver, where the small (features x
features) ridge system is solved exactly. Scoring compiles the stored weights
into one column expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import direction_hit, finite_or_zero, iso_utc_text
from hourcast.schemas import MODEL_FEATURES, MODEL_TARGET

log = logging.getLogger(__name__)

MIN_TRAINING_ROWS = 60
SPLIT_SEED = 42
TEST_PERCENT = 20


class TooFewRows(ValueError):
    """The training set is below the minimum size."""


class MissingFeatures(ValueError):
    """A model names feature columns that the table lacks."""


def complete_rows(labelled: DataFrame) -> DataFrame:
    """The rows that have all five features and the next-bar label, pooled over assets."""
    cols = ["ts_utc", "crypto", *MODEL_FEATURES, MODEL_TARGET]
    return labelled.select(*cols).dropna(subset=[*MODEL_FEATURES, MODEL_TARGET])


def check_enough(n: int, min_rows: int = MIN_TRAINING_ROWS) -> None:
    """Raise :class:`TooFewRows` for a training set of fewer than ``min_rows`` rows."""
    if n < min_rows:
        raise TooFewRows(f"training set has {n} rows, at least {min_rows} are needed")


def test_flag(seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> F.Column:
    """Deterministic split: MD5 of 'seed|CRYPTO|yyyy-MM-ddTHH:mm:ssZ', first 8 hex digits mod 100."""
    key = F.concat(F.lit(f"{seed}|"), F.col("crypto"), F.lit("|"), iso_utc_text("ts_utc"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(100)) < test_percent


def split_train_test(rows: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add ``is_test``; the assignment depends only on the row's key."""
    return rows.withColumn("is_test", test_flag(seed, test_percent))


@dataclass
class Scaler:
    features: list[str]
    means: list[float]
    scales: list[float]

    def z(self, j: int) -> F.Column:
        return (F.col(self.features[j]) - F.lit(self.means[j])) / F.lit(self.scales[j])


def fit_scaler(train: DataFrame, features: list[str] = MODEL_FEATURES) -> Scaler:
    """Mean and population deviation of each feature; a zero deviation becomes 1."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m_{c}"]) for c in features]
    scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] not in (None, 0.0) else 1.0 for c in features]
    return Scaler(list(features), means, scales)


def scaler_table(spark, scaler: Scaler) -> DataFrame:
    rows = [(f, i, scaler.means[i], scaler.scales[i]) for i, f in enumerate(scaler.features)]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


@dataclass
class Ridge:
    intercept: float
    weights: list[float]


def fit_ridge(train: DataFrame, scaler: Scaler, target: str = MODEL_TARGET, alpha: float = 1.0) -> Ridge:
    """Exact minimiser of sum((y - b - w.z)^2) + alpha * |w|^2 with an unpenalised intercept."""
    k = len(scaler.features)
    z = [scaler.z(j) for j in range(k)]
    y = F.col(target)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(z[j]).alias(f"sz{j}") for j in range(k)]
    aggs += [F.sum(z[j] * y).alias(f"szy{j}") for j in range(k)]
    aggs += [F.sum(z[i] * z[j]).alias(f"szz{i}_{j}") for i in range(k) for j in range(i, k)]
    r = train.agg(*aggs).first()
    n = float(r["n"])
    sz = np.array([r[f"sz{j}"] for j in range(k)], dtype=float)
    szy = np.array([r[f"szy{j}"] for j in range(k)], dtype=float)
    szz = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            szz[i, j] = szz[j, i] = r[f"szz{i}_{j}"]
    zbar, ybar = sz / n, float(r["sy"]) / n
    gram = szz - n * np.outer(zbar, zbar) + alpha * np.eye(k)
    rhs = szy - n * zbar * ybar
    w = np.linalg.solve(gram, rhs)
    b = ybar - float(zbar @ w)
    return Ridge(float(b), [float(x) for x in w])


@dataclass
class Fit:
    scaler: Scaler
    ridge: Ridge
    n_rows: int
    n_train: int
    n_test: int


@dataclass
class Moments:
    """Row count, means and summed products of deviations of some columns; parts of a table add up."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        apart = other.means - self.means
        return Moments(
            n,
            self.means + apart * (other.n / n),
            self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n),
        )


def moment_columns(columns: list[str], rows: F.Column | None = None) -> list[F.Column]:
    """Aggregates that :func:`read_moments` turns into :class:`Moments`, over ``rows`` only if given.

    Means, population deviations and co-moments come from Spark's numerically
    stable streaming aggregates.
    """

    def of(c):
        return F.col(c) if rows is None else F.when(rows, F.col(c))

    k = len(columns)
    count = F.count(F.lit(1)) if rows is None else F.count_if(rows)
    return [
        count.alias("n"),
        *[F.avg(of(c)).alias(f"m{j}") for j, c in enumerate(columns)],
        *[F.stddev_pop(of(c)).alias(f"s{j}") for j, c in enumerate(columns)],
        *[F.covar_pop(of(columns[i]), of(columns[j])).alias(f"c{i}_{j}") for i in range(k) for j in range(i + 1, k)],
    ]


def read_moments(row, k: int) -> Moments:
    """The moments of ``k`` columns from one row of :func:`moment_columns`."""
    n = int(row["n"])
    products = np.zeros((k, k))
    for i in range(k):
        products[i, i] = n * float(row[f"s{i}"] or 0.0) ** 2
        for j in range(i + 1, k):
            products[i, j] = products[j, i] = n * float(row[f"c{i}_{j}"] or 0.0)
    return Moments(n, np.array([float(row[f"m{j}"] or 0.0) for j in range(k)]), products)


def fit_moments(moments: Moments, features: list[str], alpha: float = 1.0) -> tuple[Scaler, Ridge]:
    """Scaler and ridge from the moments of ``features`` and, last, the target.

    On standardised features the ridge system is ``(Gram + alpha I) w = z'y``,
    and the intercept is the mean of the target, since they have mean 0.
    """
    k = len(features)
    deviations = np.sqrt(np.diag(moments.products)[:k] / moments.n)
    scales = np.where(deviations == 0.0, 1.0, deviations)
    gram = moments.products[:k, :k] / np.outer(scales, scales)
    w = np.linalg.solve(gram + alpha * np.eye(k), moments.products[:k, k] / scales)
    scaler = Scaler(list(features), moments.means[:k].tolist(), scales.tolist())
    return scaler, Ridge(float(moments.means[k]), w.tolist())


def fit_split(
    rows: DataFrame,
    features: list[str] = MODEL_FEATURES,
    target: str = MODEL_TARGET,
    alpha: float = 1.0,
    test_col: str = "is_test",
) -> Fit:
    """Scaler and ridge fitted on the training rows of ``rows`` in one aggregation pass."""
    columns = [*features, target]
    r = rows.agg(F.count(F.lit(1)).alias("n_rows"), *moment_columns(columns, ~F.col(test_col))).first()
    moments = read_moments(r, len(columns))
    if not moments.n:
        raise TooFewRows("no training rows")
    scaler, ridge = fit_moments(moments, features, alpha)
    return Fit(scaler, ridge, int(r["n_rows"]), moments.n, int(r["n_rows"]) - moments.n)


def ridge_table(spark, scaler: Scaler, ridge: Ridge) -> DataFrame:
    rows = [(f, scaler.means[i], scaler.scales[i], ridge.weights[i]) for i, f in enumerate(scaler.features)]
    rows.append(("intercept", None, None, ridge.intercept))
    return spark.createDataFrame(rows, "term string, mean double, scale double, weight double")


def ridge_prediction(scaler: Scaler, ridge: Ridge) -> F.Column:
    expr = F.lit(ridge.intercept)
    for j, w in enumerate(ridge.weights):
        expr = expr + F.lit(w) * scaler.z(j)
    return expr


def holdout_metrics(test: DataFrame, scaler: Scaler, ridge: Ridge, n_train: int, target: str = MODEL_TARGET) -> DataFrame:
    """MAE, RMSE, R^2 (against the population variance of the test targets) and hit rate on test rows."""
    forecast = ridge_prediction(scaler, ridge)
    resid = F.col(target) - forecast
    m = test.agg(
        F.avg(F.abs(resid)).alias("mae"),
        F.avg(resid * resid).alias("_mse"),
        F.var_pop(target).alias("_var"),
        F.avg(direction_hit(forecast, target).cast("double")).alias("hit_rate"),
        F.count(F.lit(1)).alias("n_test"),
    )
    return m.select(
        "mae",
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
        "hit_rate",
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
    )


def regression_metrics(test: DataFrame, scaler: Scaler, ridge: Ridge, n_train: int, target: str = MODEL_TARGET) -> DataFrame:
    """MAE, RMSE, R^2 and row counts on test rows."""
    return holdout_metrics(test, scaler, ridge, n_train, target).drop("hit_rate")


# ---------------------------------------------------------------- scoring


def model_inputs_report(columns: list[str], features: list[str] | None) -> dict:
    """Missing and extra columns of a table against a model's feature list."""
    if features is None:
        return {"missing": [], "extra": []}
    return {
        "missing": [f for f in features if f not in columns],
        "extra": [c for c in columns if c not in features and c not in ("crypto", "ts_utc")],
    }


def prepare_inputs(table: DataFrame, features: list[str] | None, keys: tuple[str, ...] = ("crypto", "ts_utc")) -> DataFrame:
    """Keys, then the model's feature columns in model order, with null/NaN/inf as 0.

    A null feature list takes all numeric non-key columns in table order. A
    feature the table lacks raises :class:`MissingFeatures`.
    """
    numeric = {"double", "float", "integer", "long", "short", "byte", "decimal"}
    if features is None:
        features = [f.name for f in table.schema.fields if f.name not in keys and f.dataType.typeName() in numeric]
    report = model_inputs_report(table.columns, features)
    if report["extra"]:
        log.info("columns not used by the model: %s", report["extra"])
    if report["missing"]:
        raise MissingFeatures(f"feature table lacks model features {report['missing']}")
    present = [k for k in keys if k in table.columns]
    return table.select(*present, *[finite_or_zero(f).alias(f) for f in features])


def score_expression(model) -> F.Column:
    """intercept + sum_j w_j * (x_j - mean_j) / scale_j over prepared inputs (raw x without a scaler)."""
    feats = list(model["features"] or [])
    weights = list(model["weights"] or [])
    means, scales = model["means"], model["scales"]
    expr = F.lit(float(model["intercept"] or 0.0))
    for j, f in enumerate(feats):
        x = F.col(f)
        if means is not None and scales is not None:
            x = F.try_divide(x - F.lit(float(means[j])), F.lit(float(scales[j])))
        expr = expr + F.lit(float(weights[j])) * x
    return expr


def score_model(features: DataFrame, model) -> DataFrame:
    """Forecast rows ts_utc, crypto, yhat, yhat_type, model_name for every feature row.

    ``model`` is one row of the model table. A missing asset column gives
    UNKNOWN and a missing time column null.
    """
    feats = list(model["features"]) if model["features"] is not None else None
    inputs = prepare_inputs(features, feats)
    if feats is None:
        feats = [c for c in inputs.columns if c not in ("crypto", "ts_utc")]
        model = dict(model.asDict() if hasattr(model, "asDict") else model, features=feats)
    crypto = F.col("crypto") if "crypto" in inputs.columns else F.lit("UNKNOWN")
    ts = F.col("ts_utc") if "ts_utc" in inputs.columns else F.lit(None).cast("timestamp")
    return inputs.select(
        ts.alias("ts_utc"),
        crypto.alias("crypto"),
        score_expression(model).alias("yhat"),
        F.lit(model["target"]).cast("string").alias("yhat_type"),
        F.lit(model["model_name"]).cast("string").alias("model_name"),
    )
