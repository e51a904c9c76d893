"""The model table: weights, scaler moments, feature order and test metrics, one row per model.

A model is plain data, so it is stored as a Parquet table rather than a
serialized object; list columns keep their order, which keeps features,
means, scales and weights aligned by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.conform import conform_schema
from hourcast.schemas import MODEL, MODEL_TARGET
from hourcast.sources.tables import collect_small

DEFAULT_MODEL_NAME = "model"


def with_model_defaults(models: DataFrame) -> DataFrame:
    """Model rows with the defaults applied: a null name reads as 'model', a null target as return_1h_ahead."""
    m = conform_schema(models, MODEL)
    return m.withColumns(
        {
            "model_name": F.coalesce("model_name", F.lit(DEFAULT_MODEL_NAME)),
            "target": F.coalesce("target", F.lit(MODEL_TARGET)),
        }
    )


def save_models(models: DataFrame, path: str) -> None:
    """Write model rows to the model table at ``path`` (replacing it)."""
    conform_schema(models, MODEL).write.mode("overwrite").parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return with_model_defaults(spark.read.parquet(path))


def load_model(models: DataFrame, name: str) -> Row:
    """The one model row named ``name`` (the model table is small and keyed by name)."""
    rows = collect_small(with_model_defaults(models).where(F.col("model_name") == name), 1, f"model {name}")
    if not rows:
        raise KeyError(f"no model named {name!r}")
    return rows[0]
