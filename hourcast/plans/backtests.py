"""Jobs that judge forecast models on history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null
from hourcast.operators import backtest, features, monitoring
from hourcast.operators import model as mdl
from hourcast.operators.replay import bars_as_of
from hourcast.plans.common import PRICE_INPUTS, feature_table, kept, predictions, tables
from hourcast.plans.features import unified_features
from hourcast.plans.model import training_rows
from hourcast.schemas import MODEL_FEATURES, MODEL_TARGET
from hourcast.sources.models import load_model
from hourcast.sources.payloads import decode_quotes

NEWS_FEATURE = "news_tone"


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every stored model over the whole price history, and the features it lacks."""
    t = tables(spark, data_dir)
    return backtest.compare_models(features.with_forward_label(feature_table(t)), t.model_store)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly forecast errors of a model refitted each week on what was known before it."""
    next_bar = F.lead("ts_utc").over(Window.partitionBy("crypto").orderBy("ts_utc"))
    labelled = features.with_forward_label(feature_table(tables(spark, data_dir))).withColumn("next_ts", next_bar)
    rows = labelled.select("ts_utc", "next_ts", *MODEL_FEATURES, MODEL_TARGET).dropna()
    return backtest.walk_forward(kept(rows, "walk_forward"))


def replay_forecasts(spark: SparkSession, data_dir: str, model_name: str = "ridge_hourly_v1") -> DataFrame:
    """The forecasts each landed quote payload would have led to, from the data landed by then."""
    t = tables(spark, data_dir)
    quotes = decode_quotes(t.quote_payloads, t.symbols)
    priced = quotes.withColumn("crypto", clean_symbol("crypto")).where(nan_to_null("price_usd").isNotNull())
    runs = priced.select(F.col("seq").alias("run"), "crypto", "ts_utc")
    bars = bars_as_of(t.market_rows.select(*PRICE_INPUTS).union(quotes.select(*PRICE_INPUTS)), runs)
    # Each run has its own series per asset, so the pair takes the asset's place in the feature windows.
    series = bars.select(F.struct("run", "crypto").alias("crypto"), "ts_utc", "price_usd")
    newest = F.max("ts_utc").over(Window.partitionBy("crypto"))
    latest = features.feature_history(series).withColumn("newest", newest).where("ts_utc = newest").drop("newest")
    return mdl.score_model(latest, load_model(t.model_store, model_name)).select(
        F.col("crypto.run").alias("seq"), F.col("crypto.crypto").alias("crypto"), "ts_utc", "yhat", "yhat_type", "model_name"
    )


def sentiment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors of the pooled ridge model with and without news tone as a feature."""
    labelled = features.with_forward_label(unified_features(spark, data_dir))
    rows = labelled.select(
        "crypto", "ts_utc", *MODEL_FEATURES, MODEL_TARGET, F.coalesce(NEWS_FEATURE, F.lit(0.0)).alias(NEWS_FEATURE)
    ).dropna(subset=[*MODEL_FEATURES, MODEL_TARGET])
    split = kept(mdl.split_train_test(rows), "sentiment_value")
    results = []
    for name, inputs in (("market", MODEL_FEATURES), ("market_news", [*MODEL_FEATURES, NEWS_FEATURE])):
        fit = mdl.fit_split(split, inputs)
        mdl.check_enough(fit.n_rows)
        weight = dict(zip(inputs, fit.ridge.weights)).get(NEWS_FEATURE)
        metrics = mdl.holdout_metrics(split.where("is_test"), fit.scaler, fit.ridge, fit.n_train)
        results.append(
            metrics.select(
                F.lit(name).alias("model"),
                "mae",
                "rmse",
                "r2",
                "hit_rate",
                F.lit(weight).cast("double").alias("news_weight"),
                "n_train",
                "n_test",
            )
        )
    return results[0].union(results[1])


def asset_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors of a model per asset beside those of the shared model."""
    split = mdl.split_train_test(training_rows(feature_table(tables(spark, data_dir))))
    return backtest.asset_models(split, mdl.fit_split(split))


def trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following each stored model's forecasts would have earned after fees."""
    t = tables(spark, data_dir)
    return backtest.trading_backtest(predictions(t), features.with_forward_label(feature_table(t)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's features lie from the data that each stored model was trained on."""
    t = tables(spark, data_dir)
    return monitoring.feature_drift(feature_table(t), t.model_store)


def news_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average returns before and after news of each tone, per asset."""
    t = tables(spark, data_dir)
    return monitoring.news_impact(kept(feature_table(t), "news_impact"), t.news_log)


def check_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved after news with each title word, beside the word's valence in the tone word list."""
    t = tables(spark, data_dir)
    return monitoring.word_returns(features.with_forward_label(feature_table(t)), t.news_log, t.lexicon)
