"""Laws: results do not depend on partitioning or row order, and merges are idempotent."""

from pyspark.sql import functions as F

from hourcast.operators import features, market, merge
from hourcast.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_features_ignore_partitioning(spark, sf001):
    rows = Tables(spark, sf001).market_rows
    base = features.feature_history(market.hourly_bars(merge.upsert_market(rows)))
    shuffled = rows.repartition(11, F.rand(7)).sortWithinPartitions(F.col("seq").desc())
    other = features.feature_history(market.hourly_bars(merge.upsert_market(shuffled)))
    assert _same(base, other)


def test_news_dedupe_and_prediction_merge_ignore_order(spark, sf001):
    t = Tables(spark, sf001)
    news = t.news_log
    assert _same(merge.dedupe_news(news), merge.dedupe_news(news.repartition(5, F.rand(3))))
    preds = merge.upsert_predictions(t.forecasts)
    again = merge.upsert_predictions(preds.unionByName(t.forecasts.limit(300)))
    assert _same(preds, again)
    assert _same(preds, merge.upsert_predictions(t.forecasts.repartition(9, F.rand(1))))
