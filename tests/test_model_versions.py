"""Daily model versions: equal to full fits, however many runs added them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions import utc_date
from hourcast.operators import features
from hourcast.operators import model as mdl
from hourcast.plans import model, model_versions
from hourcast.plans.common import bars, tables
from hourcast.plans.store import Store
from hourcast.schemas import MODEL_FEATURES
from hourcast.sources.models import load_model
from hourcast.sources.sinks import replace_dated


def numbers(version):
    return [*version["means"], *version["scales"], *version["weights"], version["intercept"]]


def test_versions_equal_full_fits_in_one_run_or_many(spark, sf001, scratch):
    hourly = bars(tables(spark, sf001))
    once, often = Store(f"{scratch}/once"), Store(f"{scratch}/often")
    stored = replace_dated(hourly, once.path("hourly_bars"))
    replace_dated(stored, often.path("hourly_bars"))
    want = {r["day"]: r for r in model_versions.refresh_model_job(spark, once).collect()}
    days = sorted(r["d"] for r in stored.select(utc_date("ts_utc").alias("d")).distinct().collect())
    for until in (days[0], days[20], days[20], days[21], None):
        got = model_versions.refresh_model_job(spark, often, until)
        if until == days[21]:
            # Former days are not read again: they could not be.
            for day in days[:20]:
                with open(f"{often.path('hourly_bars')}/date={day}/part-broken.parquet", "w") as file:
                    file.write("not a table")
    got = {r["day"]: r for r in got.collect()}
    assert got.keys() == want.keys() and set(days[20:]) <= got.keys() <= set(days)
    for day, version in got.items():
        assert numbers(version) == pytest.approx(numbers(want[day]), rel=1e-6)
        assert version["test_metrics"] == want[day]["test_metrics"]
    for day in (days[30], days[-1]):
        known = stored.where(utc_date("ts_utc") <= F.lit(day))
        fit = mdl.fit_split(mdl.split_train_test(model.training_rows(features.feature_history(known))))
        version = load_model(spark.read.parquet(often.path("model_versions")), f"hourly_ridge_{day}")
        assert numbers(version) == pytest.approx([*fit.scaler.means, *fit.scaler.scales, *fit.ridge.weights, fit.ridge.intercept], rel=1e-6)
        assert (version["test_metrics"]["n_train"], version["test_metrics"]["n_test"]) == (fit.n_train, fit.n_test)


def test_terms_of_the_last_version_equal_the_fitted_model(spark, sf001):
    rows = model_versions.refresh_model(spark, sf001)
    last = rows.agg(F.max("day")).first()[0]
    got = {r["term"]: (r["mean"], r["scale"], r["weight"]) for r in rows.where(F.col("day") == F.lit(last)).collect()}
    want = {r["term"]: (r["mean"], r["scale"], r["weight"]) for r in model.fit_ridge(spark, sf001).collect()}
    assert list(got) == [*MODEL_FEATURES, "intercept"] and got.keys() == want.keys()
    for term in want:
        assert [x or 0 for x in got[term]] == pytest.approx([x or 0 for x in want[term]], rel=1e-6)
    assert rows.groupBy("day").count().where("count <> 6").count() == 0


def test_too_few_rows_give_no_version(spark, scratch):
    hours = [(dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), "A", 1.0 + h % 5, None, None, h) for h in range(60)]
    hourly = spark.createDataFrame(hours, "ts_utc timestamp, crypto string, price_usd double, mktcap_usd double, volume_24h_usd double, seq long")
    store = Store(f"{scratch}/store")
    replace_dated(hourly, store.path("hourly_bars"))
    assert model_versions.refresh_model_job(spark, store).count() == 0
    assert model_versions.refresh_model_job(spark, store).count() == 0
