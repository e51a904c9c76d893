"""Hourly bars as earlier job runs saw them, from the rows that had landed by then.

A price counts from its landing until the next one for the same observation time. Only
a later null ends it without a successor, so all other prices form a running maximum over
landing order, which one window per hour looks up for every run at once. The few
prices that were withdrawn later are matched by the interval in which they counted.

A run needs only the last bars of each of its assets. It therefore asks for the newest
hours that ever had a price. Where late landings leave a run with too few bars, it asks
again for twice as many hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import clean_symbol, nan_to_null, utc_hour
from hourcast.operators.features import LONGEST_FRAME
from hourcast.session import new_run_dir

FIRST_HOURS = 32


def price_intervals(landed: DataFrame) -> DataFrame:
    """The prices of ``crypto, ts_utc, observed, run, price_usd`` with ``until``, the landing that withdrew them.

    ``ts_utc`` is the hour of the time ``observed``. ``until`` is null for prices that stand
    or that another price replaced.
    """
    later = Window.partitionBy("crypto", "ts_utc", "observed").orderBy("run").rowsBetween(1, Window.unboundedFollowing)
    withdrawn = F.min(F.when(F.col("price_usd").isNull(), F.col("run"))).over(later)
    return landed.withColumn("until", withdrawn).where("price_usd IS NOT NULL")


def prices_as_of(intervals: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's price of an hour, as known at its run; requests without one are left out.

    ``requests`` has ``run, crypto, place, ts_utc``. Of the times observed within the hour, the last counts.
    """
    price = F.struct("observed", F.col("run").alias("landed"), "price_usd").alias("price")
    standing = intervals.where("until IS NULL").select("crypto", "ts_utc", "run", price)
    landed_before = Window.partitionBy("crypto", "ts_utc").orderBy("run").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lasting = (
        standing.unionByName(requests, allowMissingColumns=True)
        .withColumn("price", F.max("price").over(landed_before))
        .where("place IS NOT NULL")
    )
    withdrawn = intervals.where("until IS NOT NULL").select("crypto", "ts_utc", "until", price)
    brief = requests.join(withdrawn, ["crypto", "ts_utc"]).where("price.landed <= run AND run < until").drop("until")
    best = lasting.unionByName(brief).groupBy("run", "crypto", "place", "ts_utc").agg(F.max("price").alias("price"))
    return best.where("price IS NOT NULL").select("run", "crypto", "place", "ts_utc", "price.price_usd")


def newest_hours(asking: DataFrame, hours: DataFrame, depth: int) -> DataFrame:
    """``run, crypto, place, ts_utc``: the ``depth`` priced hours up to each run's ``last`` place.

    The hours are joined in blocks of ``depth`` places, of which a run needs two. Their table grows with
    history but is small on disk, so without the hint Spark may collect it on the driver to broadcast it.
    """
    blocks = hours.groupBy("crypto", F.floor(F.col("place") / depth).alias("block")).agg(
        F.collect_list(F.struct("place", "ts_utc")).alias("hours")
    )
    block = F.floor(F.col("last") / depth)
    asked = asking.select("run", "crypto", "last", F.explode(F.array(block - 1, block)).alias("block"))
    found = asked.join(blocks.hint("merge"), ["crypto", "block"]).select("run", "crypto", "last", F.inline("hours"))
    return found.where(F.col("place").between(F.col("last") - depth + 1, F.col("last"))).drop("last")


def bars_as_of(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The last bars of each run's assets up to the run's hour: ``run, crypto, ts_utc, price_usd``.

    ``rows`` are all landed market rows. ``runs`` has ``run``, a landing number,
    and ``crypto, ts_utc``, an asset and the hour for which the run itself landed
    a price. A run knows the rows with a ``seq`` up to its own. At least
    ``LONGEST_FRAME`` bars are returned where the run knew as many.
    """
    landed = rows.select(
        clean_symbol("crypto").alias("crypto"),
        utc_hour("ts_utc").alias("ts_utc"),
        F.unix_micros("ts_utc").alias("observed"),
        F.col("seq").alias("run"),
        nan_to_null("price_usd").alias("price_usd"),
    ).where("crypto IS NOT NULL AND ts_utc IS NOT NULL")
    by_hour = Window.partitionBy("crypto").orderBy("ts_utc")
    folder = new_run_dir(rows.sparkSession, "bars_as_of")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    intervals = kept(price_intervals(landed), "intervals")
    priced = intervals.select("crypto", "ts_utc").distinct()
    hours = kept(priced.withColumn("place", F.row_number().over(by_hour)), "hours")
    asking = runs.join(hours.hint("merge"), ["crypto", "ts_utc"]).select("run", "crypto", F.col("place").alias("last"))
    depth, complete = FIRST_HOURS, []
    while True:
        answered = prices_as_of(intervals, newest_hours(asking, hours, depth))
        known = F.count(F.lit(1)).over(Window.partitionBy("run", "crypto"))
        last = F.max("place").over(Window.partitionBy("run", "crypto"))
        bars = kept(answered.select("*", known.alias("known"), last.alias("last")), f"bars-{depth}")
        short = (F.col("known") < LONGEST_FRAME) & (F.col("last") > depth)
        complete.append(bars.where(~short).select("run", "crypto", "ts_utc", "price_usd"))
        asking = bars.where(short & (F.col("place") == F.col("last"))).select("run", "crypto", "last")
        if asking.isEmpty():
            break
        depth *= 2
    result = complete[0]
    for part in complete[1:]:
        result = result.union(part)
    return result
