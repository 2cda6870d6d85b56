"""Apps seen from both logs: how much they are used, what they earn, and what sells together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.aggregate import total
from keyflow.operators.pairs import pairs_within
from keyflow.plans.purchases import VALID_PURCHASE_ROWS_SQL, valid_purchases
from keyflow.session import materialize, ship_code
from keyflow.sources.tables import read_table

MIN_SHARED_DEVICES = 3
LEADERBOARD_RANKS = 10
RECOMMENDED_APPS = 10
#: Pairs of a device and an app, and pairs of alike apps, that one task scores.
DEVICE_PAIRS, LIKENESS_PAIRS = 200_000, 2_000_000
DAY_MS = 86_400_000

# Per key and UTC day: total and count as known from each date on which events of that day arrived.
DAILY_TOTALS_AS_KNOWN_SQL = f"""
SELECT key, day, known_from, lead(known_from) OVER dates AS known_until,
       CAST(sum(coalesce(sum(value), 0)) OVER dates AS BIGINT) AS total, CAST(sum(count(*)) OVER dates AS BIGINT) AS n
FROM (SELECT key, value, CAST(epoch_ms(event_ms) AS DATE) AS day, CAST(epoch_ms(arrival_ms) AS DATE) AS known_from
      FROM (SELECT DISTINCT * FROM key_events) WHERE event_ms IS NOT NULL)
GROUP BY key, day, known_from WINDOW dates AS (PARTITION BY key, day ORDER BY known_from)
"""

# Per app: distinct events and their values beside purchases, buyers and net revenue.
APP_USAGE_AND_REVENUE_SQL = f"""
WITH usage AS (
  SELECT key AS app, count(*) AS n, sum(value) AS v
  FROM (SELECT DISTINCT event_id, key, value FROM key_events WHERE key IS NOT NULL) GROUP BY key),
sales AS (
  SELECT app, count(*) AS n, count(DISTINCT device) AS buyers, sum(amount) AS net FROM {VALID_PURCHASE_ROWS_SQL} GROUP BY app)
SELECT coalesce(usage.app, sales.app) AS app, coalesce(usage.n, 0) AS n_events, CAST(coalesce(v, 0) AS BIGINT) AS total_value,
       coalesce(sales.n, 0) AS n_purchases, coalesce(buyers, 0) AS n_buyers, CAST(coalesce(net, 0) AS BIGINT) AS net_amount
FROM usage FULL JOIN sales ON usage.app = sales.app
"""

# Pairs of apps on at least three common devices, with their lift.
APPS_BOUGHT_TOGETHER_SQL = f"""
WITH pairs AS (SELECT DISTINCT device, app FROM {VALID_PURCHASE_ROWS_SQL}),
sizes AS (SELECT app, count(*) AS n FROM pairs GROUP BY app),
together AS (
  SELECT a.app AS app_a, b.app AS app_b, count(*) AS n_both
  FROM pairs a JOIN pairs b ON a.device = b.device AND a.app < b.app GROUP BY ALL HAVING count(*) >= 3)
SELECT app_a, app_b, n_both, x.n AS n_a, y.n AS n_b,
       n_both * (SELECT count(DISTINCT device) FROM pairs) / (x.n * y.n) AS lift
FROM together JOIN sizes x ON x.app = app_a JOIN sizes y ON y.app = app_b
"""

# Score of every app that a device lacks: its summed likeness to the apps the device has.
APP_SCORES_SQL = f"""
WITH pairs AS (SELECT DISTINCT device, app FROM {VALID_PURCHASE_ROWS_SQL}),
sizes AS (SELECT app, count(*) AS n FROM pairs GROUP BY app),
likeness AS (
  SELECT a.app, b.app AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM pairs a JOIN pairs b ON a.device = b.device AND a.app <> b.app
  JOIN sizes x ON x.app = a.app JOIN sizes y ON y.app = b.app GROUP BY a.app, b.app)
SELECT device AS dev_id, other AS app, sum(likeness) AS score
FROM pairs JOIN likeness USING (app) WHERE (device, other) NOT IN (SELECT (device, app) FROM pairs) GROUP BY ALL
"""

# Each day's keys with the ten largest totals, and their rank the day before.
DAILY_TOP_KEYS_SQL = """
WITH totals AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, key, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
  FROM (SELECT DISTINCT event_id, key, value, event_ms FROM key_events WHERE key IS NOT NULL AND event_ms IS NOT NULL)
  GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY total DESC) AS INTEGER) AS rank FROM totals)
SELECT r.day, r.key, r.total, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.day = r.day - 1 AND p.key = r.key WHERE r.rank <= 10
"""


def app_usage_and_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app on either side: events and their values, purchases, distinct buyers and net revenue.

    A repeated delivery of an event counts once; a side without the app gives 0.
    """
    usage = (read_table(spark, base_dir, "key_events").where(F.col("key").isNotNull())
             .select("event_id", F.col("key").alias("app"), "value").dropDuplicates(["event_id"])
             .groupBy("app").agg(F.count("*").alias("n_events"), total(F.col("value")).alias("total_value")))
    sales = (valid_purchases(spark, base_dir)
             .groupBy("app", "device").agg(F.count("*").alias("n"), total(F.col("amount")).alias("amount"))
             .groupBy("app").agg(F.sum("n").alias("n_purchases"), F.count("*").alias("n_buyers"),
                                 F.sum("amount").alias("net_amount")))
    return usage.join(sales, "app", "full").na.fill(0)


def apps_bought_together(spark: SparkSession, base_dir: str, minimum: int = MIN_SHARED_DEVICES) -> DataFrame:
    """Pairs of apps that at least ``minimum`` devices both have, and how much more often than by chance.

    Apps on fewer devices than that are left out before devices' apps are paired,
    and a device with very many apps is paired in several tasks.
    """
    owned = materialize(valid_purchases(spark, base_dir).select("device", "app").distinct())
    devices = owned.select("device").distinct().count()
    sizes = owned.groupBy("app").agg(F.count("*").alias("n")).where(F.col("n") >= minimum)
    both = count_shared_devices(owned.join(sizes, "app", "left_semi"), sizes).where(F.col("n_both") >= minimum)
    lift = F.col("n_both") * F.lit(devices) / (F.col("n_a") * F.col("n_b"))
    return both.select("app_a", "app_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def count_shared_devices(owned: DataFrame, sizes: DataFrame) -> DataFrame:
    """(app_a, app_b, n_both, n_a, n_b) for every two apps that a device has, app_a being the smaller."""
    both = (pairs_within(owned, "device", "app").groupBy(F.col("first").alias("app_a"), F.col("second").alias("app_b"))
            .agg(F.count("*").alias("n_both")))
    size = lambda s: sizes.select(F.col("app").alias(f"app_{s}"), F.col("n").alias(f"n_{s}"))
    return both.join(size("a"), "app_a").join(size("b"), "app_b")


def score_apps(owned: DataFrame, count: int, device_pairs: int = DEVICE_PAIRS, likeness_pairs: int = LIKENESS_PAIRS) -> DataFrame:
    """(device, app, score, rank) for the ``count`` apps a device lacks that are most like those it has, best first.

    Two apps are alike by the cosine of the sets of devices that have them, and
    a score adds up the likeness to all apps of the device. ``app`` must be a
    number here. Devices and likenesses are dealt into parts, and every part of
    the one meets every part of the other in a task of its own. A task passes on
    only the best apps of each device, as all scores are as many as devices times apps.
    """
    ship_code(owned.sparkSession)
    sizes = owned.groupBy("app").agg(F.count("*").alias("n"))
    likeness = F.col("n_both") / F.sqrt(F.col("n_a") * F.col("n_b"))
    way = lambda a, b: F.struct(F.col(a).alias("app"), F.col(b).alias("other"), likeness.alias("likeness"))
    alike = materialize(count_shared_devices(owned, sizes).select(F.inline(F.array(way("app_a", "app_b"), way("app_b", "app_a")))))
    n_devices, n_alike = (max(1, -(-rows.count() // size)) for rows, size in ((owned, device_pairs), (alike, likeness_pairs)))
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    devices = (owned.groupBy("device").agg(F.array_sort(F.collect_list("app")).alias("apps"))
               .select(part("device", n_devices).alias("i"), every(n_alike).alias("j"), "device", "apps"))
    alike = alike.select(every(n_devices).alias("i"), part("other", n_alike).alias("j"), "app", "other", "likeness")

    def best(devices: pa.Table, alike: pa.Table) -> pa.Table:
        return best_unowned(devices, alike, count)

    found = devices.groupBy("i", "j").cogroup(alike.groupBy("i", "j")).applyInArrow(best, "device string, app long, score double")
    rank = F.row_number().over(Window.partitionBy("device").orderBy(F.desc("score"), "app"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def best_unowned(devices: pa.Table, alike: pa.Table, count: int) -> pa.Table:
    """(device, app, score) of the ``count`` highest scores above 0 of each device, for apps in ``alike.other`` that it lacks."""
    alike = alike.sort_by("app")
    apps, starts = np.unique(alike["app"].to_numpy(), return_index=True)
    ends = np.append(starts[1:], len(alike))
    others, column = np.unique(alike["other"].to_numpy(), return_inverse=True)
    likeness = alike["likeness"].to_numpy()
    lists = devices["apps"].combine_chunks()
    owned, bounds = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))

    def place(values: np.ndarray) -> np.ndarray:
        """Where each owned app stands in ``values``; -1 if it doesn't."""
        at = np.minimum(np.searchsorted(values, owned), len(values) - 1)
        return np.where(values[at] == owned, at, -1)

    row, own = (place(values) if len(values) else np.full(len(owned), -1) for values in (apps, others))
    found, scores = [], []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        score = np.zeros(len(others) + 1)  # the last one takes what has no place
        for i in row[start:end].tolist():
            if i >= 0:
                score[column[starts[i]:ends[i]]] += likeness[starts[i]:ends[i]]
        score[own[start:end]] = score[-1] = 0
        least = np.partition(score, -count)[-count] if len(score) > count else 0
        top = np.flatnonzero(score >= least) if least > 0 else np.flatnonzero(score)
        top = top[np.argsort(-score[top], kind="stable")][:count]
        found.append(others[top])
        scores.append(score[top])
    device = devices["device"].take(pa.array(np.repeat(np.arange(len(found)), [len(top) for top in found])))
    return pa.table({"device": device, "app": np.concatenate([np.empty(0, np.int64), *found]), "score": np.concatenate([np.empty(0), *scores])})


def recommend_apps(spark: SparkSession, base_dir: str, count: int = RECOMMENDED_APPS) -> DataFrame:
    """For each device, the ``count`` apps it lacks that are most like the apps it has, best first.

    Equal scores are ordered by app. A device whose apps nobody else combines gets no row.
    """
    owned = materialize(valid_purchases(spark, base_dir).select("device", "app").distinct())
    numbers = materialize(owned.select("app").distinct().orderBy("app").select(F.monotonically_increasing_id().alias("number"), F.col("app").alias("name")))
    numbered = materialize(owned.join(numbers, F.col("app") == F.col("name")).select("device", F.col("number").alias("app")))
    return (score_apps(numbered, count).join(numbers, F.col("app") == F.col("number"))
            .select(F.col("device").alias("dev_id"), "rank", F.col("name").alias("app"), "score"))


def daily_totals_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key's daily totals, with a row for each date on which late events restated them.

    A row holds from ``known_from`` until the day before ``known_until``, and the
    one without an end is the final total. Events are added up per date of
    arrival first, so the running totals order dates, not events.
    """
    date = lambda ms: F.date_from_unix_date(F.floor(F.col(ms) / DAY_MS).cast("int"))
    arrived = (read_table(spark, base_dir, "key_events").where(F.col("event_ms").isNotNull()).dropDuplicates(["event_id"])
               .groupBy("key", date("event_ms").alias("day"), date("arrival_ms").alias("known_from"))
               .agg(total(F.col("value")).alias("new"), F.count("*").alias("rows")))
    dates = Window.partitionBy("key", "day").orderBy("known_from")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select("key", "day", "known_from", F.lead("known_from").over(dates).alias("known_until"),
                          F.sum("new").over(so_far).alias("total"), F.sum("rows").over(so_far).alias("n"))


def daily_top_keys(spark: SparkSession, base_dir: str, ranks: int = LEADERBOARD_RANKS) -> DataFrame:
    """Each UTC day's keys with the largest totals, ties included, with their rank the day before.

    Only the leaders are ranked by a window. Their earlier rank comes from
    counting the keys with a larger total, so no task orders a whole day.
    """
    events = (read_table(spark, base_dir, "key_events").where(F.col("key").isNotNull() & F.col("event_ms").isNotNull())
              .select("event_id", "key", "value", F.date_from_unix_date(F.floor(F.col("event_ms") / DAY_MS).cast("int")).alias("day"))
              .dropDuplicates(["event_id"]))
    totals = materialize(events.groupBy("day", "key").agg(total(F.col("value")).alias("total")))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("total")))
    top = totals.withColumn("rank", place).where(F.col("rank") <= ranks)
    before = totals.select(F.date_add("day", 1).alias("day"), "key", F.col("total").alias("prev_total"))
    top = materialize(top.join(before, ["day", "key"], "left"))
    asked = top.where(F.col("prev_total").isNotNull()).select("day", "prev_total").distinct()
    larger = (before.select("day", F.col("prev_total").alias("other")).join(asked, "day").where("other > prev_total")
              .groupBy("day", "prev_total").agg(F.count("*").alias("larger")))
    prev_rank = F.when(F.col("prev_total").isNotNull(), F.coalesce("larger", F.lit(0)) + 1).cast("int")
    return top.join(larger, ["day", "prev_total"], "left").select("day", "key", "total", "rank", prev_rank.alias("prev_rank"))
