"""What leads to purchases: favourites that convert, client types that matter, and usual sequences."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.functions.times import MS_PER_DAY, epoch_ms
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.plans.features import KEY
from userprism.plans.orders import CURRENT_ORDERS_SQL, PAID_RULE_SQL, paid_current_orders
from userprism.session import materialize
from userprism.sources.exports import read_content_products, read_export


def favorite_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per content item, how many of the users who favourited it later bought a product that holds it."""
    item = ["app_id", "content_id"]
    favorites = read_export(spark, root, "favorites").groupBy(*item, "user_id").agg(F.min(epoch_ms("created_at")).alias("since")).where("since is not null")
    links = read_content_products(spark, root).select(*item, "product_id").distinct()
    # A user's last purchase of a product tells whether any came after the favourite.
    bought = paid_current_orders(read_export(spark, root, "shop_orders")).groupBy(*KEY, "product_id").agg(F.max("created_ms").alias("last"))
    last = bought.join(links, ["app_id", "product_id"]).groupBy(*item, "user_id").agg(F.max("last").alias("last"))
    users = favorites.join(last, [*item, "user_id"], "left").groupBy(*item).agg(
        F.count("*").alias("favorited_by"), F.count_if(F.col("last") > F.col("since")).alias("converted")
    )
    held = links.groupBy(*item).agg(F.count("*").alias("products"))
    return users.join(held, item, "left").select(
        *item, "favorited_by", F.coalesce("products", F.lit(0)).alias("products"), "converted", (F.col("converted") / F.col("favorited_by")).alias("conversion")
    )


def path_steps(views: DataFrame, orders: DataFrame) -> DataFrame:
    """How often one state follows another on the users' paths to an order, by tenant: ``source``, ``next`` and ``n``.

    ``views`` has the user key, ``ms`` and ``client_type``, ``orders`` the user key and ``ms``. A path
    goes from 'start' over its views' client types ('' for null) to 'order', or to 'none' after
    the last order. Steps are found within each day of a user; only each day's last state is
    carried on, so no task holds a very active user's whole history.
    """
    # Within a second views come first, by client type, and the order last.
    events = views.select(*KEY, F.struct("ms", F.lit(0).alias("ordered"), "client_type").alias("e")).unionByName(
        orders.select(*KEY, "ms").distinct().select(*KEY, F.struct("ms", F.lit(1).alias("ordered"), F.lit(None).cast("int").alias("client_type")).alias("e"))
    ).withColumn("day", F.floor(F.col("e.ms") / MS_PER_DAY))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    days = events.groupBy(*KEY, "day").agg(F.max("e").alias("last")).select(
        *KEY, "day", "last", F.lag("last").over(by_day).alias("carried"), F.lead("day").over(by_day).isNull().alias("ends")
    )
    state = lambda e: F.when(e["ordered"] == 1, F.lit("order")).otherwise(F.coalesce(e["client_type"].cast("string"), F.lit("")))
    before = F.coalesce(F.lag("e").over(Window.partitionBy(*KEY, "day").orderBy("e")), F.col("carried"))
    begins = F.col("before").isNull() | (F.col("before.ordered") == 1)
    steps = events.join(days, [*KEY, "day"]).withColumn("before", before).select(
        "app_id", F.when(begins, F.lit("start")).otherwise(state(F.col("before"))).alias("source"), state(F.col("e")).alias("next")
    )
    left = days.where("ends and last.ordered = 0").select("app_id", state(F.col("last")).alias("source"), F.lit("none").alias("next"))
    return steps.unionByName(left).groupBy("app_id", "source", "next").agg(F.count("*").alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """The removal effect of every client type from one tenant's steps."""
    types = sorted(set(steps["next"]) - {"order", "none"})
    number = {s: i for i, s in enumerate([*types, "start", "order", "none"])}
    counts = np.zeros((len(types) + 1, len(number)))
    for source, following, n in zip(steps["source"], steps["next"], steps["n"]):
        counts[number[source], number[following]] += n
    chances = counts / counts.sum(1, keepdims=True)

    def reached(removed: int | None = None) -> float:
        """The chance of an order from the start if steps into one type led nowhere."""
        among = chances[:, : len(types) + 1].copy()
        if removed is not None:
            among[:, removed] = 0
        return np.linalg.solve(np.eye(len(among)) - among, chances[:, number["order"]])[-1]

    whole = reached() if counts[:, number["order"]].any() else 0
    kept = types if whole else []
    return pd.DataFrame({
        "app_id": steps["app_id"].iloc[0], "client_type": pd.array([int(t) if t else None for t in kept], "Int32"),
        "views": [int(counts[:, number[t]].sum()) for t in kept], "removal_effect": [1 - reached(number[t]) / whole for t in kept],
    })


def client_type_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and client type, the share of purchases lost if views on that type led nowhere.

    A tenant's steps are counted in Spark; what is left for its Markov chain is one number
    for each pair of client types.
    """
    views = read_export(spark, root, "product_views").select(*KEY, epoch_ms("visited_at").alias("ms"), "client_type")
    orders = paid_current_orders(read_export(spark, root, "shop_orders")).select(*KEY, F.col("created_ms").alias("ms"))
    known = "app_id is not null and user_id is not null and ms is not null"
    steps = path_steps(views.where(known), orders.where(known))
    return steps.groupBy("app_id").applyInPandas(removal_effects, "app_id string, client_type int, views long, removal_effect double")


def frequent_product_sequences(spark: SparkSession, root: str, least_users: int = 3, least_share: float = 0.01) -> DataFrame:
    """Per tenant, all sequences of products that enough users bought in that order.

    Sequences grow by one product a round (prefix projection): every user who follows a
    frequent one is joined with what they bought later. Only products that enough users
    bought take part, since no frequent sequence holds another.
    """
    orders = paid_current_orders(read_export(spark, root, "shop_orders")).where("created_ms is not null and product_id is not null")
    first = materialize(orders.groupBy(*KEY, "product_id").agg(F.min("created_ms").alias("ms")), "first-purchases")
    buyers = materialize(first.select(*KEY).distinct().groupBy("app_id").agg(F.count("*").alias("buyers")), "buyers")

    def frequent(followed: DataFrame) -> DataFrame:
        """``products`` that enough users follow, with their numbers."""
        counted = followed.groupBy("app_id", "products").agg(F.count("*").alias("users")).join(buyers, "app_id")
        return counted.where((F.col("users") >= least_users) & (F.col("users") >= least_share * F.col("buyers")))

    alone = first.withColumn("products", F.array("product_id"))
    followed = materialize(alone.join(frequent(alone), ["app_id", "products"], "left_semi"), "followed")
    bought = followed.select(*KEY, F.col("product_id").alias("then"), F.col("ms").alias("later"))
    found = frequent(followed).limit(0)
    while True:
        longer = followed.join(bought, list(KEY)).where("later > ms").select(
            *KEY, F.concat("products", F.array("then")).alias("products"), F.col("later").alias("ms")
        )
        kept = materialize(frequent(longer), "frequent-sequences")
        if kept.isEmpty():
            return found.select("app_id", "products", "users", "buyers", (F.col("users") / F.col("buyers")).alias("share"))
        found = found.unionByName(kept)
        followed = materialize(longer.join(kept, ["app_id", "products"], "left_semi"), "followed")


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

FAVORITE_CONVERSION_SQL = f"""
WITH f AS (SELECT app_id, content_id, user_id, min({_ms('created_at')}) AS since FROM favorites GROUP BY ALL HAVING since IS NOT NULL),
l AS (SELECT DISTINCT app_id, content_id, product_id FROM content_products),
o AS (SELECT app_id, user_id, product_id, {_ms('created_at')} AS ms FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL}),
u AS (SELECT *, EXISTS (SELECT 1 FROM l JOIN o ON o.app_id = l.app_id AND o.product_id = l.product_id
                        WHERE l.app_id = f.app_id AND l.content_id = f.content_id AND o.user_id = f.user_id AND o.ms > f.since) AS bought FROM f)
SELECT app_id, content_id, count(*) AS favorited_by,
       (SELECT count(*) FROM l WHERE l.app_id = u.app_id AND l.content_id = u.content_id) AS products,
       count(*) FILTER (WHERE bought) AS converted, count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM u GROUP BY app_id, content_id
"""
PATH_EVENTS_SQL = f"""
SELECT app_id, user_id, {_ms('visited_at')} AS ms, 0 AS ordered, client_type FROM product_views
UNION ALL SELECT DISTINCT app_id, user_id, {_ms('created_at')}, 1, NULL FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL}
"""
FIRST_PURCHASES_SQL = f"""
SELECT app_id, user_id, product_id, min({_ms('created_at')}) AS ms FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL} AND product_id IS NOT NULL
GROUP BY ALL HAVING ms IS NOT NULL
"""
