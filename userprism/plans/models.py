"""Behaviour models: purchase propensity, user segments and product recommendations.

Features are computed with grouped DataFrame passes and the models are Spark MLlib
estimators, so training and scoring are distributed; nothing is collected to the
driver except model coefficients and cluster centres.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price
from userprism.functions.times import MS_PER_DAY, epoch_ms, parse_cutoff_ms
from userprism.operators.coviews import co_occurrence_parts
from userprism.operators.linked_items import best_linked
from userprism.plans.orders import order_version_keys
from userprism.session import materialize
from userprism.sources.exports import read_content_products, read_export

KEY = ("app_id", "user_id")
LABEL_DAYS = 30
TRAIN_CUTOFFS = tuple(_dt.date(2019, m, 1) for m in range(5, 12))
SCORE_CUTOFF = _dt.date(2019, 12, 1)


def behaviour_events(spark: SparkSession, root: str) -> DataFrame:
    """(app_id, user_id, kind, ms, statdate) of views, visits, favourites and memberships
    with a valid time."""
    def part(table: str, kind: str, time_col: str) -> DataFrame:
        return read_export(spark, root, table).select(
            *KEY, F.lit(kind).alias("kind"), epoch_ms(time_col).alias("ms"), "statdate"
        )

    events = reduce(DataFrame.unionByName, [
        part("product_views", "view", "visited_at"),
        part("page_visits", "visit", "visited_at"),
        part("favorites", "favorite", "created_at"),
        part("member_purchases", "membership", "created_at"),
    ])
    return events.where(F.col("ms").isNotNull() & F.col("app_id").isNotNull() & F.col("user_id").isNotNull())


FEATURES = (
    "views_30", "views_90", "visits_30", "visits_90", "favorites_90", "orders_90",
    "paid_90", "paid_all", "log_paid_amount", "days_since_last", "days_since_paid",
    "has_membership",
)


def _loaded_before(cutoff: _dt.date) -> Column:
    return F.col("statdate") < F.lit(f"{cutoff:%Y%m%d}")


# Later than every cutoff.
LATER = 1 << 60
NEVER = LATER + 1


def _known(cutoffs: tuple[_dt.date, ...]) -> Column:
    """The first cutoff before which a row was loaded, else ``LATER``."""
    return F.coalesce(*[F.when(_loaded_before(day), F.lit(parse_cutoff_ms(day))) for day in sorted(cutoffs)], F.lit(LATER))


def order_states(orders: DataFrame, cutoffs: tuple[_dt.date, ...]) -> DataFrame:
    """The states of each order that cutoffs can see: a state counts from the cutoff
    ``known`` on, and no longer from the cutoff ``until``, when a later version was known.

    Each version belongs to one cutoff, so an order is held once per change, not once for
    every cutoff that sees it.
    """
    times = [*map(parse_cutoff_ms, sorted(cutoffs)), LATER]
    typed = orders.select("order_id", _known(cutoffs).alias("known"), F.struct(*order_version_keys()).alias("version"))
    per_order = typed.groupBy("order_id").agg(
        *[F.max(F.when(F.col("known") == t, F.col("version"))).alias(f"at_{i}") for i, t in enumerate(times)]
    )
    found = F.array(*[F.struct(F.lit(t).alias("known"), F.col(f"at_{i}").alias("version")) for i, t in enumerate(times)])
    versions = per_order.select(F.filter(found, lambda v: v["version"].isNotNull()).alias("versions"))

    def with_end(v: Column) -> Column:
        newer = F.array_min(F.filter("versions", lambda x: x["version"] > v["version"]))
        return F.struct(v["known"].alias("known"), F.coalesce(newer["known"], F.lit(NEVER)).alias("until"), v["version"].alias("version"))

    return versions.select(F.inline(F.transform("versions", with_end))).where("until > known").select("known", "until", "version.*").select(
        *KEY, F.lit("order").alias("kind"), epoch_ms("created_at").alias("ms"), "known", "until",
        is_paid().alias("paid"), numeric_price("price").alias("amount"),
    )


def behaviour_counts(events: DataFrame, orders: DataFrame, cutoffs: tuple[_dt.date, ...]) -> DataFrame:
    """Events and orders counted per user key, kind, span of time and the cutoffs that know them.

    The start and end of every window that a cutoff looks at cut time into spans, so each
    span lies wholly inside or outside a window.
    """
    days = (-90, -30, 0, LABEL_DAYS)
    starts = sorted({parse_cutoff_ms(c) + d * MS_PER_DAY for c in cutoffs for d in days}, reverse=True)
    span = F.coalesce(*[F.when(F.col("ms") >= s, F.lit(s)) for s in starts], F.lit(-LATER))
    seen = events.select(
        *KEY, "kind", "ms", _known(cutoffs).alias("known"), F.lit(NEVER).alias("until"), F.lit(False).alias("paid"),
        F.lit(None).cast("decimal(38,6)").alias("amount"),
    ).where(F.col("known") < LATER)
    rows = seen.unionByName(order_states(orders, cutoffs)).where(
        F.col("ms").isNotNull() & F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return rows.groupBy(*KEY, "kind", "paid", span.alias("since"), "known", "until").agg(
        F.count("*").alias("n"), F.max("ms").alias("last"), F.sum(F.when(F.col("paid"), F.abs("amount"))).alias("amount")
    )


def propensity_features(events: DataFrame, orders: DataFrame, cutoffs: tuple[_dt.date, ...]) -> DataFrame:
    """Per (user key, cutoff): behaviour known at the cutoff and the label (a paid order
    in the ``LABEL_DAYS`` days from the cutoff).

    An order counts once, in its latest version loaded before the cutoff. Labels use what
    was known at the last cutoff, so a model trained for that day sees nothing later; the
    label of the last cutoff itself uses every row.
    """
    cuts = sorted(map(parse_cutoff_ms, cutoffs))
    kind, cut, since = F.col("kind"), F.col("cut"), F.col("since")
    before = since < cut
    judged = F.when(before, cut).when(cut < cuts[-1], F.lit(cuts[-1])).otherwise(F.lit(LATER))
    outcome = F.col("paid") & (since >= cut) & (since < cut + LABEL_DAYS * MS_PER_DAY)

    # A user's few counts come together before they are copied to the cutoffs, so the
    # copies aren't shuffled and a task holds one row for each of its users and cutoffs.
    counts = behaviour_counts(events, orders, cutoffs).repartition(*KEY)
    rows = counts.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).where(
        (before | outcome) & (F.col("known") <= judged) & (F.col("until") > judged)
    )

    def n(of: str, days: int | None = None, paid: bool = False) -> Column:
        cond = before & (kind == of)
        if days is not None:
            cond = cond & (since >= cut - days * MS_PER_DAY)
        if paid:
            cond = cond & F.col("paid")
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("double")

    def ago(cond: Column) -> Column:
        return F.min(F.when(cond, (cut - F.col("last")) / MS_PER_DAY))

    bought = before & F.col("paid")
    agg = rows.groupBy(*KEY, "cut").agg(
        n("view", 30).alias("views_30"),
        n("view", 90).alias("views_90"),
        n("visit", 30).alias("visits_30"),
        n("visit", 90).alias("visits_90"),
        n("favorite", 90).alias("favorites_90"),
        n("order", 90).alias("orders_90"),
        n("order", 90, paid=True).alias("paid_90"),
        n("order", None, paid=True).alias("paid_all"),
        F.log1p(F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0))).cast("double").alias("log_paid_amount"),
        ago(before).alias("days_since_last"),
        ago(bought).alias("days_since_paid"),
        F.max(F.when(kind == "membership", 1.0).otherwise(0.0)).alias("has_membership"),
        F.max(F.when(outcome, 1.0).otherwise(0.0)).alias("label"),
    )
    return agg.where(F.col("days_since_last").isNotNull()).select(
        *KEY,
        F.date_from_unix_date((cut / MS_PER_DAY).cast("int")).alias("as_of"),
        *[F.coalesce(F.col(c), F.lit(365.0)).alias(c) if c.startswith("days_") else F.col(c) for c in FEATURES],
        "label",
    )


def propensity_pipeline() -> Pipeline:
    """Features into an L2-regularised logistic regression (which standardises its
    inputs internally)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ])


def purchase_propensity(
    spark: SparkSession,
    root: str,
    train_cutoffs: tuple[_dt.date, ...] = TRAIN_CUTOFFS,
    score_cutoff: _dt.date = SCORE_CUTOFF,
) -> DataFrame:
    """Chance of a paid order in the 30 days after ``score_cutoff`` per user key, from a
    model trained on earlier monthly cutoffs. ``label`` holds the observed outcome."""
    orders = read_export(spark, root, "shop_orders")
    rows = propensity_features(behaviour_events(spark, root), orders, (*train_cutoffs, score_cutoff))
    # Training passes over the rows several times; materialise them once in the
    # shared scratch folder instead of recomputing the feature pass each time.
    rows = materialize(rows, "propensity-features")
    score_day = F.lit(score_cutoff)
    model = propensity_pipeline().fit(rows.where(F.col("as_of") < score_day))
    scored = model.transform(rows.where(F.col("as_of") == score_day))
    return scored.select(
        *KEY, "as_of", vector_to_array("probability")[1].alias("score"), "label"
    )


SEGMENT_FEATURES = (
    "orders", "paid_orders", "log_spend", "visits", "views", "checkins", "exams", "answers",
)


def segment_features(spark: SparkSession, root: str) -> DataFrame:
    """Per user key: log-scaled activity counts over the behaviour exports."""
    def part(table: str, kind: str, user: str = "user_id", paid: Column | None = None, amount: Column | None = None):
        df = read_export(spark, root, table)
        return df.select(
            "app_id", F.col(user).alias("user_id"), F.lit(kind).alias("kind"),
            (paid if paid is not None else F.lit(False)).alias("paid"),
            (amount if amount is not None else F.lit(None).cast("decimal(38,6)")).alias("amount"),
        )

    rows = reduce(DataFrame.unionByName, [
        part("shop_orders", "order", paid=is_paid(), amount=numeric_price("price")),
        part("page_visits", "visit"),
        part("product_views", "view"),
        part("checkins", "checkin"),
        part("exam_entries", "exam"),
        part("exercise_answers", "answer", user="answer_user_id"),
    ]).where(F.col("app_id").isNotNull() & F.col("user_id").isNotNull())

    def logn(cond: Column) -> Column:
        return F.log1p(F.count(F.when(cond, 1))).cast("double")

    kind = F.col("kind")
    return rows.groupBy(*KEY).agg(
        logn(kind == "order").alias("orders"),
        logn((kind == "order") & F.col("paid")).alias("paid_orders"),
        F.log1p(F.coalesce(F.sum(F.when(F.col("paid"), F.abs("amount"))), F.lit(0))).cast("double").alias("log_spend"),
        logn(kind == "visit").alias("visits"),
        logn(kind == "view").alias("views"),
        logn(kind == "checkin").alias("checkins"),
        logn(kind == "exam").alias("exams"),
        logn(kind == "answer").alias("answers"),
    )


def user_segments(spark: SparkSession, root: str, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means behaviour segments per user key over standardised activity features."""
    feats = materialize(segment_features(spark, root), "segment-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(feats)
    out = model.transform(feats)
    return out.select(*KEY, F.col("segment").cast("int"), *SEGMENT_FEATURES, vector_to_array("features").alias("scaled"))


INTERACTION_WEIGHTS = {"view": 1.0, "favorite": 2.0, "purchase": 3.0}


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """(app_id, user_id, item, weight, is_product): the strongest interaction of each
    user key with each item. Products come from views, paid orders and the catalogue's
    products that hold a favourite; favourites that no product holds are items of their
    own, which link users to products but are never recommended."""
    views = read_export(spark, root, "product_views").select(
        *KEY, F.col("product_id").alias("item"), F.lit(INTERACTION_WEIGHTS["view"]).alias("w"),
        F.lit(True).alias("is_product"),
    )
    links = read_content_products(spark, root).where("product_id is not null").select("app_id", "content_id", "product_id").distinct()
    favs = read_export(spark, root, "favorites").select(*KEY, "content_id").distinct().join(links, ["app_id", "content_id"], "left").select(
        *KEY, F.coalesce("product_id", "content_id").alias("item"), F.lit(INTERACTION_WEIGHTS["favorite"]).alias("w"),
        F.col("product_id").isNotNull().alias("is_product"),
    )
    buys = read_export(spark, root, "shop_orders").where(is_paid()).select(
        *KEY, F.col("product_id").alias("item"), F.lit(INTERACTION_WEIGHTS["purchase"]).alias("w"),
        F.lit(True).alias("is_product"),
    )
    rows = reduce(DataFrame.unionByName, [views, favs, buys]).where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull() & F.col("item").isNotNull()
    )
    return rows.groupBy(*KEY, "item").agg(F.max("w").alias("weight"), F.max("is_product").alias("is_product"))


def recommend_from_interactions(held: DataFrame, n: int = 10, max_items: int = 1000) -> DataFrame:
    """Item-based collaborative filtering: score(u, q) = sum over the user's items p of
    weight(u, p) * co(p, q), over every product q that shares a user with p; products the
    user already holds are excluded; the top ``n`` products per user.

    Items are numbered within their tenant, in order. Light users' shared items link two
    items, heavy users' link a class of items (see ``userprism.operators.coviews``) with a
    product. A class has the negative number of its first item, and a user holds it with
    the weight of all their items in it.
    """
    held = materialize(held, "interactions")
    in_order = Window.partitionBy("app_id").orderBy("item")
    numbers = held.groupBy("app_id", "item").agg(F.max("is_product").alias("sold")).withColumn("number", F.row_number().over(in_order))
    numbers = materialize(numbers, "item-numbers")
    owned = materialize(held.join(numbers, ["app_id", "item"]).select(*KEY, "number", "weight"), "numbered-interactions")
    light, items, overlaps = co_occurrence_parts(
        owned.select("app_id", F.concat_ws("|", *KEY).alias("_owner"), "number"), "app_id", "_owner", "number", max_items
    )
    products = numbers.where("sold").select("app_id", F.col("number").alias("target"), F.col("item").alias("product_id"))
    classed = items.where("class is not null")
    classes = classed.groupBy("app_id", "class").agg((-F.min("number")).alias("source"))

    between = light.select("app_id", F.col("p").alias("source"), F.col("q").alias("target"), F.col("light").alias("count"))
    shared = overlaps.join(classes.withColumnRenamed("class", "class_p"), ["app_id", "class_p"]).join(
        classed.withColumnsRenamed({"class": "class_q", "number": "target"}), ["app_id", "class_q"]
    ).select("app_id", "source", "target", F.col("shared").alias("count"))
    links = between.unionByName(shared).join(products.select("app_id", "target"), ["app_id", "target"], "left_semi")
    links = materialize(links.select("app_id", "source", "target", F.col("count").cast("int")), "item-links")

    of_classes = owned.join(classed, ["app_id", "number"]).join(classes, ["app_id", "class"]).groupBy(*KEY, "source").agg(F.sum("weight").alias("weight"))
    holdings = owned.withColumnRenamed("number", "source").unionByName(of_classes)
    best = best_linked(holdings, links, "app_id", ["user_id"], n)
    return best.join(products, ["app_id", "target"]).select(*KEY, "product_id", "score", "position")


def product_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` product recommendations per user key from view, favourite and
    purchase histories."""
    return recommend_from_interactions(interactions(spark, root), n=n)
