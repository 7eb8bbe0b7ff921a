"""Product recommendations from what users did before and what everyone does.

A user's interest in a product is estimated as ``(own + weight * share) / (all + weight)``: their own
actions on it, filled up with ``weight`` actions spread like everyone's.  The weight is learned: it is
the one under which clicks kept back from learning are likeliest.  New users so get what is
popular, and active ones more and more what they like themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.lists import split_id_list
from shopstream.operators.joins import with_positions
from shopstream.operators.windows import rank_within

#: Beyond a few hundred actions' worth of popularity a user's own history would have no say.
WEIGHTS = tuple(10 ** (k / 2) for k in range(-1, 6))


def product_actions(actions: DataFrame) -> DataFrame:
    """One row per user, product and kind (click, order or pay) of every action, with its time as text."""
    clicked = F.when(F.col("click_product_id") != -1, F.array("click_product_id"))
    lists = {"click": clicked, "order": split_id_list("order_product_ids"), "pay": split_id_list("pay_product_ids")}
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), ids.alias("products")) for k, ids in lists.items()])
    rows = actions.select("user_id", "action_time", F.inline(kinds))
    return rows.select("user_id", "action_time", "kind", F.explode("products").alias("product_id")).where("product_id is not null")


def last_clicks(events: DataFrame) -> DataFrame:
    """Each user's latest clicked product; times are compared as text and only decide which is kept back."""
    clicks = events.where("kind = 'click'")
    return clicks.groupBy("user_id").agg(F.max_by("product_id", F.struct("action_time", "product_id")).alias("product_id"))


def counted(events: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Actions per user and product, less one for each pair in ``without``; ``clicks`` and ``pays`` among them."""
    kinds = [F.count_if(F.col("kind") == k).alias(f"{k}s") for k in ("click", "pay")]
    counts = events.groupBy("user_id", "product_id").agg(F.count("*").alias("n"), *kinds)
    if without is None:
        return counts
    less = F.when(F.col("held").isNotNull(), 1).otherwise(0)
    counts = counts.join(without.withColumn("held", F.lit(1)), ["user_id", "product_id"], "left")
    return counts.select("user_id", "product_id", (F.col("n") - less).alias("n"), (F.col("clicks") - less).alias("clicks"), "pays").where("n > 0")


def popularity(counts: DataFrame) -> DataFrame:
    """Every clicked product's share of all actions, and its ``place`` from 0, the most popular first."""
    total = counts.agg(F.sum("n")).scalar()
    products = counts.groupBy("product_id").agg(F.sum("n").alias("all"), F.sum("clicks").alias("clicks")).where("clicks > 0")
    products = products.select("product_id", (-F.col("all")).alias("minus_all"), (F.col("all") / total).alias("share"))
    return with_positions(products, ["minus_all", "product_id"], "place").select("product_id", "share", "place")


def interest(own: Column, every: Column, share: Column, weight: float) -> Column:
    return (own + weight * share) / (every + weight)


def learned_weight(counts: DataFrame, popular: DataFrame, held: DataFrame) -> float:
    """The weight of ``WEIGHTS`` under which the clicks in ``held`` (user_id, product_id) are likeliest."""
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("every"))
    seen = held.join(popular, "product_id").join(counts.select("user_id", "product_id", "n"), ["user_id", "product_id"], "left").join(totals, "user_id", "left")
    own, every = F.coalesce("n", F.lit(0)), F.coalesce("every", F.lit(0))
    found = seen.agg(*[F.sum(F.log(interest(own, every, F.col("share"), w))).alias(str(i)) for i, w in enumerate(WEIGHTS)]).first()
    return max(zip(found, WEIGHTS))[1] if found[0] is not None else WEIGHTS[-1]


def recommend(counts: DataFrame, popular: DataFrame, weight: float, n: int = 10) -> DataFrame:
    """The ``n`` products of highest interest for every user with a click, without those they paid for.

    Products a user never touched rank by popularity alone, so it is enough to look at the user's own
    products and at as many of the most popular ones as could be pushed out by them, plus ``n``.
    """
    users = counts.groupBy("user_id").agg(F.sum("n").alias("every"), F.count("*").alias("known"), F.sum("clicks").alias("clicks")).where("clicks > 0")
    places = users.select("user_id", F.explode(F.sequence(F.lit(0), F.col("known") + n - 1)).alias("place"))
    offered = places.join(popular, "place").select("user_id", "product_id", "share")
    own = counts.join(popular, "product_id").select("user_id", "product_id", "share", "n", "pays")
    both = own.unionByName(offered, allowMissingColumns=True).groupBy("user_id", "product_id")
    both = both.agg(F.max("share").alias("share"), F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.coalesce(F.max("pays"), F.lit(0)).alias("pays"))
    scored = both.where("pays = 0").join(users.select("user_id", "every"), "user_id")
    scored = scored.select("user_id", "product_id", interest(F.col("n"), F.col("every"), F.col("share"), weight).alias("score"))
    ranked = rank_within(scored, ["user_id"], [F.desc("score"), F.asc("product_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def hit_rate(lists: DataFrame, held: DataFrame) -> DataFrame:
    """One row: users with a click kept back, and the share of them whose list holds it."""
    hits = held.join(lists.select("user_id", "product_id", F.lit(1).alias("hit")), ["user_id", "product_id"], "left")
    return hits.agg(F.count("*").alias("users"), F.avg(F.coalesce("hit", F.lit(0))).alias("hit_rate"))
