"""Reports that follow users over time: ad effect, baskets, retention, customer value and row histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.lists import split_id_list
from shopstream.functions.times import from_epoch_ms
from shopstream.operators.cdc import retract_rows

HOUR_MS = 3_600_000


def row_versions(changes: DataFrame, key: str = "id") -> DataFrame:
    """Every version of every row of all captured tables, with the time it held.

    Each change removes a row, stores one, or both.  A stored row is the current version until
    the next change that removes or replaces the same key; ``to_seq`` and ``valid_to`` are null
    while it is.  A sequence number counts once, however often it is delivered.
    """
    effects = retract_rows(changes, "ts_ms").withColumn("id", F.col("row").getItem(key)).where("id is not null")
    # one shuffle by table and key serves both the repeats and the order of changes
    effects = effects.repartition("table_name", "id").dropDuplicates(["table_name", "id", "seq", "is_add"])
    order = Window.partitionBy("table_name", "id").orderBy("seq", "is_add")
    closed = effects.withColumn("to_seq", F.lead("seq").over(order)).withColumn("to_ms", F.lead("ts_ms").over(order))
    return closed.where("is_add").select(
        "table_name", "id", F.col("row").alias("image"), F.col("seq").alias("from_seq"), "to_seq",
        from_epoch_ms("ts_ms").alias("valid_from"), from_epoch_ms("to_ms").alias("valid_to"),
    )


def latest_click_before(payments: DataFrame, clicks: DataFrame, user: str = "user_id", within_hours: int = 24) -> DataFrame:
    """Add ``click_ms`` and ``ad_id`` of the user's latest ad click at or before each payment.

    ``payments`` have ``pay_ms``, ``clicks`` have ``click_ms`` and ``ad_id``; of clicks at the same
    time the smallest ad counts.  Clicks over ``within_hours`` earlier are not credited (nulls).
    Rows are ordered within hours, so a busy user spreads over many tasks.  What an hour inherits
    from earlier ones is its users' last click, from a table with one row per user and hour.
    """
    hour = lambda ms: F.floor(F.col(ms) / HOUR_MS).alias("hour")
    click = F.struct("click_ms", (-F.col("ad_id")).alias("minus_ad"))
    clicked = clicks.select(user, hour("click_ms"), F.col("click_ms").alias("at_ms"), click.alias("click"))
    paid = payments.select(user, hour("pay_ms"), F.col("pay_ms").alias("at_ms"), F.struct("*").alias("payment"))

    hours = clicked.groupBy(user, "hour").agg(F.max("click").alias("last"))
    hours = hours.unionByName(paid.select(user, "hour").distinct(), allowMissingColumns=True)
    hours = hours.groupBy(user, "hour").agg(F.max("last").alias("last"))
    recent = Window.partitionBy(user).orderBy("hour").rangeBetween(-within_hours, -1)
    inherited = hours.select(user, "hour", F.max("last").over(recent).alias("inherited"))

    both = clicked.unionByName(paid, allowMissingColumns=True)
    so_far = Window.partitionBy(user, "hour").orderBy("at_ms").rangeBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("own", F.max("click").over(so_far)).where("payment is not null").join(inherited, [user, "hour"], "left")
    last = F.coalesce("own", "inherited")
    near = F.when(F.col("at_ms") - last["click_ms"] <= within_hours * HOUR_MS, last)
    return found.select("payment.*", near["click_ms"].alias("click_ms"), (-near["minus_ad"]).alias("ad_id"))


def ad_conversions(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Per ad and day of the click: clicks, payments credited to them, paying users, and their rate."""
    day = F.date_format(from_epoch_ms("click_ms"), "yyyy-MM-dd").alias("date")
    credited = latest_click_before(payments, clicks).where("ad_id is not null")
    # users are counted in two steps, so that a popular ad's users need not meet in one task
    per_user = credited.groupBy(day, "ad_id", "user_id").agg(F.count("*").alias("n"))
    earned = per_user.groupBy("date", "ad_id").agg(F.sum("n").alias("payments"), F.count("*").alias("payers"))
    counts = clicks.groupBy(day, "ad_id").agg(F.count("*").alias("clicks")).join(earned, ["date", "ad_id"], "left")
    counts = counts.fillna(0, ["payments", "payers"])
    return counts.select("date", "ad_id", "clicks", "payments", "payers", (F.col("payments") / F.col("clicks")).alias("rate"))


def bought_together(actions: DataFrame, basket: str = "session_id", products: str = "pay_product_ids", block: int = 200) -> DataFrame:
    """Every pair of products in a basket, how many baskets hold both, and the lift over chance.

    A basket is a set.  Its products are dealt into blocks of about ``block``, and each pair of
    blocks is joined by itself, so a very large basket spreads over many tasks.
    """
    items = actions.where(F.col(products).isNotNull()).select(F.col(basket).alias("basket"), F.explode(split_id_list(products)).alias("product"))
    items = items.where("product is not null").distinct()
    baskets = items.select("basket").distinct().agg(F.count("*")).scalar()
    visits = items.groupBy("product").agg(F.count("*").alias("visits"))

    blocks = items.groupBy("basket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = items.join(blocks, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product"), "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = dealt.select("basket", F.col("product").alias("product_a"), own.alias("x"), F.explode(others).alias("y"))
    right = dealt.select("basket", F.col("product").alias("product_b"), own.alias("y"), F.explode(others).alias("x"))
    pairs = left.join(right, ["basket", "x", "y"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("pair_visits"))
    for side in "ab":
        pairs = pairs.join(visits.select(F.col("product").alias(f"product_{side}"), F.col("visits").alias(f"{side}_visits")), f"product_{side}")
    chance = F.col("a_visits").cast("double") * F.col("b_visits")
    return pairs.select(
        "product_a", "product_b", "pair_visits", "a_visits", "b_visits", (F.col("pair_visits").cast("double") * baskets / chance).alias("lift")
    )


def device_retention(startups: DataFrame, device: str = "mid", time: str = "recv_ts") -> DataFrame:
    """Of the devices first seen on a day, how many were active again on each later day.

    Every cohort has a row for each day up to the last one with any start-up, also without returns.
    """
    active = startups.select(device, F.to_date(time).alias("day")).distinct()
    # a device has at most one row a day, so its set of days is bounded by the calendar
    days = active.groupBy(device).agg(F.min("day").alias("cohort"), F.collect_set("day").alias("days"))
    returns = days.select("cohort", F.explode("days").alias("day")).groupBy("cohort", "day").agg(F.count("*").alias("active_devices"))
    cohorts = returns.where("day = cohort").select("cohort", F.col("active_devices").alias("cohort_size"))
    last = returns.agg(F.max("day")).scalar()
    grid = cohorts.withColumn("day", F.explode(F.sequence("cohort", last)))
    full = grid.join(returns, ["cohort", "day"], "left").withColumn("active_devices", F.coalesce("active_devices", F.lit(0)))
    return full.select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_date"), F.date_diff("day", "cohort").alias("day_number"),
        "cohort_size", "active_devices", (F.col("active_devices") / F.col("cohort_size")).alias("retention"),
    )


def score_from_rank(buyers: DataFrame, values: dict[str, str], levels: int = 5, parts: int = 64) -> DataFrame:
    """Add a score from 1 to ``levels`` for each value column: the share of rows with a lower value.

    Equal values score alike.  Rows are counted per value first.  Then the values are cut at about
    equal shares into ``parts``, each with a running total of its own, so no task orders them all.
    """
    rows = buyers.agg(F.count("*")).scalar()
    for value, score in values.items():
        counts = buyers.groupBy(value).agg(F.count("*").alias("n"))
        cuts = counts.agg(F.percentile_approx(value, [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
        part = sum((F.col(value) >= F.lit(cut)).cast("int") for cut in sorted(set(cuts))) if cuts else F.lit(0)
        cut_up = counts.withColumn("part", part)
        # one row per part
        held = cut_up.groupBy("part").agg(F.sum("n").alias("held"))
        held = held.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
        lower = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy(value)) - F.col("n")
        scores = cut_up.join(F.broadcast(held), "part").select(value, (1 + F.floor(lower * levels / rows)).cast("int").alias(score))
        buyers = buyers.join(scores, value)
    return buyers


def area_levels(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Traffic and sales per day and area, per day, per area and overall, in one pass over the actions.

    Actions are first counted per day, city and visit, so the grouping sets and the exact distinct
    counts run over visits, not over actions.
    """
    counts = {
        "searches": F.col("search_keyword").isNotNull(), "clicks": F.col("click_product_id") != -1,
        "orders": F.col("order_product_ids").isNotNull(), "payments": F.col("pay_product_ids").isNotNull(),
    }
    visits = actions.groupBy("date", "city_id", "session_id", "user_id").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    placed = visits.join(cities.select("city_id", "area"), "city_id", "left").withColumn("area", F.coalesce("area", F.lit("unknown")))
    sets = placed.groupingSets([["date", "area"], ["date"], ["area"], []], "date", "area")
    names = {0: "day_area", 1: "day", 2: "area", 3: "total"}
    found = sets.agg(
        F.grouping_id().alias("g"), F.count_distinct("session_id").alias("visits"), F.count_distinct("user_id").alias("users"),
        *[F.sum(n).alias(n) for n in counts],
    )
    level: Column = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("g").cast("int"))
    return found.where("visits > 0").select(level.alias("level"), "date", "area", "visits", "users", *counts)


def search_follow_ups(actions: DataFrame) -> DataFrame:
    """Per search keyword: searches, visits, and the visits that clicked, ordered or paid afterwards.

    ``actions`` have the parsed time in ``ts``.  A keyword's case and outer blanks don't matter.  An
    action follows a search if a visit's last one is not before its first search for the keyword,
    so both sides are small per visit before they meet.  Searches without a visit only count as such.
    """
    kinds = {"click": F.col("click_product_id") != -1, "order": F.col("order_product_ids").isNotNull(), "pay": F.col("pay_product_ids").isNotNull()}
    last = actions.groupBy("session_id").agg(*[F.max(F.when(c, F.col("ts"))).alias(f"last_{k}") for k, c in kinds.items()])
    searches = actions.withColumn("keyword", F.lower(F.trim("search_keyword"))).where("keyword <> ''")
    searches = searches.groupBy("keyword", "session_id").agg(F.count("*").alias("searches"), F.min("ts").alias("first_search"))
    followed = [F.count_if(F.col(f"last_{k}") >= F.col("first_search")).alias(f"{k}_visits") for k in kinds]
    report = searches.join(last, "session_id", "left").groupBy("keyword")
    report = report.agg(F.sum("searches").alias("searches"), F.count("session_id").alias("visits"), *followed)
    return report.withColumn("pay_rate", F.try_divide("pay_visits", "visits"))
