"""Temperature mixing: sources repeated towards a target mixture within a token budget."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.ranks import running_total
from shopstream.llm.tables import WORD, stored, stratum, uniform, whole_text

PARTS = 16
PASSES = 7


def tempered_weights(
    sources: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None
) -> tuple[float, DataFrame]:
    """The exponent, and ``sources`` (stratum, tokens) with normalised ``weight``.

    Weights are token shares to a power between 0 (all sources alike) and 1 (as they are).
    The exponent is the smallest whose most repeated source is read at most ``max_repeats``
    times as often as the least repeated one, or the one at which the weights' entropy, in
    nats, is ``target_entropy`` (the nearest end if none reaches it).  Both measures move one
    way with the exponent, so its interval is narrowed, sixteen parts per pass, by aggregates
    over the table of sources.  Sources without tokens get weight 0.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    filled = sources.where("tokens > 0")
    total, largest = filled.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return 1.0, sources.withColumn("weight", F.lit(0.0))
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        if max_repeats is not None:
            spread = [F.max(F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(a - 1.0))) for a in steps]
            enough = [value <= max_repeats for value in filled.agg(*spread).first()]
        else:
            # entropy of p^a / Z is log Z - sum(p^a log p^a) / Z
            sums = [m for a in steps for m in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * a * F.log(share)))]
            found = filled.agg(*sums).first()
            entropy = [math.log(found[2 * i]) - found[2 * i + 1] / found[2 * i] for i in range(len(steps))]
            enough = [value <= target_entropy for value in entropy]
        if enough[0]:
            low = high = steps[0]
            break
        if not any(enough):
            low = high = steps[-1]
            break
        at = enough.index(True)
        low, high = steps[at - 1], steps[at]
    scale = filled.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(high)) / F.lit(scale)).otherwise(0.0)
    return high, sources.withColumn("weight", weight)


def mix(
    df: DataFrame,
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    source: str = "source",
    text: str = "text",
    identity: str = "doc_id",
    seed: int = 23,
) -> DataFrame:
    """Repeat rows so that sources reach their tempered weights within ``budget`` tokens.

    Tokens are words between white space.  A source's part of the budget is read as a series of
    passes, each a new seeded permutation of all its rows, and the last pass ends where that
    part is used up.  Without a budget the smallest one is taken that reads every row at least
    once.  Adds ``n_tokens``, ``mix_pass`` (from 0), ``mix_place`` (0 to 1: where in the source's
    series the row stands; ordering by it blends the sources) and ``mix_weight``.

    Rows without a source form one source.  Sources without any token keep each row once.
    Repeated rows count one by one, and an empty table gives an empty result.
    """
    added = ["n_tokens", "mix_pass", "mix_place", "mix_weight"]
    rows = df.drop(*added).select(
        F.struct("*").alias("row"),
        stratum(source).alias("stratum"),
        F.col(identity).alias("identity"),
        F.regexp_count(whole_text(text), F.lit(WORD)).cast("long").alias("n_tokens"),
    )
    sources = stored(rows.groupBy("stratum").agg(F.sum("n_tokens").alias("tokens")), "mixing")
    _, weighted = tempered_weights(sources, max_repeats, target_entropy)
    if budget is None:
        budget = weighted.where("weight > 0").agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    due = F.col("weight") * F.lit(float(budget))
    # a whole number of passes must not lose its last row to rounding
    passes = F.when(F.col("weight") > 0, F.round(due / F.col("tokens"), 9)).otherwise(1.0)
    plan = weighted.select("stratum", "weight", passes.alias("passes"))
    repeated = (
        rows.join(plan, "stratum")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))))
        .withColumn("shuffle_key", uniform(seed, "mix_pass", "identity"))
    )
    placed = running_total(repeated, ["stratum", "mix_pass"], "shuffle_key", ["identity", "n_tokens"], "n_tokens")
    read = F.col("mix_pass") + F.when(F.col("total") > 0, F.col("before") / F.col("total")).otherwise(0.0)
    whole = F.col("mix_pass") + 1 <= F.col("passes")
    return placed.where(whole | (read < F.col("passes"))).select(
        "row.*", "n_tokens", "mix_pass", (read / F.col("passes")).alias("mix_place"), F.col("weight").alias("mix_weight")
    )
