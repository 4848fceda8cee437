"""Brand comparisons of the cohorts: shares, gaps, brand x daypart risk.

Inputs are carted-item units from :func:`cartscope.operators.cohorts.item_units`.
Everything below runs on aggregated rows (one per brand, or per brand and
daypart); totals are small aggregates joined back by broadcast because their
key domain (cohort letter, daypart) is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import DAYPARTS, daypart, known_brand, percent, risk_verdict, safe_ratio
from cartscope.operators.cohorts import cohort_counts
from cartscope.operators.sizing import top_k_per_group


def known_brand_units(units: DataFrame) -> DataFrame:
    """Units whose brand is present and not blank; ``brand`` is the trimmed name."""
    kb = known_brand("raw_brand")
    return units.where(kb.isNotNull()).withColumn("brand", kb)


def with_share(counts: DataFrame, n_col: str, within: Sequence[str], share_col: str = "share", small: bool = True) -> DataFrame:
    """Add ``share = n / sum(n)`` over the rows sharing ``within``.

    The group totals are a separate aggregate joined back; ``small`` marks a
    fixed, tiny key domain (cohorts, dayparts, hours) so that join is a
    broadcast. An empty ``within`` means one grand total.
    """
    if not within:
        return counts.withColumn(share_col, safe_ratio(n_col, counts.agg(F.sum(n_col)).scalar()))
    totals = counts.groupBy(*within).agg(F.sum(n_col).alias("_total"))
    totals = F.broadcast(totals) if small else totals
    return counts.join(totals, list(within), "inner").withColumn(share_col, safe_ratio(n_col, "_total")).drop("_total")


def brand_preference(units: DataFrame) -> DataFrame:
    """Each known brand's count and share of every cohort's known-brand units."""
    counts = known_brand_units(units).groupBy("group_type", "brand").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n", ["group_type"]).select("group_type", "brand", "n", "share")


def brand_share_gap(units: DataFrame) -> DataFrame:
    """Per known brand: share of cohort A, share of cohort C, and
    ``gap_pp = 100 * (share_c - share_a)`` in percentage points."""
    per_brand = cohort_counts(known_brand_units(units), "brand")
    totals = per_brand.agg(F.struct(F.sum("n_a").alias("ta"), F.sum("n_c").alias("tc"))).scalar()
    share_a = F.coalesce(safe_ratio("n_a", totals["ta"]), F.lit(0.0))
    share_c = F.coalesce(safe_ratio("n_c", totals["tc"]), F.lit(0.0))
    return per_brand.select(
        "brand",
        share_a.alias("share_a"),
        share_c.alias("share_c"),
        (F.lit(100.0) * (share_c - share_a)).alias("gap_pp"),
    )


def top_brands(units: DataFrame, k: int = 10) -> DataFrame:
    """Each cohort's ``k`` most common known brands, ties by name."""
    counts = known_brand_units(units).groupBy("group_type", "brand").agg(F.count(F.lit(1)).alias("units"))
    ranked = top_k_per_group(counts, ["group_type"], [F.desc("units"), F.asc("brand")], k, spread_col="brand")
    return ranked.select("group_type", F.col("rank").cast("int"), "brand", "units")


def representative_brands(units: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` brands at each end of the share gap: role ``loss`` for the
    largest gaps, role ``purchase`` for the smallest, ties by name."""
    gap = brand_share_gap(units)
    ends = []
    for role, order in (("loss", F.desc("gap_pp")), ("purchase", F.asc("gap_pp"))):
        top = gap.orderBy(order, F.asc("brand")).limit(k)
        w = Window.orderBy(order, F.asc("brand"))
        ends.append(top.select(F.lit(role).alias("role"), F.row_number().over(w).cast("int").alias("rank"), "brand", "gap_pp"))
    return ends[0].unionByName(ends[1])


def brand_daypart_cells(units: DataFrame, dayparts: Sequence[tuple[str, int, int]] = DAYPARTS) -> DataFrame:
    """Known-brand units counted per (brand, daypart of the cart hour); hours
    outside every daypart are left out."""
    tagged = known_brand_units(units).withColumn("daypart", daypart("cart_hour", dayparts))
    return cohort_counts(tagged.where(F.col("daypart").isNotNull()), "brand", "daypart")


def risk_report(cells: DataFrame) -> DataFrame:
    """A/B/C split and C-to-A loss-risk ratio of brand x daypart cells."""
    return cells.select(
        "brand",
        "daypart",
        "n_a",
        "n_b",
        "n_c",
        percent("n_a", "units").alias("pct_a"),
        percent("n_b", "units").alias("pct_b"),
        percent("n_c", "units").alias("pct_c"),
        safe_ratio("n_c", "n_a").alias("risk_ratio"),
        risk_verdict(safe_ratio("n_c", "n_a")).alias("verdict"),
    )


def daypart_shift(cells: DataFrame, early: str = "morning", late: str = "evening") -> DataFrame:
    """Per brand with units in both dayparts: late minus early in purchase share
    (points), removal share (points) and loss-risk ratio (NULL if either ratio is)."""
    pct_a = F.lit(100.0) * safe_ratio("n_a", "units")
    pct_c = F.lit(100.0) * safe_ratio("n_c", "units")
    ratio = safe_ratio("n_c", "n_a")
    dp = F.col("daypart")
    per = cells.where(dp.isin(early, late)).groupBy("brand").agg(
        F.max(F.when(dp == early, pct_a)).alias("a0"),
        F.max(F.when(dp == late, pct_a)).alias("a1"),
        F.max(F.when(dp == early, pct_c)).alias("c0"),
        F.max(F.when(dp == late, pct_c)).alias("c1"),
        F.max(F.when(dp == early, ratio)).alias("r0"),
        F.max(F.when(dp == late, ratio)).alias("r1"),
        F.count_if(dp == early).alias("_e"),
        F.count_if(dp == late).alias("_l"),
    )
    return per.where((F.col("_e") > 0) & (F.col("_l") > 0)).select(
        "brand",
        (F.col("a1") - F.col("a0")).alias("d_pct_a"),
        (F.col("c1") - F.col("c0")).alias("d_pct_c"),
        (F.col("r1") - F.col("r0")).alias("d_ratio"),
    )


def brand_risk_range(cells: DataFrame, dayparts: Sequence[str] = ("morning", "evening")) -> DataFrame:
    """Per brand with a non-NULL ratio in every listed daypart: its lowest and
    highest loss-risk ratio."""
    ratio = safe_ratio("n_c", "n_a")
    return (
        cells.where(F.col("daypart").isin(*dayparts))
        .groupBy("brand")
        .agg(
            F.min(ratio).alias("low"),
            F.max(ratio).alias("high"),
            F.count(ratio).alias("_n"),
        )
        .where(F.col("_n") == len(dayparts))
        .drop("_n")
    )


def brand_dominance(cells: DataFrame, buckets: int = 64) -> DataFrame:
    """Ordered brand pairs (x, y) where x's lowest risk ratio exceeds y's highest.

    The inequality join is made an equi-join: brands' highest ratios are cut
    into ``buckets`` quantile buckets, each x is paired only with the buckets
    at or below its lowest ratio, and the exact test runs inside those. The
    work grows with the number of qualifying pairs, not with brands squared.
    """
    rng = brand_risk_range(cells)
    probs = [i / buckets for i in range(1, buckets)]
    edges = rng.agg(F.percentile_approx("high", probs, 10000)).scalar()
    with_edges = rng.withColumn("_edges", edges)

    def bucket_of(c: str):
        return F.size(F.filter(F.col("_edges"), lambda e: e < F.col(c)))

    ys = with_edges.select(
        F.col("brand").alias("dominated"), F.col("high").alias("y_high"), bucket_of("high").alias("_b")
    )
    xs = with_edges.select(
        F.col("brand").alias("dominant"),
        F.col("low").alias("x_low"),
        F.explode(F.sequence(F.lit(0), bucket_of("low"))).alias("_b"),
    )
    return (
        xs.join(ys, "_b")
        .where((F.col("x_low") > F.col("y_high")) & (F.col("dominant") != F.col("dominated")))
        .select("dominant", "dominated", "x_low", "y_high")
    )


def brand_time_effects(cells: DataFrame, dayparts: Sequence[str] = ("morning", "evening")) -> DataFrame:
    """Two-way decomposition of ``L = ln(n_c / n_a)`` over brand x daypart cells.

    Keeps brands with ``n_a > 0`` and ``n_c > 0`` in every listed daypart; g is
    the mean L, a brand's effect its mean L minus g, a daypart's effect its mean
    L minus g, and the interaction what is left. Associations, not causes.
    """
    ok = cells.where(F.col("daypart").isin(*dayparts) & (F.col("n_a") > 0) & (F.col("n_c") > 0))
    full = ok.groupBy("brand").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(dayparts)).select("brand")
    kept = ok.join(full, "brand", "left_semi").withColumn("log_ratio", F.ln(F.col("n_c") / F.col("n_a")))
    grand = kept.agg(F.avg("log_ratio")).scalar()
    by_daypart = kept.groupBy("daypart").agg(F.avg("log_ratio").alias("_dm"))
    w_brand = Window.partitionBy("brand")
    out = (
        kept.withColumn("_bm", F.avg("log_ratio").over(w_brand))
        .withColumn("_g", grand)
        .join(F.broadcast(by_daypart), "daypart")
        .withColumn("brand_effect", F.col("_bm") - F.col("_g"))
        .withColumn("daypart_effect", F.col("_dm") - F.col("_g"))
    )
    return out.select(
        "brand",
        "daypart",
        "log_ratio",
        "brand_effect",
        "daypart_effect",
        (F.col("log_ratio") - F.col("_g") - F.col("brand_effect") - F.col("daypart_effect")).alias("interaction"),
    )
