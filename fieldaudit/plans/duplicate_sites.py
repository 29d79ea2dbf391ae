"""New sites that look like a site already recorded.

Two sites are alike when they lie in one city and share most words of their names. Names are compared
once per distinct (city, words), however many sites carry them, and only where they share one of their
rarest words: of two names alike enough, each has a common word among its first few in any fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.periods import in_month

NAME = ["place", "words"]


def _rare_words(names: DataFrame, least: float) -> DataFrame:
    """Each name once per word that a name at least ``least`` similar may share with it, rarest words first."""
    one = names.withColumn("word", F.explode("words"))
    ranked = one.join(one.groupBy("word").agg(F.count(F.lit(1)).alias("uses")), "word")
    ordered = ranked.groupBy(*NAME).agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("by_use"),
                                        F.first("first_site").alias("first_site"), F.first("is_new").alias("is_new"))
    n = F.size("words")
    few = F.slice("by_use", F.lit(1), (n - F.ceil(n * F.lit(least)) + 1).cast("int"))
    return ordered.select(*NAME, "first_site", "is_new", F.explode(few["word"]).alias("word"))


def duplicate_sites(t, cfg: ReportConfig = ReportConfig(), least: float = 0.75) -> DataFrame:
    """Last month's new sites with the most similar older site, if one is at least ``least`` similar.

    Similarity is the number of words in both names divided by the number in either. Among equals the
    earliest created site counts, then the smallest id. Sites without a name or city are like no other.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("site_name"), r"\s+"), lambda w: w != "")))
    sites = t.sites.select("site_id", "created", F.lower(F.trim("city")).alias("place"), words.alias("words"),
                           F.coalesce(in_month("created", cfg.month_start, cfg.month_end), F.lit(False)).alias("is_new"))
    sites = sites.filter((F.size("words") > 0) & (F.col("place") != ""))
    names = sites.groupBy(*NAME).agg(F.min(F.struct("created", "site_id")).alias("first_site"), F.max("is_new").alias("is_new"))
    keyed = _rare_words(names, least)
    new = keyed.filter("is_new").select("place", "word", F.col("words").alias("new_words"))
    both = F.size(F.array_intersect("words", "new_words"))
    pairs = keyed.join(new, ["place", "word"]).withColumn("similarity", both / (F.size("words") + F.size("new_words") - both))
    alike = pairs.filter(F.col("similarity") >= least).select("place", F.col("new_words").alias("words"), "similarity", "first_site")
    older = sites.filter("is_new").join(alike, NAME).filter(F.col("first_site") < F.struct("created", "site_id"))
    best = older.groupBy("site_id").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "first_site")).alias("best"))
    return best.select("site_id", F.col("best.first_site.site_id").alias("original_site_id"), (-F.col("best.unlike")).alias("similarity"))


def write_duplicate_sites(t, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    from fieldaudit.sources.sinks import write_period
    write_period(duplicate_sites(t, cfg), f"{out_root}/duplicate_sites", {"report_month": cfg.report_month})
