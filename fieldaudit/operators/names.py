"""People: name matching against a first-name lexicon, staff directories and unit coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.text import clean_email, first_word, name_parts, strip_unit_label


def first_name_lexicon(users: DataFrame) -> DataFrame:
    """Distinct first words of users' full names, as column ``word``; empty words are left out."""
    return (users.select(first_word("full_name").alias("word"))
            .filter(F.col("word").isNotNull() & (F.length("word") > 0)).distinct())


def person_name_match(df: DataFrame, name_col: str, key_cols: list[str], lexicon: DataFrame,
                      organisation_words=ReportConfig().organisation_words, out_col: str = "is_person") -> DataFrame:
    """Add ``out_col``: the name looks like a private person's.

    True when the name has exactly one space, the text before it ends with a lexicon word
    (case-sensitive), and it contains none of the organisation words. Instead of one regular
    expression holding every lexicon word, each candidate's first-token suffixes are exploded and
    equi-joined to the lexicon, which scales with both sides. ``key_cols`` must identify a row.
    """
    name = F.col(name_col)
    one_space = F.coalesce(F.size(F.split(name, " ")) == 2, F.lit(False))
    no_org = F.lit(True)
    for w in organisation_words:
        no_org = no_org & ~F.coalesce(name.contains(w), F.lit(False))
    candidates = df.filter(one_space & no_org).select(*key_cols, first_word(name_col).alias("__token"))
    # Only suffixes as long as some lexicon word can match; the bounds are lazy scalar subqueries.
    # This keeps the exploded rows proportional to the longest name and drops the very short,
    # very common suffixes that would otherwise become hot join keys.
    lengths = lexicon.select(F.length("word").alias("n"))
    shortest = lengths.select(F.coalesce(F.min("n"), F.lit(1))).scalar()
    longest = lengths.select(F.coalesce(F.max("n"), F.lit(0))).scalar()
    n = F.length("__token")
    start = F.greatest(F.lit(1), n - longest + 1)
    stop = n - shortest + 1
    bounded = candidates.withColumns({"__start": start, "__stop": stop}).filter(F.col("__stop") >= F.col("__start"))
    suffixes = bounded.select(
        *key_cols,
        F.explode(F.transform(F.sequence("__start", "__stop"), lambda i: F.substr(F.col("__token"), i))).alias("__suffix"),
    ).filter(F.length("__suffix") > 0)
    hits = (suffixes.join(lexicon.select(F.col("word").alias("__suffix")), "__suffix", "left_semi")
            .select(*key_cols).distinct().withColumn("__hit", F.lit(True)))
    out = df.join(hits, key_cols, "left")
    return out.withColumn(out_col, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def staff_directory(roster: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct current staff (email, first_name, last_name, full_name) merged from all rosters.

    snap_ed, project and state_office rows need a name and an email; partner rows only an email.
    Vacancy names are dropped. Email is trimmed and lower-cased; 'Last, First' is split.
    """
    needs_name = F.col("roster").isin("snap_ed", "project", "state_office")
    vacancy = F.coalesce(F.trim("name").isin(*cfg.vacancy_names), F.lit(False))
    rows = roster.filter(F.col("roster").isin("snap_ed", "project", "state_office", "partner")).filter(
        F.col("email").isNotNull() & (~needs_name | F.col("name").isNotNull()) & ~vacancy)
    first, last = name_parts("name")
    return rows.select(
        clean_email("email").alias("email"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
    ).distinct()


def supervisor_lookup(roster: DataFrame) -> DataFrame:
    """Unit to supervising regional educator: (unit, full_name, email), distinct.

    The unit is stripped like record unit labels, ', Interim' is removed from names and
    'Last, First' becomes 'First Last'.
    """
    sup = roster.filter(F.col("roster") == "supervisor")
    name = F.replace(F.col("name"), F.lit(", Interim"), F.lit(""))
    first, last = name_parts(name)
    return sup.select(
        F.trim(strip_unit_label("unit")).alias("unit"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        clean_email("email").alias("email"),
    ).distinct()


def explode_coverage(users: DataFrame) -> DataFrame:
    """Units each active user covers: every viewable unit when there are several, else the home unit.

    Output ``user_id``, ``unit`` (distinct pairs), carrying ``full_name`` and ``email``.
    """
    active = users.filter(F.col("is_active") == 1)
    parts = F.transform(F.split(F.col("viewable_units"), ", "), lambda p: F.trim(p))
    units = F.when(F.coalesce(F.size(parts) > 1, F.lit(False)), parts).otherwise(
        F.when(F.col("unit").isNotNull(), F.array(F.col("unit"))))
    return active.select("user_id", "full_name", "email", F.explode(units).alias("unit")).distinct()
