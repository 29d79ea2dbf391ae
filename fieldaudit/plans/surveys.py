"""Coalition survey compliance: coalitions owing a quarterly survey and responses naming no known
coalition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.functions.text import first_digits, not_equal_null_safe
from fieldaudit.operators.scope import exclude_test_records


def scoped_coalitions(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    df = t.coalitions.filter(F.col("program_area").isin(cfg.snap_area, cfg.fcs_area))
    return exclude_test_records(df, "coalition_name", cfg, site_col=None)


def quarter_responses(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The quarter's non-test responses with the coalition id typed by the respondent as digits."""
    r = t.survey_responses.filter(F.col("survey_quarter") == cfg.survey_quarter_label)
    r = exclude_test_records(r, "program_name", cfg, site_col=None)
    return r.withColumn("typed_coalition_id", first_digits("coalition_id"))


def typed_ids(t) -> DataFrame:
    """Every response with its hand-typed coalition id reduced to comparable digits."""
    return t.survey_responses.select("response_id", "coalition_id", first_digits("coalition_id").alias("typed_id"))


def owing_coalitions(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Coalitions with a deep relationship, not on hiatus, and no response this quarter, with all their columns."""
    co = scoped_coalitions(t, cfg).filter(F.col("relationship_depth").isin(*cfg.deep_relationships)
                                          & not_equal_null_safe("on_hiatus", "Yes"))
    answered = quarter_responses(t, cfg).select(F.col("typed_coalition_id").alias("__id")).filter(F.col("__id").isNotNull())
    return co.join(answered, F.col("coalition_id").cast("string") == F.col("__id"), "left_anti")


def owing(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return owing_coalitions(t, cfg).select("coalition_id", "reported_by_email")


def unmatched_responses(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Responses whose typed id is missing or names no in-scope coalition, with all their columns."""
    known = scoped_coalitions(t, cfg).select(F.col("coalition_id").cast("string").alias("__id"))
    r = quarter_responses(t, cfg)
    return r.join(known, F.col("typed_coalition_id") == F.col("__id"), "left_anti")


def unknown_coalition(t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return unmatched_responses(t, cfg).select("response_id", "program_id", "typed_coalition_id")


def summary(spark: SparkSession, t, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Count per rule, without a total row."""
    a = owing(t, cfg).agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("Coalitions").alias("module"), F.lit("coalition_survey_missing").alias("flag"), "findings")
    b = unknown_coalition(t, cfg).agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("Program Activities").alias("module"), F.lit("survey_unknown_coalition").alias("flag"), "findings")
    return a.unionByName(b)


def write_compliance(spark: SparkSession, t, out_root: str, cfg: ReportConfig = ReportConfig()) -> None:
    from fieldaudit.sources.sinks import write_period
    period = {"period": f"{cfg.fiscal_year}Q{cfg.survey_quarter}"}
    write_period(owing(t, cfg), f"{out_root}/owing_coalitions", period)
    write_period(unknown_coalition(t, cfg), f"{out_root}/unmatched_responses", period)
    write_period(summary(spark, t, cfg), f"{out_root}/survey_summary", period)
