"""Intervention mismatch: current SNAP-Ed partnerships whose intervention flags contradict the
activities recorded at their site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.config import ReportConfig
from fieldaudit.operators.related import has_related
from fieldaudit.operators.scope import area_is, areas_contain


def intervention_mismatch(t, cfg: ReportConfig = ReportConfig(), test_direct_education: bool = False) -> DataFrame:
    """Partnerships flagged when direct education is 0 but an indirect channel is at the site, or PSE
    is 0 but a PSE activity is at the site. ``test_direct_education`` also flags direct education 0
    with a program activity at the site."""
    p = t.partnerships.filter((F.col("fiscal_year") == cfg.fiscal_year) & area_is("program_area", cfg.snap_area)).select(
        "partnership_id", "is_direct_ed_intervention", "is_pse_intervention", "site_id")
    pa = t.program_activities.filter(areas_contain("program_areas", cfg.snap_area)).select("site_id")
    ia_ids = t.indirect_activities.filter(area_is("program_area", cfg.snap_area)).select("activity_id")
    ia = t.channels.join(ia_ids, "activity_id", "left_semi").select("site_id")
    pse = t.pse_activities.select("site_id")
    out = has_related(p, pa, "site_id", "has_pa")
    out = has_related(out, ia, "site_id", "has_ia")
    out = has_related(out, pse, "site_id", "has_pse")
    de0 = F.coalesce(F.col("is_direct_ed_intervention") == 0, F.lit(False))
    pse0 = F.coalesce(F.col("is_pse_intervention") == 0, F.lit(False))
    cond = (de0 & (F.col("has_ia") == 1)) | (pse0 & (F.col("has_pse") == 1))
    if test_direct_education:
        cond = cond | (de0 & (F.col("has_pa") == 1))
    return out.filter(cond).select("partnership_id", "is_direct_ed_intervention", "is_pse_intervention",
                                   "has_pa", "has_ia", "has_pse")
