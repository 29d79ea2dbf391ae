"""fieldaudit: audits and reports over community nutrition-education program records, on Spark.

The library reads the record system's table exports (program activities and their sessions, indirect
activities and their channels, coalitions, partnerships, PSE site work, sites, users, staff rosters and
survey responses) and produces:

* rule-based data-quality findings for the monthly corrections report (``plans.corrections``),
* cumulative fiscal-quarter evaluation metrics (``plans.evaluation``),
* staff activity scorecards (``plans.scorecard``),
* reconciliation reports: partnership gaps, intervention mismatches, survey compliance, new sites,
* per-owner notification outboxes (``plans.outbox``),
* consistent de-identification of whole datasets (``plans.masking``),
* snapshot, schema and codebook comparisons (``plans.compare``),
* validated landing of daily exports (``sources.ingest``).

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, joins, aggregates and windows; nothing collects record rows to the driver.
"""

from fieldaudit.config import ReportConfig

__all__ = ["ReportConfig"]
