"""Report settings.

All dates are explicit: no report reads the clock. ``ReportConfig()`` holds the defaults of the
2024 fiscal year (1 October 2023 to 30 September 2024) with the monthly run on 13 October 2024.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _previous_month_start(day: dt.date) -> dt.date:
    first = day.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


# Organisation words that mark a coalition member name as an organisation rather than a person.
ORGANISATION_WORDS = (
    "University", "Hospital", "YMCA", "Center", "County", "Elementary", "Foundation",
    "Church", "Club", "Daycare", "Housing", "SNAP-Ed",
)

# Survey quarter labels of the fiscal year, Q1 to Q4, as respondents see them.
SURVEY_QUARTER_LABELS = (
    "Quarter 1 (October-December)",
    "Quarter 2 (January-March)",
    "Quarter 3 (April-June)",
    "Quarter 4 (July-September)",
)

# The indirect channel label that the audit asks staff not to use.
HARD_COPY_CHANNEL = (
    "Hard copy materials (e.g. flyers, pamphlets, activity books, posters, banners, postcards, "
    "recipe cards, or newsletters for mailings)"
)

# Fields of a drafted partnership that its owner fills in, and what they say until then.
DRAFT_FIELDS = (
    "relationship_depth", "assistance_received", "assistance_provided", "assistance_received_funding",
    "assessment_tool", "accomplishments", "lessons_learned",
)
TO_COMPLETE = "To be completed"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the reports.

    fiscal_year: the year ending 30 September of that calendar year.
    as_of: run date of the monthly reports; the report month is the calendar month before it.
    scorecard_as_of: run date of the staff scorecard; its window runs from the first of the
        previous month to the day before the run date, both inclusive.
    quarter_bounds: five dates making four half-open cumulative reporting quarters.
    draft_values: values for drafted partnerships that replace those of ``draft_defaults``.
    """

    fiscal_year: int = 2024
    as_of: dt.date = dt.date(2024, 10, 13)
    scorecard_as_of: dt.date = dt.date(2024, 10, 11)
    quarter_bounds: tuple[dt.date, ...] | None = None
    report_quarter: int = 4
    snap_area: str = "SNAP-Ed"
    fcs_area: str = "Family Consumer Science"
    network_intervention: str = "SNAP-Ed Community Network"
    test_pattern: str = "(?i)test"
    placeholder_sites: tuple[str, ...] = ("abc placeholder",)
    agency_domain: str = "ext.example.edu"
    partner_domain: str = "cphp.example.org"
    partner_unit_label: str = "CPHP (District)"
    central_team: str = "central-team"
    fallback_recipient: str = "fallback"
    organisation_words: tuple[str, ...] = ORGANISATION_WORDS
    hard_copy_channel: str = HARD_COPY_CHANNEL
    deep_relationships: tuple[str, ...] = ("Coalition", "Collaboration", "Coordination")
    vacancy_names: tuple[str, ...] = ("N/A", "NEW", "OPEN")
    needs_assessment: str = "Needs assessment/environmental scan"
    min_session_minutes: int = 20
    message_sep: str = "\n"
    draft_values: dict[str, str] = field(default_factory=dict)

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.fiscal_year - 1, 10, 1)

    @property
    def year_end(self) -> dt.date:
        return dt.date(self.fiscal_year, 9, 30)

    @property
    def bounds(self) -> tuple[dt.date, ...]:
        if self.quarter_bounds is not None:
            return tuple(self.quarter_bounds)
        y = self.fiscal_year
        # Quarters close with ten grace days for late entry; the year closes on 18 October.
        return (dt.date(y - 1, 10, 1), dt.date(y, 1, 11), dt.date(y, 4, 11), dt.date(y, 7, 11), dt.date(y, 10, 18))

    @property
    def month_start(self) -> dt.date:
        """First day of the report month (the month before ``as_of``)."""
        return _previous_month_start(self.as_of)

    @property
    def month_end(self) -> dt.date:
        """First day after the report month."""
        return self.as_of.replace(day=1)

    @property
    def report_month(self) -> str:
        return self.month_start.strftime("%Y-%m")

    @property
    def correction_deadline(self) -> dt.date:
        return self.as_of.replace(day=19)

    @property
    def window_start(self) -> dt.date:
        return _previous_month_start(self.scorecard_as_of)

    @property
    def window_end(self) -> dt.date:
        """Last day (inclusive) of the scorecard window: the tenth of the run month."""
        return self.scorecard_as_of.replace(day=10)

    @property
    def survey_quarter(self) -> int:
        """Fiscal quarter of the report month: December, March, June, September close Q1..Q4.

        Any other month falls back to the last closed quarter of the year, Q4.
        """
        m = self.month_start.month
        return {12: 1, 3: 2, 6: 3, 9: 4}.get(m, 4)

    @property
    def survey_quarter_label(self) -> str:
        return SURVEY_QUARTER_LABELS[self.survey_quarter - 1]

    @property
    def draft_defaults(self) -> dict[str, str]:
        """Values of a drafted partnership: the year's plan, and the fields its owner has to fill in."""
        plan = {"action_plan_name": f"Nutrition education plan {self.fiscal_year - 1}-{self.fiscal_year}"}
        return plan | dict.fromkeys(DRAFT_FIELDS, TO_COMPLETE) | self.draft_values

    @property
    def former_staff_domain(self) -> str:
        return "@" + self.agency_domain
