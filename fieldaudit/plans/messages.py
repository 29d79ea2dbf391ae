"""Our message catalogue: for every (module, flag), the report tab it belongs to and the text shown
to the record's owner. A code-defined table of a few dozen rows, broadcast where it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GENERAL = "General Information"
CUSTOM = "Custom Data"
EVALUATION = "Evaluation"

# (module, flag, tab, message) in rule order.
CATALOGUE = [
    ("Coalitions", "coalition_no_plan", GENERAL, "Select the action plan this coalition supports."),
    ("Coalitions", "coalition_wrong_area", GENERAL, "Set the program area to SNAP-Ed."),
    ("Coalitions", "coalition_no_goals", CUSTOM, "Select at least one SNAP-Ed grant goal."),
    ("Coalitions", "coalition_no_members", "Coalition Members", "Add the coalition's member organizations."),
    ("Coalitions", "member_no_site", "Coalition Members", "Link each member organization to its site."),
    ("Coalitions", "member_personal_name", "Coalition Members", "List organizations, not individual people, as members."),
    ("Indirect Activities", "indirect_duplicate_type", CUSTOM, "Combine activities of the same type into one record."),
    ("Indirect Activities", "indirect_no_goals", CUSTOM, "Select at least one SNAP-Ed grant goal."),
    ("Indirect Activities", "channel_no_date", "Intervention Channels", "Add the date or period to the channel description."),
    ("Indirect Activities", "channel_newly_reached", "Intervention Channels", "Leave the newly reached count empty."),
    ("Indirect Activities", "channel_no_reach", "Intervention Channels", "Enter the number of people reached."),
    ("Indirect Activities", "channel_duplicate", "Intervention Channels", "Remove the repeated channel entry."),
    ("Indirect Activities", "channel_hard_copy", "Intervention Channels", "Report hard copy materials under a specific channel."),
    ("Partnerships", "partnership_no_plan", GENERAL, "Select the action plan this partnership supports."),
    ("Partnerships", "partnership_no_intervention", GENERAL, "Mark direct education, PSE work, or both."),
    ("Partnerships", "partnership_wrong_area", GENERAL, "Set the program area to SNAP-Ed."),
    ("Partnerships", "partnership_no_goals", CUSTOM, "Select at least one SNAP-Ed grant goal."),
    ("Partnerships", "partnership_no_depth", EVALUATION, "Select the depth of the relationship."),
    ("Program Activities", "session_outside_year", "Sessions", "Move or remove sessions outside the fiscal year."),
    ("Program Activities", "session_no_attendance", "Sessions", "Enter attendance for past sessions."),
    ("Program Activities", "session_zero_attendance", "Sessions", "Check sessions recorded with no attendance."),
    ("Program Activities", "session_duplicate", "Sessions", "Remove sessions entered twice for the same time."),
    ("Program Activities", "session_too_short", "Sessions", "Sessions must last at least 20 minutes."),
    ("Program Activities", "activity_no_goals", CUSTOM, "Select at least one SNAP-Ed grant goal."),
    ("Program Activities", "activity_none_plus_project", CUSTOM, "Do not select None together with a special project."),
    ("Program Activities", "activity_no_intervention", "Setting", "Select the intervention."),
    ("Program Activities", "activity_wrong_intervention", "Setting", "Set the intervention to SNAP-Ed Community Network."),
    ("Program Activities", "activity_vague_setting", "Setting", "Choose a specific setting instead of Other."),
    ("Program Activities", "activity_summed_participants", "Demographics", "Report unique participants, not the sum over sessions."),
    ("PSE Site Activities", "pse_stale_planning", GENERAL, "Update the planning stage for this fiscal year."),
    ("PSE Site Activities", "pse_wrong_area", GENERAL, "Report PSE work under the SNAP-Ed program area."),
    ("PSE Site Activities", "pse_duplicate_site", GENERAL, "Combine PSE records of the same site."),
    ("PSE Site Activities", "pse_wrong_intervention", GENERAL, "Set the intervention to SNAP-Ed Community Network."),
    ("PSE Site Activities", "pse_no_goals", CUSTOM, "Select at least one SNAP-Ed grant goal."),
    ("PSE Site Activities", "assessment_no_baseline_score", "Needs Assessment", "Enter the baseline score."),
    ("PSE Site Activities", "assessment_no_baseline_date", "Needs Assessment", "Enter the baseline date."),
    ("PSE Site Activities", "assessment_no_followup_score", "Needs Assessment", "Enter the follow-up score."),
    ("PSE Site Activities", "assessment_no_followup_date", "Needs Assessment", "Enter the follow-up date."),
    ("PSE Site Activities", "pse_change_no_reach", "Changes Adopted", "Enter the total reach of the adopted changes."),
]


def catalogue(spark: SparkSession) -> DataFrame:
    rows = [(m, f, t, msg, i) for i, (m, f, t, msg) in enumerate(CATALOGUE)]
    return spark.createDataFrame(rows, "module string, flag string, tab string, message string, rule_order int")


def tabs(module: str) -> list[str]:
    out = []
    for m, _, t, _ in CATALOGUE:
        if m == module and t not in out:
            out.append(t)
    return out
