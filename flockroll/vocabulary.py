"""Status, role and threshold constants for membership records."""

from datetime import date, timedelta

# Default report date when the caller passes no ``as_of``.
REPORT_DATE = date(2026, 7, 1)

# Grace period: a person observed up to this long before a pull still counts as present in it.
PRESENCE_GRACE = timedelta(hours=1)

# Inactivity threshold after which a unit is reported as silent. Exports arrive roughly weekly.
SILENCE_HOURS = 240

# A pull with less than this percentage of the expected people is probably truncated.
COMPLETE_PERCENT = 80

# Member statuses in report order, with their display labels.
MEMBER_STATUS_LABELS = {
    "active": "Active",
    "active_ready_to_serve": "Active - Ready to Serve",
    "active_serving": "Active - Serving",
    "active_hold": "Active - Hold",
    "less_active": "Less-Active",
    "not_active_contact_ok": "Not Active - Contact OK",
    "unknown": "Unknown",
    "do_not_contact": "Do NOT Contact",
    "do_not_contact_hostile": "Do NOT Contact - Hostile",
    "check_for_moved_out": "Check for Moved Out",
    "moved_out": "Moved Out",
    "deceased": "Deceased",
    "on_mission": "On Mission",
    "name_removed": "Name Removed",
    "name_removal_requested": "Name Removal Requested",
}
MEMBER_STATUSES = tuple(MEMBER_STATUS_LABELS)
NEW_MEMBER_STATUS = "unknown"

# Member statuses that explain why someone is absent from an export.
TERMINAL_STATUSES = (
    "moved_out",
    "deceased",
    "on_mission",
    "name_removed",
    "name_removal_requested",
)

# Household statuses. Only an import may set ``MOVEOUT_FLAG``.
MOVEOUT_FLAG = "Check for Moved Out"
HOUSEHOLD_STATUSES = (
    "Active",
    "Less Active",
    "Not Active",
    "Unknown",
    "Do NOT Contact",
    "Do NOT Contact - Hostile",
    "Moved Out",
    MOVEOUT_FLAG,
)
UNKNOWN_HOUSEHOLD_STATUS = "Unknown"
NO_OUTREACH_STATUSES = (
    "Do NOT Contact",
    "Do NOT Contact - Hostile",
    "Moved Out",
    MOVEOUT_FLAG,
)

# Deprecated statuses mapped to their replacements.
RETIRED_HOUSEHOLD_STATUSES = {
    "Active - Serving": "Active",
    "Active - Ready to Serve": "Active",
    "Active - Hold": "Active",
    "Less-Active": "Less Active",
    "Not Active - Contact OK": "Not Active",
    "Not Active - Unknown": "Unknown",
}
RETIRED_MEMBER_STATUSES = {"not_active_unknown": "unknown"}

# The standard workflow of a calling assignment, followed by the statuses outside that workflow.
CALLING_FLOW = (
    "Discussing",
    "Proposed",
    "Approved",
    "Extended",
    "Accepted",
    "Sustained",
    "Set Apart",
    "Active",
    "Pending Release",
    "Released",
)
ASSIGNMENT_STATUSES = (*CALLING_FLOW, "On Hold", "Declined", "Withdrawn")

# Assignment statuses of current and former holders of a calling.
SERVING_STATUSES = ("Set Apart", "Active", "Pending Release", "Released")

# The column that stores the transition date for each status.
STEP_DATES = {
    "Approved": "approved_date",
    "Extended": "extended_date",
    "Accepted": "accepted_date",
    "Sustained": "sustained_date",
    "Set Apart": "set_apart_date",
    "Released": "released_date",
}

# Assignment statuses that still require action, in queue order.
QUEUE_STATUSES = (
    "Discussing",
    "Proposed",
    "Approved",
    "Extended",
    "Accepted",
    "Sustained",
    "Set Apart",
    "On Hold",
    "Pending Release",
)
INTERVIEW_GROUP = "bishopric"

# Callings whose holders must not see the plans to replace them.
PRESIDENCIES = (
    "Relief Society President",
    "Elders Quorum President",
    "Sunday School President",
    "Young Women President",
    "Primary President",
)

# Rank of each role. A lower number grants broader access.
ROLE_RANKS = {
    "bishop": 1,
    "rs_president": 2,
    "eq_president": 2,
    "bishopric": 3,
    "exec_sec": 3,
    "ward_clerk": 3,
    "org_president": 4,
    "ward_council": 5,
}
BISHOPRIC_ROLES = ("bishop", "bishopric")
OFFICE_ROLES = ("bishop", "bishopric", "exec_sec", "ward_clerk")
LEADERSHIP_ROLES = ("bishop", "rs_president", "eq_president")
SENIOR_ROLES = (*OFFICE_ROLES, "rs_president", "eq_president")
ASSIGNABLE_ROLES = ("bishop", "bishopric", "org_president", "ward_council")

# Maximum rank number allowed to view a visit at each sensitivity level.
SENSITIVITY_RANKS = {
    "bishop_only": 1,
    "leadership": 2,
    "bishopric": 3,
    "ward_council": 5,
}

VISIT_TYPES = (
    "Home Visit",
    "Phone Call",
    "Text Message",
    "In-Person Meeting",
    "Email",
    "Sacrament",
    "Interview",
    "Other",
)
TASK_PRIORITIES = ("Low", "Medium", "High", "Urgent")
TASK_STATUSES = ("Not Started", "In Progress", "Completed", "Abandoned")
OPEN_TASK_STATUSES = ("Not Started", "In Progress")
GENDERS = ("M", "F")

# Constraints on proposed ministers: eligibility, ministering type, and maximum household count and distance.
MINISTER_STATUSES = ("active", "active_ready_to_serve", "active_serving")
MINISTER_AGE = 18
MINISTERING_BY_GENDER = {"M": "brothers", "F": "sisters"}
MAX_MINISTERING_LOAD = 5
MAX_MINISTERING_M = 25_000.0

ADDRESS_FIELDS = ("address", "city", "state", "zip")
CONTACT_FIELDS = ("individual_phone", "individual_email", *ADDRESS_FIELDS)

# Value of ``synced_by`` when a contact change was closed by an import rather than a clerk.
IMPORT_ACTOR = "lcr-import"
