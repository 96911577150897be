"""Code values used in the company's records. Strings are always compared by exact match."""

from datetime import date

# Candidate ownership: the agent's own candidate, or another agent's.
OWN = "自"
OTHER = "他"
# Tags on a matching: outreach response, auto-approved, expired.
RESPONSE_TAG = "#反響承認#"
AUTO_APPROVED_TAG = "#自動承認#"
EXPIRED_TAG = "#期限満了#"
# Staff classes: regular and part-time (semi-regular). Part-time staff are reported separately.
REGULAR = "regular"
PART_TIME = "半常勤"
# Roles, in order: two candidate-side roles, company-side, company development, support.
COMPANY_SIDE_ROLE = "ミドル企業"
ROLES = ("ミドル候A", "ミドル候B", COMPANY_SIDE_ROLE, "フロント", "サポート")
# Roles with this prefix count as agents.
AGENT_ROLE_PREFIX = "ミドル"

# Candidate acquisition channels, in report display order.
SOURCES = ("partner", "in_house", "ads", "hr_referral", "directory", "other")
ADS = "ads"
# Negotiation grades, from most to least likely to close.
GRADES = ("A", "B", "C")

# Report labels for a blank code, an agent without a unit, and the total block.
UNKNOWN = "unknown"
UNASSIGNED = "unassigned"
TOTAL = "total"

# Reporting date used when the caller does not provide one.
DEFAULT_AS_OF = date(2026, 8, 18)
