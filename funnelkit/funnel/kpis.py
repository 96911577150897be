"""KPI definitions, shared by all reports to keep them consistent.

The funnel stages are interview, matching, approval, proposal, setting (a formal negotiation is
scheduled) and deal. A candidate reaches a company by one of three routes: as the agent's own
candidate, as another agent's candidate, or by responding to outreach.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.criteria import (
    Criterion,
    all_of,
    blank,
    equal,
    non_blank,
    not_equal,
    one_of,
)
from funnelkit.funnel.codes import OTHER, OWN, PART_TIME, RESPONSE_TAG


@dataclass(frozen=True)
class Kpi:
    """A count of the records in ``table`` that meet all ``criteria``, dated by column ``time``."""

    name: str
    table: str
    time: str
    criteria: tuple[Criterion, ...] = ()

    def named(self, name: str) -> Kpi:
        """Return a copy of this KPI with a different name."""
        return replace(self, name=name)

    def narrowed(self, *criteria: Criterion) -> Kpi:
        """Return a copy of this KPI with additional filter criteria."""
        return replace(self, criteria=(*self.criteria, *criteria))

    def columns(self) -> list[str]:
        """Return the source columns that this KPI depends on."""
        return [self.time, *[criterion.column for criterion in self.criteria]]

    def counts(self) -> Column:
        """Return a predicate for records that have an event time and meet all criteria."""
        return F.col(self.time).isNotNull() & all_of(self.criteria)


WAS_HELD = not_equal("kind", 0)
IS_VALID = equal("valid", 1)
IS_APPROVED = equal("judgement", 1)
IS_PROPOSED = non_blank("client_status")
IS_OWN = equal("ownership", OWN)
IS_OTHER = equal("ownership", OTHER)

# "New" is defined differently for interviews, for cases, and for people and deals.
IS_NEW_INTERVIEW = equal("kind", 1)
IS_NEW_CASE = one_of("kind", 0, 1)
NOT_RENEGOTIATION = not_equal("kind", 2)
IS_RENEGOTIATION = equal("kind", 2)

# Per-table criteria that identify the response route, and the weekly report's filters to exclude it.
IS_RESPONSE = {
    "matchings": equal("status_reason", RESPONSE_TAG),
    "proposals": non_blank("response_id"),
    "negotiations": equal("response_tag", RESPONSE_TAG),
}
NOT_RESPONSE = {
    "matchings": not_equal("status_reason", RESPONSE_TAG),
    "proposals": blank("response_id"),
    "negotiations": blank("response_tag"),
}
OWN_ROUTE = {table: (IS_OWN, criterion) for table, criterion in NOT_RESPONSE.items()}
# Settings for other agents' candidates have no response filter, so they overlap the response route.
OTHER_ROUTE = {
    "matchings": (IS_OTHER, NOT_RESPONSE["matchings"]),
    "proposals": (IS_OTHER, NOT_RESPONSE["proposals"]),
    "negotiations": (IS_OTHER,),
}

# Funnel stage KPIs across all routes.
BOOKED = Kpi("booked", "interviews", "booked_at")
HELD = Kpi("held", "interviews", "held_at", (WAS_HELD,))
MATCHINGS = Kpi("matchings", "matchings", "requested_at")
APPROVALS = Kpi("approvals", "proposals", "judged_at", (IS_APPROVED,))
PROPOSALS = Kpi("proposals", "proposals", "client_status_at", (IS_PROPOSED,))
SETTINGS = Kpi("settings", "negotiations", "set_at")
CASES = SETTINGS.narrowed(IS_VALID).named("cases")
DEALS = Kpi("deals", "deals", "closed_at")
OUTREACH = Kpi("outreach", "outreach", "created_at")

# Criteria for the headline cases and deals in the scorecard's total block.
NOT_PART_TIME = not_equal("staff_class", PART_TIME)
HAS_SIDE = not_equal("sides", 0)
HEADLINE_CRITERIA = {
    CASES.name: (NOT_PART_TIME,),
    DEALS.name: (NOT_PART_TIME, HAS_SIDE),
}


def _own_route_kpi(stage: Kpi) -> Kpi:
    return stage.narrowed(*OWN_ROUTE[stage.table]).named(f"own_{stage.name}")


def _other_route_kpi(stage: Kpi) -> Kpi:
    return stage.narrowed(*OTHER_ROUTE[stage.table]).named(f"other_{stage.name}")


def _response_route_kpi(stage: Kpi) -> Kpi:
    return stage.narrowed(IS_RESPONSE[stage.table]).named(f"response_{stage.name}")


OWN_INTERVIEWS = Kpi("own_interviews", "interviews", "held_at", (IS_NEW_INTERVIEW,))
OWN_MATCHINGS = _own_route_kpi(MATCHINGS)
OWN_APPROVALS = _own_route_kpi(APPROVALS)
OWN_PROPOSALS = _own_route_kpi(PROPOSALS)
OWN_SETTINGS = _own_route_kpi(SETTINGS)
OTHER_SETTINGS = _other_route_kpi(SETTINGS)
RESPONSES = Kpi(
    "responses",
    "proposals",
    "judged_at",
    (non_blank("judgement"), IS_RESPONSE["proposals"]),
)

# The weekly report's 13 KPIs, grouped by route in report order.
OWN_KPIS = (OWN_INTERVIEWS, OWN_MATCHINGS, OWN_APPROVALS, OWN_PROPOSALS, OWN_SETTINGS)
RESPONSE_KPIS = (
    OUTREACH,
    RESPONSES,
    _response_route_kpi(PROPOSALS),
    _response_route_kpi(SETTINGS),
)
OTHER_KPIS = (
    _other_route_kpi(MATCHINGS),
    _other_route_kpi(APPROVALS),
    _other_route_kpi(PROPOSALS),
    OTHER_SETTINGS,
)
WEEKLY_KPIS = (*OWN_KPIS, *RESPONSE_KPIS, *OTHER_KPIS)

# The same KPIs with mutually exclusive routes, so settings are not double-counted.
EXCLUSIVE_WEEKLY_KPIS = tuple(
    (
        kpi.narrowed(not_equal("response_tag", RESPONSE_TAG))
        if kpi is OTHER_SETTINGS
        else kpi
    )
    for kpi in WEEKLY_KPIS
)

# The weekly report's conversion rates, as (numerator, denominator) pairs.
WEEKLY_RATES = {
    "rate_matching_approval": (OWN_APPROVALS, OWN_MATCHINGS),
    "rate_approval_proposal": (OWN_PROPOSALS, OWN_APPROVALS),
    "rate_proposal_setting": (OWN_SETTINGS, OWN_PROPOSALS),
    "rate_interview_setting": (OWN_SETTINGS, OWN_INTERVIEWS),
}
