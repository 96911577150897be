"""Candidate contact reports: renegotiations, follow-ups due and outreach response attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import is_true, max_struct, all_not_null
from funnelkit.functions.dates import on_or_before_day, day_of, days_between
from funnelkit.funnel.codes import DEFAULT_AS_OF
from funnelkit.funnel.events import RECORD_ID_COLUMNS, get_current_records
from funnelkit.funnel.kpis import (
    HELD,
    IS_RENEGOTIATION,
    IS_RESPONSE,
    MATCHINGS,
    OUTREACH,
)
from funnelkit.operators.joins import as_of_join, salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.session import checkpoint
from funnelkit.sources.tables import ROW_TAG, Tables, with_row_tags

# Months after the last interview at which a candidate may be contacted again.
RENEWAL_MONTHS = 6


def detect_renegotiation(
    spark: SparkSession, data_dir: str, *, months: int = RENEWAL_MONTHS
) -> DataFrame:
    """Flag interviews that follow a gap of at least ``months`` or a change of agent.

    ``flag_agrees`` indicates whether the derived flag matches the manually entered ``kind``.
    """
    held_interviews = (
        Tables(spark, data_dir)["interviews"]
        .filter(HELD.counts())
        .filter(all_not_null("candidate_id"))
    )
    order_columns = ["held_at", "interview_id"]
    interviews = running(
        held_interviews.select("candidate_id", *order_columns, "agent_id", "kind"),
        ["candidate_id"],
        order_columns,
        maxima={"previous": F.struct(*order_columns, "agent_id")},
        include_current=False,
    )
    has_long_gap = is_true(
        day_of("held_at") >= F.add_months(day_of("previous.held_at"), months)
    )
    agent_changed = is_true(F.col("agent_id") != F.col("previous.agent_id"))
    is_renegotiation = has_long_gap | agent_changed
    return interviews.select(
        "interview_id",
        F.col("previous.interview_id").alias("previous_id"),
        days_between("previous.held_at", "held_at").alias("gap_days"),
        has_long_gap.alias("long_gap"),
        agent_changed.alias("other_agent"),
        is_renegotiation.alias("is_renegotiation"),
        (is_renegotiation == is_true(IS_RENEGOTIATION.holds())).alias("flag_agrees"),
    )


def renegotiation_due_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    months: int = RENEWAL_MONTHS,
) -> DataFrame:
    """Return unplaced candidates last interviewed at least ``months`` before ``as_of``.

    Includes matching and outreach counts since that interview so agents can gauge recent contact.
    """
    tables = Tables(spark, data_dir)
    placed_candidates = (
        tables["deals"]
        .filter(on_or_before_day("closed_at", as_of))
        .select("candidate_id")
        .distinct()
    )
    due_candidates = (
        tables["interviews"]
        .filter(HELD.counts() & on_or_before_day("held_at", as_of))
        .filter(all_not_null("candidate_id"))
        .groupBy("candidate_id")
        .agg(max_struct("held_at", "interview_id", "agent_id", "source").alias("last"))
        .select(
            "candidate_id",
            F.col("last.held_at").alias("last_held_at"),
            "last.agent_id",
            "last.source",
            F.add_months(day_of("last.held_at"), months).alias("due_on"),
        )
        .filter(F.col("due_on") <= as_of)
        .join(placed_candidates, "candidate_id", "left_anti")
    )
    contacts = union_by_name(
        with_row_tags(tables[kpi.table])
        .filter(on_or_before_day(kpi.time, as_of))
        .select(
            "candidate_id",
            RECORD_ID_COLUMNS[kpi.table],
            F.col(kpi.time).alias("at"),
            ROW_TAG,
        )
        for kpi in (MATCHINGS, OUTREACH)
    )
    counts_since_interview = (
        salted_join(contacts, due_candidates, ["candidate_id"], spread_by=[ROW_TAG])
        .filter(F.col("at") > F.col("last_held_at"))
        .select("candidate_id", "matching_id", "outreach_id")
        .distinct()
        .groupBy("candidate_id")
        .agg(
            F.count("matching_id").alias("matchings_since"),
            F.count("outreach_id").alias("outreach_since"),
        )
    )
    return due_candidates.join(counts_since_interview, "candidate_id", "left").fillna(
        0, ["matchings_since", "outreach_since"]
    )


def outreach_response_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each response matching to the candidate's latest prior offer from that company.

    ``touches`` counts all such offers up to the response, with no lookback limit.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["candidate_id", "company_id"]
    response_matchings = tables["matchings"].filter(IS_RESPONSE["matchings"].holds())
    responses = checkpoint(
        get_current_records("matchings", response_matchings, *join_keys, "requested_at")
    )
    # Few offers get a response, so filter out the rest before the as-of join.
    last_response_times = responses.groupBy(*join_keys).agg(
        F.max("requested_at").alias("last_response_at")
    )
    offers = checkpoint(
        salted_join(
            with_row_tags(tables["outreach"]),
            last_response_times,
            join_keys,
            spread_by=[ROW_TAG],
        )
        .filter(F.col("created_at") <= F.col("last_response_at"))
        .select(*join_keys, "created_at", "outreach_id", "agent_id")
        .distinct()
    )
    attributed_responses = as_of_join(
        responses, offers, join_keys, "requested_at", ["created_at", "outreach_id"]
    )
    return attributed_responses.select(
        "matching_id",
        F.col("found_count").alias("touches"),
        "found.outreach_id",
        F.col("found.agent_id").alias("sender_id"),
        days_between("found.created_at", "requested_at").alias("days_to_response"),
    )
