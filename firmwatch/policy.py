"""Risk screening policy: status lists, thresholds and risk rule definitions."""

from dataclasses import dataclass
from datetime import date, timedelta

from firmwatch.functions.sql import sql_literal, is_in

# Company status values from the live API. Dissolution is routine, so it does not count as insolvency.
INSOLVENT_STATUSES = (
    "liquidation",
    "receivership",
    "administration",
    "insolvency-proceedings",
    "voluntary-arrangement",
)
DISSOLVED_STATUS = "dissolved"
STRIKE_OFF_STATUS = "active-proposal-to-strike-off"

# Company status values from the monthly register download.
ACTIVE_REGISTER_STATUS = "Active"
STRIKE_OFF_REGISTER_STATUS = "Active - Proposal to Strike off"
FAILED_REGISTER_STATUSES = (
    "Liquidation",
    "In Administration",
    "Receivership",
    "Voluntary Arrangement",
)

# Catch-all SIC codes that add one point to the risk score of a newly incorporated company.
WATCHED_SECTORS = ("64999", "68209", "82990", "96090", "64209")

# Lookback window for recent appointments, resignations and incorporations.
LOOKBACK_DAYS = 365

# Minimum number of recent officer changes that triggers the turnover flag.
TURNOVER_THRESHOLD = 3

# Minimum insolvent company counts for an officer to be high or medium network risk, and the class labels.
NETWORK_HIGH_THRESHOLD = 10
NETWORK_MEDIUM_THRESHOLD = 5
HIGH_RISK_CLASS = "network_risk_high"
MEDIUM_RISK_CLASS = "network_risk_medium"
NO_RISK_CLASS = "none"

# Minimum score for each risk tier and watchlist colour band, in descending order.
TIERS = (("High", 6), ("Medium", 3), ("Low", 1), ("None", 0))
SCORE_BANDS = (("6+", 6), ("3-5", 3), ("0-2", 0))

# Maps rule weight to severity label.
SEVERITIES = {3: "High", 2: "Medium", 1: "Low"}

# Maps each disclosure flag extracted from accounts to the column holding its evidence quote.
DISCLOSURE_EVIDENCE_COLUMNS = {
    "going_concern": "going_concern_ev",
    "auditor_resignation": "auditor_resign_ev",
    "related_party": "related_party_ev",
}
ACCOUNTS_KINDS = ("full", "dormant", "micro", "abridged", "unknown")

# Quality gates for extracted flags against manual labels. False negatives cost more than false positives.
MIN_RECALL = 0.85
MIN_PRECISION = 0.70


def get_lookback_start(as_of: date, days: int = LOOKBACK_DAYS) -> date:
    """Return the inclusive start date of the lookback window."""
    return as_of - timedelta(days=days)


@dataclass(frozen=True)
class Rule:
    """Definition of an explainable risk flag.

    ``fires``, ``source`` and ``evidence`` are Spark SQL expressions over the columns of
    :func:`firmwatch.operators.scoring.build_risk_signals`; a null ``fires`` result is treated as false.
    A rule with ``published=False`` contributes to the score but is excluded from the report tables by default.
    """

    name: str
    weight: int
    label: str
    report_column: str
    fires: str
    source: str
    evidence: str
    published: bool = True

    @property
    def severity(self) -> str:
        return SEVERITIES[min(max(self.weight, min(SEVERITIES)), max(SEVERITIES))]


# Single source of truth for scoring, the evidence trail and both report tables.
RULES = (
    Rule(
        "f_accounts_overdue",
        weight=3,
        label="Accounts overdue",
        report_column="flag_accounts_overdue",
        fires="coalesce(live_accounts_overdue, accounts_overdue)",
        source="nvl2(live_accounts_overdue, 'live', 'register')",
        evidence="nvl2(live_accounts_overdue, accounts_due_on, accounts_next_due)",
    ),
    Rule(
        "f_conf_stmt_overdue",
        weight=2,
        label="Confirmation overdue",
        report_column="flag_conf_overdue",
        fires="coalesce(live_conf_stmt_overdue, conf_stmt_overdue)",
        source="nvl2(live_conf_stmt_overdue, 'live', 'register')",
        evidence="nvl2(live_conf_stmt_overdue, conf_stmt_due, conf_stmt_next_due)",
    ),
    Rule(
        "f_strike_off",
        weight=3,
        label="Strike-off proposed",
        report_column="flag_strike_off",
        fires=f"live_status = {sql_literal(STRIKE_OFF_STATUS)}",
        source="'live'",
        evidence="live_status",
    ),
    Rule(
        "f_insolvency_history",
        weight=3,
        label="Insolvency history",
        report_column="flag_insolvency",
        fires="has_insolvency_history OR has_been_liquidated",
        source="'live'",
        evidence="if(has_insolvency_history, 'has_insolvency_history', 'has_been_liquidated')",
    ),
    Rule(
        "f_dormant",
        weight=2,
        label="Dormant",
        report_column="flag_dormant",
        fires="company_type = 'dormant'",
        source="'live'",
        evidence="company_type",
    ),
    Rule(
        "f_officer_turnover",
        weight=2,
        label="Officer turnover",
        report_column="flag_officer_turnover",
        fires=f"recent_officer_changes >= {TURNOVER_THRESHOLD}",
        source="'live'",
        evidence="recent_officer_changes",
    ),
    Rule(
        "f_new_watched_sector",
        weight=1,
        label="New in a watched sector",
        report_column="flag_new_watched_sector",
        fires=(
            f"{is_in('sic_code', WATCHED_SECTORS)}"
            " AND coalesce(date_of_creation, incorporation_date) >= lookback_start"
        ),
        source="nvl2(date_of_creation, 'live', 'register')",
        evidence="coalesce(date_of_creation, incorporation_date)",
        published=False,
    ),
    Rule(
        "f_network_risk_high",
        weight=3,
        label="Network risk (high)",
        report_column="flag_network_high",
        fires="network_risk_level = 3",
        source="'history'",
        evidence="worst_officer_id",
    ),
    Rule(
        "f_network_risk_medium",
        weight=2,
        label="Network risk (medium)",
        report_column="flag_network_medium",
        fires="network_risk_level = 2",
        source="'history'",
        evidence="worst_officer_id",
    ),
    Rule(
        "f_going_concern",
        weight=3,
        label="Going concern (AI)",
        report_column="flag_going_concern",
        fires="going_concern",
        source="'accounts'",
        evidence="going_concern_ev",
    ),
    Rule(
        "f_auditor_resignation",
        weight=3,
        label="Auditor resignation (AI)",
        report_column="flag_auditor_resignation",
        fires="auditor_resignation",
        source="'accounts'",
        evidence="auditor_resign_ev",
    ),
    Rule(
        "f_related_party",
        weight=2,
        label="Related party (AI)",
        report_column="flag_related_party",
        fires="related_party",
        source="'accounts'",
        evidence="related_party_ev",
    ),
)
RULES_BY_NAME = {rule.name: rule for rule in RULES}
