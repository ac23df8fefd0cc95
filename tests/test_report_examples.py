"""Test reports on an agent network small enough to verify by hand. All people and payments are synthetic.

Agents 1 and 2 share terminal A, agent 3 has B, agent 4 has no terminal, and X is unassigned.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import (
    JULY_1,
    JULY_2,
    SMALL_DIMENSIONS,
    make_audit_event,
    make_fact_row,
    make_landing_row,
    records,
    make_landing_lines,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillbook.queries import discover_queries
from tillbook.schemas import (
    AGENT_SNAPSHOTS,
    AGENTS,
    COMMISSION_RATES,
    CUSTOMER_SNAPSHOTS,
    EXECUTION_LOGS,
    FACT,
    GEOGRAPHY,
    HEADERS,
    LANDING,
    LANDING_LINES,
)

A, B, X = "TERM-6001", "TERM-6002", "TERM-9"
JUNE_1 = date(2026, 6, 1)
MAY_31 = date(2026, 5, 31)
HARBOUR, RIDGE = "Cluster_HARBOU", "Cluster_RIDGE"


def at(hour: int, second: int = 0, day: int = 1) -> datetime:
    return datetime(2026, 7, day, hour, 0, second)


def paid(
    name: str | None,
    terminal_id: str | None,
    amount,
    fee,
    commission,
    day: date = JULY_1,
    **overrides,
) -> dict:
    amounts = {
        "transaction_amount": amount,
        "fee_charged": fee,
        "agent_commission": commission,
    }
    return make_fact_row(name, day, terminal_id=terminal_id, **amounts, **overrides)


def make_agent(
    agent_id: int, terminal_id: str | None, tier: str, geo_id: int | None, **overrides
) -> dict:
    return (
        dict(
            agent_id=agent_id,
            agent_name=f"N{agent_id}",
            terminal_id=terminal_id,
            tier_level=tier,
            geo_id=geo_id,
        )
        | overrides
    )


PENDING = {"customer_phone": "0666", "kyc_status": "PENDING"}
NETWORK_DIMENSIONS = SMALL_DIMENSIONS | {
    AGENTS: [
        make_agent(1, A, "Gold", 10),
        make_agent(2, A, "Bronze", 20),
        make_agent(3, B, "gold", 10),
        make_agent(4, None, "Bronze", 99),
    ],
    GEOGRAPHY: records(
        GEOGRAPHY,
        (10, HARBOUR, "Harbour", "Coast", "South"),
        (20, RIDGE, "Har-bou Hill", "Hills", "South"),
        (30, None, None, None, None),
    ),
    FACT: [
        paid("T1", A, 25_000, 100, 70, **PENDING),
        paid("T1", A, 25_000, 100, 70, **PENDING),
        paid("T2", B, 50_000, 400, 280, direction="IN", location_cluster=RIDGE),
        paid(
            None, None, None, None, 1, state=None, customer_phone=None, kyc_status=None
        ),
        paid("T1", A, -500, 0, 0, JULY_2, direction="out"),
        paid(
            "T3",
            X,
            75_000,
            400,
            200,
            JULY_2,
            customer_phone="0777",
            kyc_status="approved",
        ),
    ],
    COMMISSION_RATES: records(
        COMMISSION_RATES,
        (1, "gold", JULY_1, 1),
        (2, "gold", JULY_1, Decimal("0.75")),
        (3, "Gold", JULY_2, 1),
    ),
    LANDING: [
        make_landing_row("T1", amount="25000"),
        make_landing_row("T1", at="11:00:00", amount="25000"),
        make_landing_row("T2", terminalid=B, amount="49999.99"),
        make_landing_row(
            "T4", terminalid=X, custphone="0777.0", txntypecode=999, amount="NaN"
        ),
        make_landing_row("T5", at="11:59:59", status="FAILED"),
        make_landing_row("", terminalid="", status="success"),
    ],
    LANDING_LINES: [
        *make_landing_lines("lnd_20260701_2.csv", HEADERS[0], "a", "b", hour=1),
        *make_landing_lines("lnd_20260701_2.csv", HEADERS[0], "a", hour=2),
        *make_landing_lines("lnd_20260702_4.csv", HEADERS[0], "a"),
        *make_landing_lines("lnd_20260703.csv", HEADERS[0]),
    ],
    EXECUTION_LOGS: [
        *[
            make_audit_event("first", "SUCCESS", at(1), run_id=run_id)
            for run_id in ("r1", "r2")
        ],
        *[make_audit_event("next", "RETRY", at(1, 5), run_id="r1")] * 2,
        *[
            make_audit_event("next", status, at(1, 10), run_id="r1")
            for status in ("SUCCESS", "FAILED")
        ],
        make_audit_event("next", "FAILED", at(1, 15), run_id="r2"),
    ],
    AGENT_SNAPSHOTS: [
        make_agent(1, A, "Silver", 10, snapshot_date=JUNE_1, signup_date=MAY_31),
        make_agent(1, A, "Silver", 10, snapshot_date=JULY_1),
        make_agent(1, A, "Gold", 10, snapshot_date=JULY_2),
        *[make_agent(3, B, "gold", 10, snapshot_date=day) for day in (JUNE_1, JULY_2)],
    ],
    CUSTOMER_SNAPSHOTS: records(
        CUSTOMER_SNAPSHOTS,
        (1, "0555", None, None, MAY_31, JUNE_1),
        (2, "0666", "PENDING", None, MAY_31, JUNE_1),
        (3, "0888", "PENDING", None, None, JUNE_1),
        (1, "0555", "APPROVED", "SAVINGS", None, JULY_2),
        (2, "0666", "PENDING", None, None, JULY_2),
        (4, "0777", "approved", None, None, JULY_2),
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    queries = discover_queries()

    def run_report(name: str, table_overrides: dict | None = None):
        """Run the named report on the test network, optionally overriding some of its tables."""
        return queries[name](
            spark,
            write_tables(
                tmp_path_factory.mktemp(name),
                NETWORK_DIMENSIONS | (table_overrides or {}),
            ),
        )

    return run_report


def test_agent_is_dormant_after_thirty_days_unless_new(report):
    fact_rows = [
        make_fact_row(day=MAY_31),
        make_fact_row(day=JULY_1),
        make_fact_row(day=JUNE_1, terminal_id=B),
    ]
    agents = [
        *NETWORK_DIMENSIONS[AGENTS],
        make_agent(5, X, "Gold", 10, signup_date=JUNE_1),
    ]
    result_df = report("dormant_agents", {FACT: fact_rows, AGENTS: agents})
    dormant_agents = collect_sorted_rows(
        result_df, "agent_id", "last_active_date", "idle_days"
    )
    assert dormant_agents == [(1, MAY_31, 30), (2, MAY_31, 30), (4, None, None)]


def test_exactly_half_of_tier_mean_is_not_underperforming(report):
    tables = {AGENTS: [make_agent(1, A, "Gold", 10), make_agent(2, B, "Gold", 10)]}
    tables[FACT] = [paid("T", A, 1, 0, 0, day) for day in (JUNE_1, JULY_1)]
    tables[FACT] += [paid("T", B, 3, 0, 0, JUNE_1), paid("T", B, 4, 0, 0)]
    assert collect_sorted_rows(report("underperforming_agents", tables)) == [
        (JULY_1, 1, A, "Gold", 1, 1, 2.5)
    ]


def test_anomaly_baseline_covers_previous_four_weeks_including_inactive_days(report):
    day, stddev = JUNE_1 + timedelta(28), 28**0.5
    fact_rows = [
        paid("T", A, 28, 0, 0, JUNE_1),
        paid("T", A, 17, 0, 0, day),
        paid("T", A, 9, 0, 0, day, state="Hills"),
    ]
    expected = [
        (day, "Coast", 17, 1, stddev, 16 / stddev, True),
        (day, "Hills", 9, 0, 0, None, False),
    ]
    assert_same_rows(
        collect_sorted_rows(report("liquidity_anomalies", {FACT: fact_rows})), expected
    )


def test_failure_flag_and_risk_score_require_twenty_attempts(report):
    landing_rows = [make_landing_row(status="FAILED"), make_landing_row()] * 10 + [
        make_landing_row(terminalid=B, amount="0")
    ] * 20
    landing_rows += [make_landing_row(terminalid="C")] * 20 + [
        make_landing_row(terminalid=X, status="FAILED")
    ] * 19
    assert collect_sorted_rows(
        report("terminal_failure_rate", {LANDING: landing_rows}).filter("failing"),
        "terminal_id",
    ) == [(A,)]
    scorecard = collect_sorted_rows(
        report("terminal_risk_scorecard", {LANDING: landing_rows})
    )
    assert scorecard == [
        ("C", 20, 0, 0, 0, 0, 3),
        (A, 20, 0.5, 0, 0, 2, 1),
        (B, 20, 0, 1, 0, 2, 1),
    ]
