"""Small edge-case tables with nulls, ties, duplicates and unusual strings. All data is synthetic and deliberately dirty.

Values are drawn from low-cardinality lists to force key collisions and exercise tie-breaking.
"""

import random
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache
from itertools import product

from tests.building import records
from tillbook.schemas import (
    AGENT_SNAPSHOTS,
    AGENTS,
    ARCHIVE,
    CELLS,
    COMMISSION_RATES,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    EXECUTION_LOGS,
    FACT,
    GEOGRAPHY,
    HEADERS,
    LANDING,
    LANDING_LINES,
    TRANSACTION_TYPES,
    Table,
)

MISSING = [None, ""]
EDGE_CASE_STRINGS = [
    *MISSING,
    *[
        " padded ",
        "\t",
        "a,b",
        '"quoted"',
        '"',
        'say "hi", \\',
        "back\\slash",
        "#hash",
        "null",
        "x" * 5000,
    ],
    *["two\nlines", "cr\rlf\r\n", "nul\0byte", "é", "￮", "\U0001f600"],
]

TERMINALS = [f"TERM-{6000 + number}" for number in range(1, 15)]
PHONES = [f"0800{number:02}" for number in range(40)]
AMOUNTS = ["500", "500.0", "9000.5", "10000", "25000.00", "75000.01", "200000"]
EDGE_CASE_AMOUNTS = [
    *MISSING,
    "NaN",
    "1e4",
    "-5",
    "0",
    "-0.0",
    "1.005",
    " 5",
    "5\n",
    "+5",
    "5.",
    ".5",
    "٥",
]
EDGE_CASE_AMOUNTS += ["9" * 12, "9" * 13]
EDGE_CASE_TIMESTAMPS = [
    "{day}",
    "{day}T10:00:00",
    "{day} 24:00:00",
    "{day} 10:00:60",
    "{day} 1:00:00",
    "{day} 10:00:00\n",
]
EDGE_CASE_TIMESTAMPS += [
    "INVALID_TIMESTAMP",
    "2035-12-31 10:00:00",
    "2026-02-30 10:00:00",
    "0001-01-01 00:00:00",
    "",
]

# Offsets near midnight, at the boundaries of time-based rules, and in the daylight saving gap on March 8.
OFFSET_SECONDS = [
    0,
    1,
    299,
    300,
    301,
    599,
    600,
    900,
    1801,
    7199,
    9000,
    10801,
    85499,
    85800,
    86100,
    86399,
]
BATCH_DATES = [date(2026, 7, day) for day in (1, 2, 3, 24, 25)] + [date(2026, 3, 8)]
FACT_DATES = [
    date(2026, *day)
    for day in [
        (2, 1),
        (2, 20),
        (3, 7),
        (3, 8),
        (3, 31),
        (4, 1),
        (5, 31),
        (6, 1),
        (6, 16),
    ]
]
FACT_DATES += [date(2026, 6, 30), date(2026, 7, 1)]
SNAPSHOT_DATES = [
    date(2026, 2, 20),
    date(2026, 3, 15),
    date(2026, 4, 1),
    date(2026, 6, 20),
]
TASKS = ["load_landing", "build_staging", "merge_fact", "archive_files"]


class RandomDataGenerator(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list = MISSING, share: float = 0.08
    ):
        return self.choice(edge_cases if self.random() < share else common_values)

    def moment(self, day: date) -> datetime:
        return datetime.combine(day, time()) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def terminal(self) -> str | None:
        return self.mostly(
            TERMINALS[:1] * 10 + TERMINALS[:12],
            [*MISSING, "term-6001", " TERM-6001", "TERM-9"],
        )

    def phone(self) -> str | None:
        return self.mostly(PHONES[:1] * 20 + PHONES, [*MISSING, "0800.0", "unknown"])

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with 10% duplicated and 25 extra copies of the first row."""
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 25
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


@cache
def odd_tables(seed: int = 1) -> dict[Table, list[dict]]:
    dice = RandomDataGenerator(seed)
    fact_rows = dice.with_repeats(
        [_random_fact_row(dice, dice.choice(FACT_DATES)) for _ in range(1200)]
    )
    archive_rows = [
        row for row in fact_rows if row["transaction_date"] == FACT_DATES[0]
    ]
    archive_rows += dice.with_repeats(
        [row for row in fact_rows if row["transaction_date"] == FACT_DATES[1]][::2]
    )
    archive_rows += [
        _random_fact_row(dice, dice.choice([date(2026, 1, 31), date(2026, 2, 2)]))
        for _ in range(50)
    ]
    agents = [_random_agent(dice, number) for number in range(1, 21)]
    customers = [_random_customer(dice, number) for number in range(1, 41)]
    return {
        LANDING: dice.with_repeats(
            [_random_landing_row(dice, dice.choice(BATCH_DATES)) for _ in range(1500)]
        ),
        LANDING_LINES: _random_landing_lines(dice)
        + _random_payment_uploads(RandomDataGenerator(seed)),
        FACT: fact_rows,
        replace(FACT, name=ARCHIVE.name): archive_rows,
        AGENTS: agents,
        CUSTOMERS: customers,
        AGENT_SNAPSHOTS: _random_snapshots(dice, agents, _random_agent),
        CUSTOMER_SNAPSHOTS: _random_snapshots(dice, customers, _random_customer),
        GEOGRAPHY: records(
            GEOGRAPHY,
            (1, "Cluster_RIVERS", "Riverside East", "Coast", "South"),
            (2, "Cluster_RIVERS", "River-side/West", "Hills", "South"),
            (3, "Cluster_OLD", "é straße", "Hills", None),
            (4, None, None, None, "North"),
            (5, "", "", "", ""),
            (6, "Cluster_EMPTY", "Empty", "Desert", "West"),
        ),
        TRANSACTION_TYPES: records(
            TRANSACTION_TYPES,
            (101, "Deposit", "IN", True),
            (102, "Withdrawal", "OUT", True),
            (103, None, "out", True),
            (104, "Balance", None, False),
            (105, "", "OUT", None),
        ),
        EXECUTION_LOGS: dice.with_repeats(
            [_random_audit_event(dice) for _ in range(120)]
        ),
        COMMISSION_RATES: [_random_rate(dice, number) for number in range(30)],
    }


def _random_landing_row(dice: RandomDataGenerator, day: date) -> dict:
    event_date = day - timedelta(dice.mostly([0], [-1, 1, 1, 2, 3, 7, 8], 0.15))
    phone = dice.phone()
    return {
        "txid": dice.mostly([f"T{number}" for number in range(90)], EDGE_CASE_STRINGS),
        "createdat": dice.mostly(
            [str(dice.moment(event_date))],
            [None, *[template.format(day=day) for template in EDGE_CASE_TIMESTAMPS]],
        ),
        "terminalid": dice.terminal(),
        "custphone": phone
        and dice.mostly([f"{phone}.0", phone], [".0", f"{phone}.0\n"], 0.02),
        "txntypecode": dice.mostly([101, 102, 102], [103, 104, 105, 999, None], 0.15),
        "amount": dice.mostly(AMOUNTS, EDGE_CASE_AMOUNTS),
        "fee_charged": dice.mostly(
            ["5", "5.00", "5.01", "5.02", "45.00", "100", "1000"],
            EDGE_CASE_AMOUNTS,
            0.2,
        ),
        "status": dice.mostly(
            ["SUCCESS"],
            ["FAILED"] * 8 + [*MISSING, "success"],
            0.85 if day.day == 3 else 0.3,
        ),
        "source_file": dice.mostly(
            [f"lnd_{day:%Y%m%d}_{n}.csv" for n in (1, 2)],
            ["../a b*.csv", "x" * 300],
            0.005,
        ),
        "batch_date": day,
    }


def _random_fact_row(dice: RandomDataGenerator, day: date) -> dict:
    timestamp = dice.moment(day)
    fee = dice.mostly(
        [Decimal(5), Decimal("100.05")], [None, Decimal("-0.05"), Decimal(0)]
    )
    return {
        "transaction_id": dice.mostly(
            [f"T{number}" for number in range(90)], EDGE_CASE_STRINGS + [None] * 10
        ),
        "transaction_timestamp": dice.mostly(
            [timestamp], [None, datetime(2035, 1, 1), timestamp.replace(microsecond=7)]
        ),
        "agent_name": dice.mostly(["Ana"], share=0.2),
        "terminal_id": dice.terminal(),
        "location_cluster": dice.mostly(["A", "B", "C", "￮", "\U0001f600"]),
        "state": dice.mostly(["Coast", "Hills"]),
        "customer_phone": dice.phone(),
        "kyc_status": dice.mostly(["APPROVED", "PENDING"], [*MISSING, "approved"]),
        "transaction_name": dice.mostly(["Withdrawal"], [*MISSING, "Deposit"], 0.2),
        "direction": dice.mostly(["IN", "OUT"], [*MISSING, "out"]),
        "transaction_amount": dice.mostly(
            [500, 25_000, 25_000], [None, 0, -500, Decimal("499.99"), 50_000], 0.15
        ),
        "fee_charged": fee,
        "agent_commission": dice.mostly(
            [fee and fee * Decimal("0.7")], [None, Decimal("1.2345")]
        ),
        "transaction_date": day,
    }


def _random_agent(dice: RandomDataGenerator, number: int) -> dict:
    return {
        "agent_id": number,
        "agent_name": dice.mostly([f"Agent {number}"], share=0.2),
        "business_name": EDGE_CASE_STRINGS[number % len(EDGE_CASE_STRINGS)],
        "terminal_id": dice.mostly(
            [f"TERM-{6000 + number}"], [*MISSING, *TERMINALS[:3], "term-6001"], 0.3
        ),
        "tier_level": dice.mostly(
            ["Bronze", "Silver", "Gold"], [*MISSING, "gold"], 0.2
        ),
        "signup_date": dice.choice(
            [None, date(2025, 1, 1), date(2026, 3, 1), date(2026, 6, 1)]
        ),
        "geo_id": dice.mostly([1, 2, 3, 4, 5], [None, 99], 0.2),
    }


def _random_customer(dice: RandomDataGenerator, number: int) -> dict:
    return {
        "customer_id": number,
        "customer_phone": dice.mostly(PHONES[1:], share=0.15),
        "kyc_status": dice.mostly(["APPROVED", "PENDING"], [*MISSING, "approved"], 0.2),
        "account_type": dice.mostly(["SAVINGS", "CURRENT"]),
        "registration_date": dice.choice([None, date(2025, 1, 1), date(2025, 1, 2)]),
    }


def _random_snapshots(
    dice: RandomDataGenerator, current_records: list[dict], record_factory
) -> list[dict]:
    """Generate a snapshot for each snapshot date, randomly changing or omitting records."""
    return [
        dice.mostly([record], [record_factory(dice, number)], 0.3)
        | {"snapshot_date": day}
        for day in SNAPSHOT_DATES
        for number, record in enumerate(current_records, 1)
        if dice.random() < 0.85
    ]


def _random_rate(dice: RandomDataGenerator, number: int) -> dict:
    return {
        "rate_id": number,
        "tier_level": dice.mostly(["Bronze", "Gold"], [*MISSING, "gold"], 0.2),
        "valid_from": dice.mostly(
            FACT_DATES[2:], [None, date(2026, 3, 15), date(2030, 1, 1)], 0.2
        ),
        "commission_rate": dice.mostly(
            [Decimal("0.6555"), Decimal("0.75"), Decimal(0)], [None], 0.2
        ),
    }


def _random_audit_event(dice: RandomDataGenerator) -> dict:
    day = dice.choice([*BATCH_DATES[:4], date(2026, 8, 1), date(2026, 8, 4)])
    return {
        "run_id": dice.mostly(
            [f"{prefix}_{day}" for prefix in ("first", "second")], ["", "shared"]
        ),
        "logical_date": day,
        "task_id": dice.mostly(TASKS, ["MERGE_FACT", ""]),
        "target_table": dice.choice(
            ["lnd_1", "lnd_2", "stg_1", "fact_x", "lndx", "LND_1", None]
        ),
        "rows_processed": dice.choice([None, 0, 7]),
        "execution_status": dice.mostly(
            ["SUCCESS"], ["RETRY", "FAILED", "FAILED", "success"], 0.3
        ),
        "created_at": datetime(2026, 8, 5)
        + timedelta(seconds=dice.choice([0, 0, 1, 2.5, 60, 3600])),
    }


def _random_landing_lines(dice: RandomDataGenerator) -> list[dict]:
    file_names = [
        "lnd_20260801_1.csv",
        "lnd_20260801_2.csv",
        "lnd_20260801_3.csv",
        "lnd_20260804.csv",
        "lnd_20260803_2.csv",
    ]
    file_names += [
        "lnd_20260801_4.csv",
        "lnd_20260231.csv",
        "lnd_20260801.csv\n",
        "lnd_20260801.csv.tmp",
        "../up",
        "",
    ]
    invalid_headers = [
        None,
        "",
        f"{HEADERS[0]}\r\r",
        HEADERS[0].upper(),
        "createdat,txid,a,b,c,d,e,f",
    ]
    lines = ["T1,a,b,c,101,5,1,SUCCESS", ' T2 ,"a,b","",,#,\\,é, ', ",,,,,,,"]
    lines += ["#,2,3,4,5,6,7,8\r", "1,2,3,4,5,6,7,8\r\r"]
    lines += [
        *MISSING,
        *HEADERS,
        "\r",
        " ",
        "1,2,3",
        "1,2,3,4,5,6,7,8,",
        '"a\\",2,3,4,5,6,7,"8,9"',
        "1,2,3,4,5,6,7,\0",
    ]
    rows = []
    for gateway in ["north", "so uth/..", "_hidden"]:
        for file_name in dice.sample(file_names, 8):
            for hour in dice.sample([-5, 0, 5], dice.choice([1, 1, 2])):
                header = dice.mostly(
                    [*HEADERS, f"{HEADERS[0]}\r"], invalid_headers, 0.2
                )
                upload_key = (
                    gateway,
                    file_name,
                    datetime(2026, 8, 5) + timedelta(hours=hour),
                )
                numbered_lines = enumerate(
                    [header, *dice.choices(lines, k=dice.choice([0, 9, 20]))],
                    dice.mostly([1], [2]),
                )
                rows += [(*upload_key, *line) for line in numbered_lines]
    return records(LANDING_LINES, *rows)


def _random_payment_uploads(dice: RandomDataGenerator) -> list[dict]:
    """Generate payment file uploads with duplicates across gateways and frequent re-uploads."""
    rows = []
    for day in (date(2026, 8, 1), date(2026, 8, 2)):
        csv_rows = [
            [str(row[column] or "") for column in CELLS]
            for row in (_random_landing_row(dice, day) for _ in range(80))
        ]
        lines = [
            ",".join(row)
            for row in csv_rows
            if not set('\n"').intersection("".join(row))
        ]
        for gateway, number in product(["east", "West side", "é" * 200], (1, 2, 3)):
            for hour in range(dice.choice([1, 2, 3])):
                upload_key = (
                    gateway,
                    f"lnd_{day:%Y%m%d}_{number}.csv",
                    datetime(2026, 8, 5, hour),
                )
                file_lines = [
                    dice.mostly(list(HEADERS), ["id,time"], 0.1),
                    *dice.choices(lines, k=25),
                ]
                rows += [(*upload_key, *line) for line in enumerate(file_lines, 1)]
    return records(LANDING_LINES, *rows)
