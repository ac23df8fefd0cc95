"""Tests for column expressions using hand-written inputs. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import cells, clock, money, naming


def evaluate_expression(
    spark, expression: Column, values, data_type: str = "string"
) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_money_is_parsed_strictly(spark):
    expected = {
        "5": 5,
        "-5.5": Decimal("-5.5"),
        "007.25": Decimal("7.25"),
        "9" * 12: 10**12 - 1,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "1e4",
            "1.005",
            " 5",
            "5\n",
            "+5",
            "5.",
            ".5",
            "1,000",
            "٥",
            "9" * 13,
        ]
    )
    assert evaluate_expression(spark, cells.money("value"), expected) == expected


def test_timestamps_are_parsed_strictly_without_time_zone(strained):
    expected = {
        text: datetime.fromisoformat(text)
        for text in ("2026-03-08 02:30:00", "2028-02-29 23:59:59")
    }
    expected |= dict.fromkeys(
        [
            "",
            "INVALID_TIMESTAMP",
            "2026-07-01",
            "2026-07-01T10:00:00",
            "2026-07-01 10:00:00.5",
        ]
    )
    expected |= dict.fromkeys(
        ["2026-02-29 10:00:00", "2026-07-01 24:00:00", "2026-07-01 23:59:60"]
    )
    expected |= dict.fromkeys(["2026-7-1 10:00:00", " 2026-07-01 10:00:00"])
    assert (
        evaluate_expression(strained, cells.parse_timestamp("value"), expected)
        == expected
    )


def test_phone_normalization_strips_only_one_float_suffix(spark):
    expected = {
        "0555.0": "0555",
        "0555": "0555",
        "0555.0.0": "0555.0",
        "0555.00": "0555.00",
        " 1 ": " 1 ",
        "": None,
    }
    assert evaluate_expression(spark, cells.phone("value"), expected) == expected


def test_fees_match_fee_schedule(spark):
    expected = {
        (101, Decimal("1001.00")): Decimal("5.01"),
        (101, Decimal("200000.00")): 500,
        (102, Decimal("1234.49")): Decimal("12.34"),
        (102, Decimal("200000.00")): 1000,
        (103, Decimal("1.00")): 100,
        (104, Decimal("9000.00")): 0,
        (999, Decimal("9000.00")): 0,
    }
    fee = money.scheduled_fee(F.col("value.code"), F.col("value.amount"))
    assert (
        evaluate_expression(
            spark, fee, expected, "struct<code: bigint, amount: decimal(18,2)>"
        )
        == expected
    )


def test_commission_is_exact(spark):
    expected = {
        Decimal("0.01"): Decimal("0.007"),
        Decimal("100.05"): Decimal("70.035"),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, money.commission(F.col("value")), expected, "decimal(18,2)"
        )
        == expected
    )


def test_landing_file_date_parses_only_valid_file_names(spark):
    expected = dict.fromkeys(
        ["lnd_20260701.csv", "lnd_20260701_3.csv"], date(2026, 7, 1)
    )
    expected |= dict.fromkeys(
        [
            "lnd_20260701_4.csv",
            "lnd_20260231.csv",
            "LND_20260701.csv",
            "lnd_20260701.csv.tmp",
        ]
    )
    assert (
        evaluate_expression(spark, naming.landing_file_date(F.col("value")), expected)
        == expected
    )


def test_cluster_and_terminal_names(spark):
    clusters = {
        "North Bay": "Cluster_NORTHB",
        "A-b/c": "Cluster_ABC",
        "Île Noire": "Cluster_ÎLENOI",
        None: None,
    }
    assert (
        evaluate_expression(spark, naming.cluster_for(F.col("value")), clusters)
        == clusters
    )
    terminals = {1001: "TERM-7001", 2**63 - 1: f"TERM-{2**63 + 5999}"}
    assert (
        evaluate_expression(
            spark, naming.terminal_for(F.col("value")), terminals, "bigint"
        )
        == terminals
    )


def test_encode_path_segment_prevents_path_traversal(spark):
    names = ["", ".", "..", "../up", "/etc", "_hidden", "a*", "a b", "x" * 500, "north"]
    segments = evaluate_expression(
        spark, naming.encode_path_segment(F.col("value")), names
    )
    assert segments.pop("north") == "north"
    assert len(set(segments.values())) == len(segments)
    assert all(
        segment[0] == "~" and segment[1:].isalnum() and len(segment) < 100
        for segment in segments.values()
    )


def test_time_arithmetic_ignores_daylight_saving(strained):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 15)
    expression = F.struct(
        clock.hour_start(F.col("value")),
        clock.whole_seconds_between(clock.midnight(F.col("value")), F.col("value")),
        clock.from_event_time(clock.as_event_time(F.col("value"))),
    )
    assert evaluate_expression(
        strained, expression, [dst_gap_time], "timestamp_ntz"
    ) == {dst_gap_time: (datetime(2026, 3, 8, 2), 9015, dst_gap_time)}
