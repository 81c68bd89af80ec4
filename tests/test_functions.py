import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.functions import (
    id_list, mean_half_up, minutes_between, missing_to_null, parse_timestamp, ratio_half_up,
    sort_names, strip_units, sunday_week, weekday_name,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_missing_markers(spark):
    got = _one(spark, missing_to_null("s"), [("",), ("null",), (" NULL ",), (None,), ("4",), (" 1, 5",)], "s string")
    assert got == [None, None, None, None, "4", " 1, 5"]


def test_id_list_odd_text(spark):
    rows = [("1, 5",), ("12,",), (" 3 , x4,7",), (None,), ("2,2",)]
    got = _one(spark, id_list("s"), rows, "s string")
    assert got == [[1, 5], [12, None], [3, None, 7], None, [2, 2]]


def test_strip_units(spark):
    rows = [("20km",), ("23.4 km",), ("3.1Km ",), ("unknown",), ("null",), ("25mins",), ("12 MINS",), ("0",),
            ("23.456",), (None,)]
    got = _one(spark, strip_units("s"), rows, "s string")
    assert got == [Decimal("20.00"), Decimal("23.40"), Decimal("3.10"), None, None, Decimal("25.00"),
                   Decimal("12.00"), Decimal("0.00"), Decimal("23.46"), None]


def test_parse_timestamp(spark):
    rows = [("2020-01-03 00:12:37",), ("null",), ("",), ("2024-02-30 10:00:00",), (None,)]
    got = _one(spark, parse_timestamp("s"), rows, "s string")
    assert got == [dt.datetime(2020, 1, 3, 0, 12, 37), None, None, None, None]


def test_minutes_truncate(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 2, 58)),
            (dt.datetime(2024, 1, 1, 10, 2, 58), dt.datetime(2024, 1, 1, 10, 0, 59))]
    got = _one(spark, minutes_between("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [1, -1]


def test_sunday_week_matches_strftime(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 2200, 3)]
    got = _one(spark, sunday_week("d"), [(d,) for d in days], "d date")
    assert got == [int(d.strftime("%U")) for d in days]


def test_weekday_name(spark):
    got = _one(spark, weekday_name("t"), [(dt.datetime(2020, 1, 1, 18, 5, 2),)], "t timestamp_ntz")
    assert got == ["Wednesday"]


def test_ratio_half_up_exact(spark):
    rows = [(1, 8), (-1, 8), (2, 3), (5, 0), (1005, 1000), (137, 9)]
    got = _one(spark, ratio_half_up(F.col("n"), F.col("d"), 2), rows, "n long, d long")
    assert got == [0.13, -0.13, 0.67, None, 1.01, 15.22]


def test_mean_half_up_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("13.40"),), (Decimal("13.40"),), (Decimal("23.40"),)], "km decimal(9,2)")
    got = df.agg(mean_half_up(F.sum("km"), F.count("km"), 2, 2)).first()[0]
    assert got == 16.73


def test_sort_names_case_insensitive(spark):
    got = _one(spark, sort_names(F.col("a")), [(["BBQ Sauce", "bacon", "Bacon", "Cheese"],)], "a array<string>")
    assert got == [["Bacon", "bacon", "BBQ Sauce", "Cheese"]]


def test_ratio_half_up_matches_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(17)
    rows = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(3000)]
    rows += [(n * 5, 1000) for n in range(-50, 50)]  # exact ties at the third decimal
    got = _one(spark, ratio_half_up(F.col("n"), F.col("d"), 2), rows, "n long, d long")
    expected = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in rows]
    assert got == expected
