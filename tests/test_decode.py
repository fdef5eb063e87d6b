import math

import pytest

from fareweek.functions.fields import observation_week
from fareweek.operators.decode import decode_fares, malformed_rows, nulls_as_na, parse_lines
from fareweek.schema import FARE_COLUMNS, OPTIONAL_COLUMNS
from tests.helpers import GOOD, line, lines_df

OPTIONAL_POS = [10, 17, 20, 21, 22, 23, 24, 26, 27, 28]


def decode_one(spark, value):
    rows = parse_lines(lines_df(spark, [value])).collect()
    assert len(rows) == 1
    return rows[0]


def test_valid_line_types(spark):
    r = decode_one(spark, line())
    assert r["is_valid"] and r["error_field"] is None and r["field_count"] == 29
    assert r["carrier_id"] == 1127 and r["trip_price_avg"] == 1284.0
    assert r["observation_week"] == (9068 - 3) // 7 + 1
    assert r["trip_price_avg_2"] == 0.0


def test_all_optional_fields_empty(spark):
    r = decode_one(spark, line(**{f"f{p}": "" for p in OPTIONAL_POS}))
    assert r["is_valid"]
    assert all(r[c] is None for c in OPTIONAL_COLUMNS)


@pytest.mark.parametrize(
    "changes, column, expected",
    [
        ({"f4": ""}, "searched_cabin_class", ""),
        ({"f4": '"Y"'}, "searched_cabin_class", '"Y"'),
        ({"f4": "Ｍ "}, "searched_cabin_class", "Ｍ "),
        ({"f3": "+5"}, "carrier_id", 5),
        ({"f3": "007"}, "carrier_id", 7),
        ({"f13": "1e2"}, "trip_price_avg", 100.0),
        ({"f13": "1.5d"}, "trip_price_avg", 1.5),
        ({"f13": " 212.50 "}, "trip_price_avg", 212.5),
        ({"f13": "0x1p3"}, "trip_price_avg", 8.0),
        ({"f13": "-Infinity"}, "trip_price_avg", -math.inf),
    ],
)
def test_accepted_spellings(spark, changes, column, expected):
    r = decode_one(spark, line(**changes))
    assert r["is_valid"], r
    assert r[column] == expected


def test_nan_price_is_valid(spark):
    r = decode_one(spark, line(f13="NaN"))
    assert r["is_valid"] and math.isnan(r["trip_price_avg"])


def test_extra_fields_ignored(spark):
    r = decode_one(spark, line() + "\tx\t" + "y" * 5000)
    assert r["is_valid"] and r["field_count"] == 31


@pytest.mark.parametrize(
    "value, error_field",
    [
        ("\t".join(GOOD[:28]), None),
        ("", None),
        ("\t".join(f"h{i}" for i in range(29)), 0),
        (line(f3=""), 3),
        (line(f3="1.5"), 3),
        (line(f3="1e2"), 3),
        (line(f3="2147483648"), 3),
        (line(f3=" 5"), 3),
        (line(f3="5\r"), 3),
        (line(f10="5\r"), 10),
        (line(f28="5\r"), 28),
        (line(f10=" "), 10),
        (line(f10="n/a"), 10),
        (line(f17="NULL"), 17),
        (line(f20="\\N"), 20),
        (line(f12="1,5"), 12),
        (line(f12="nan"), 12),
        (line(f12="inf"), 12),
        (line(f12="-"), 12),
        (line(f1="x", f5="y"), 1),
    ],
)
def test_rejected_lines(spark, value, error_field):
    r = decode_one(spark, value)
    assert not r["is_valid"]
    assert r["error_field"] == error_field


def test_doubled_tab_shifts_fields(spark):
    fields = list(GOOD)
    value = "\t".join(fields[:4]) + "\t\t" + "\t".join(fields[4:28])
    r = decode_one(spark, value)
    assert not r["is_valid"] and r["error_field"] is not None


def test_repeats_and_partition(spark):
    values = [line(), line(), "", line(f3="x")]
    lines = lines_df(spark, values)
    fares = decode_fares(lines)
    bad = malformed_rows(lines)
    assert fares.count() == 2
    assert bad.count() == 2
    assert sorted(r["line_no"] for r in fares.collect() + bad.collect()) == [1, 2, 3, 4]
    assert fares.columns == ["file_name", "line_no", *FARE_COLUMNS]


def test_results_do_not_depend_on_partitioning(spark):
    values = [line(f0=str(d)) for d in range(-20, 200)] + ["", "junk"]
    lines = lines_df(spark, values)
    one = sorted(map(tuple, decode_fares(lines.coalesce(1)).collect()))
    many = sorted(map(tuple, decode_fares(lines.repartition(7)).collect()))
    assert one == many


@pytest.mark.parametrize(
    "day, week",
    [(-11, -1), (-10, 0), (-4, 0), (-3, 1), (0, 1), (2, 1), (3, 1), (9, 1), (10, 2), (16, 2), (17, 3),
     (6575, 939), (6576, 940), (6582, 940), (-2147483648, -306783377), (2147483647, 306783378)],
)
def test_week_numbers(spark, day, week):
    df = spark.createDataFrame([(day,)], "d int")
    assert df.select(observation_week("d").alias("w")).first()["w"] == week


def test_nulls_as_na(spark):
    fares = decode_fares(lines_df(spark, [line(f10="", f17="-007", f20="+3")]))
    r = nulls_as_na(fares).first()
    assert r["trip_min_stay"] == "n/a"
    assert r["out_flight_time_in_minutes"] == "-7"
    assert r["out_flight_sector_2_flight_code_id"] == "3"
    assert all(r[c] is not None for c in OPTIONAL_COLUMNS)


def test_validation_filter_keeps_single_split(spark):
    plan = decode_fares(lines_df(spark, [line()]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
