import pytest

from fareweek.operators.weeks import WeekProfile, select_weeks, sorted_weeks, week_profile
from fareweek.operators.decode import parse_lines
from tests.helpers import line, lines_df

CASES = [
    ([], 1, []), (list(range(1, 16)), 1, []), (list(range(1, 17)), 1, [1]), (list(range(1, 17)), 2, [1]),
    (list(range(1, 18)), 1, [2]), (list(range(1, 18)), 2, [1, 2]), (list(range(1, 21)), 1, [5]),
    (list(range(1, 21)), 2, [4, 5]), (list(range(10, 201, 10)), 1, [50]), (list(range(10, 201, 10)), 2, [40, 50]),
]


@pytest.mark.parametrize("weeks, take, expected", CASES)
def test_select_weeks_dataframe(spark, weeks, take, expected):
    df = spark.createDataFrame([(w,) for w in weeks] * 2, "observation_week int")
    got = sorted(r[0] for r in select_weeks(df, 15, take).collect())
    assert got == expected


@pytest.mark.parametrize("weeks, take, expected", CASES)
def test_select_weeks_profile(weeks, take, expected):
    assert WeekProfile({w: 1 for w in weeks}, 0).select(15, take) == expected


def test_sorted_weeks_positions_skip_gaps(spark):
    df = spark.createDataFrame([(w,) for w in [5, 1, 9, 9, 100]], "observation_week int")
    assert [tuple(r) for r in sorted_weeks(df).orderBy("observation_week").collect()] == [
        (1, 1), (5, 2), (9, 3), (100, 4)
    ]


def test_week_profile_counts_valid_and_invalid(spark):
    values = [line(f0="10"), line(f0="10"), line(f0="17"), "", line(f3="x")]
    profile = week_profile(parse_lines(lines_df(spark, values)))
    assert profile.rows == {2: 2, 3: 1}
    assert profile.invalid_lines == 2
