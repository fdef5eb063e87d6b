"""Builders of small feed lines for tests."""

from __future__ import annotations

# A valid line: a round trip with every optional field present (values made up for the tests).
GOOD = [
    "9068", "9074", "13", "1127", "M", "31966", "5", "0", "25923", "38909", "27",
    "985.59", "1730.65", "1284.00", "2", "9162", "722", "1357", "1", "1978944",
    "11", "12", "9189", "1030", "154", "3", "746825", "378858", "948367",
]


def line(**changes) -> str:
    fields = list(GOOD)
    for key, value in changes.items():
        fields[int(key[1:])] = value
    return "\t".join(fields)


def lines_df(spark, values: list[str], file_name: str = "feed/a.gz"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")
