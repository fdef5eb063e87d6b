"""Joins of many rows to a table with one answer per key, where few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many keys are looked up without moving their rows.
POPULAR = 1000


def look_up(rows: DataFrame, answers: DataFrame, key: str | list[str], popular: int = POPULAR) -> DataFrame:
    """``rows`` with the columns of ``answers`` (one row per key), null where a key has none.

    Rows of the most frequent keys stay where they are: at most ``popular`` answers are broadcast to
    them. Every key with more than one row in ``popular`` is among those, so none of the keys left for
    the shuffled join can fill a task. Both tables are read more than once: pass stored ones. Rows with
    a null in the key have no answer.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in answers.columns if c not in keys]
    often = rows.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(popular).select(*keys)
    known = often.dropna().join(answers, keys, "left").select(*keys, *rest)
    known = rows.sparkSession.createDataFrame(known.toArrow(), known.schema)  # found once, for both joins
    near = rows.join(F.broadcast(known), keys)
    far = rows.join(F.broadcast(known.select(*keys)), keys, "left_anti").join(answers, keys, "left")
    columns = [*rows.columns, *rest]
    return near.select(*columns).unionByName(far.select(*columns))
