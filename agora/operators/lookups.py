"""Key and predicate lookups on any table.

Every lookup is a filter Catalyst can push down to the Parquet scan; values
are passed as literals, never spliced into SQL text, so apostrophes and other
characters in the data or the parameters are harmless.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.booleans import FALSE_TEXT, TRUE_TEXT

_WHOLE_NUMBER = re.compile(r"\s*[+-]?\d+\s*")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class _NoMatch:
    """Marks a value that cannot be converted to its column's type."""


NO_MATCH = _NoMatch()


def coerce_value(value: Any, dtype: T.DataType) -> Any:
    """Convert a lookup value to the column's type, or NO_MATCH.

    Whole numbers given as text or as whole floats match integer columns;
    anything else that is not a whole number matches nothing.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(value, bool):
            return NO_MATCH
        if isinstance(value, int):
            number = value
        elif isinstance(value, float):
            if not math.isfinite(value) or not value.is_integer():
                return NO_MATCH
            number = int(value)
        elif isinstance(value, str) and _WHOLE_NUMBER.fullmatch(value):
            number = int(value)
        else:
            return NO_MATCH
        return number if _LONG_MIN <= number <= _LONG_MAX else NO_MATCH
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else str(value)
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value
        text = str(value).strip().lower()
        if text in TRUE_TEXT:
            return True
        if text in FALSE_TEXT:
            return False
        return NO_MATCH
    return value


def equals_condition(df: DataFrame, conditions: dict[str, Any]) -> Column:
    """AND of column-equals-value tests; None means IS NULL."""
    if not isinstance(conditions, dict):
        raise TypeError("conditions must be a mapping of column names to values")
    if not conditions:
        raise ValueError("at least one condition is required")
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = []
    for col, value in conditions.items():
        if col not in types:
            raise ValueError(f"unknown column {col!r}")
        if value is None:
            tests.append(F.col(col).isNull())
            continue
        coerced = coerce_value(value, types[col])
        tests.append(F.lit(False) if coerced is NO_MATCH else F.col(col) == F.lit(coerced))
    return reduce(and_, tests)


def where_equals(df: DataFrame, conditions: dict[str, Any]) -> DataFrame:
    """Rows where every named column equals its value."""
    return df.where(equals_condition(df, conditions))


def find_by(df: DataFrame, **columns: Any) -> DataFrame:
    """Keyword form of `where_equals`: find_by(follows, user_id=1, question_id='1')."""
    return where_equals(df, columns)


def find_by_id(df: DataFrame, id_value: Any) -> DataFrame:
    """The row with primary key `id_value`, or no row."""
    return where_equals(df, {"id": id_value})


def where_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows for which a trusted Spark SQL predicate (or Column) is true.

    Text that does not parse raises when the plan is built.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond)


def users_by_name(users: DataFrame, name: str) -> DataFrame:
    """Users whose fname, one space, lname equals `name` exactly.

    Both parts may contain spaces, so `name` is split at every space to list
    the possible first names; that exact IN filter reaches the scan before the
    full comparison.
    """
    firsts = [name[:i] for i, ch in enumerate(name) if ch == " "]
    if not firsts:
        return users.where(F.lit(False))
    full = F.concat(F.col("fname"), F.lit(" "), F.col("lname"))
    return users.where(F.col("fname").isin(*firsts) & (full == F.lit(name)))


def questions_by_author(questions: DataFrame, user_id: int) -> DataFrame:
    return questions.where(F.col("user_id") == F.lit(user_id))


def replies_by_user(replies: DataFrame, user_id: int) -> DataFrame:
    return replies.where(F.col("user_id") == F.lit(user_id))


def replies_by_question(replies: DataFrame, question_id: int) -> DataFrame:
    """Every reply on the question, at any depth, as a flat list."""
    return replies.where(F.col("question_id") == F.lit(question_id))
