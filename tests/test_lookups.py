"""Lookup values are data, converted to the column's type, never query text."""

from __future__ import annotations

import pytest

from agora.operators import lookups as L
from agora.schema import QUESTION_FOLLOWS, USERS


@pytest.fixture(scope="module")
def follows(spark):
    return spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, None, 5)], QUESTION_FOLLOWS.struct())


@pytest.fixture(scope="module")
def users(spark):
    # Made-up names, one with an apostrophe and one that looks like SQL.
    return spark.createDataFrame(
        [(1, "Ann", "O'Hara"), (2, "x' OR '1'='1", "y"), (3, "Ann Marie", "Lee"), (4, "Ann", "Marie Lee")],
        USERS.struct(),
    )


def ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize(
    "value,expected",
    [(1, [1, 2]), ("1", [1, 2]), (" 1 ", [1, 2]), (1.0, [1, 2]), ("abc", []), ("1.5", []), (1.5, []), (True, [])],
)
def test_values_are_converted_to_the_column_type(follows, value, expected):
    assert ids(L.find_by(follows, user_id=value)) == expected


def test_none_means_is_null(follows):
    assert ids(L.find_by(follows, user_id=None)) == [4]


def test_empty_or_unknown_conditions_fail(follows):
    with pytest.raises(ValueError):
        L.where_equals(follows, {})
    with pytest.raises(ValueError):
        L.where_equals(follows, {"nope": 1})
    with pytest.raises(TypeError):
        L.where_equals(follows, "user_id = 1")


def test_quotes_are_data(users):
    assert ids(L.where_equals(users, {"lname": "O'Hara"})) == [1]
    assert ids(L.where_equals(users, {"fname": "x' OR '1'='1"})) == [2]


def test_full_name_with_inner_spaces(users):
    assert ids(L.users_by_name(users, "Ann Marie Lee")) == [3, 4]
    assert ids(L.users_by_name(users, "AnnMarie")) == []


def test_predicate_text(follows):
    assert ids(L.where_expr(follows, "question_id = 1 AND user_id > 1")) == [3]
    with pytest.raises(Exception):
        L.where_expr(follows, "question_id = = 1").collect()
