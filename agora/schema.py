"""Declared schemas of the forum store and its two pending-write tables.

Every table is declared once here: column order, Spark types, which columns
must never be null, which foreign keys it carries and whether the store may
deliver a row twice under one id. Nothing is ever inferred from the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
STRING = T.StringType()
BOOLEAN = T.BooleanType()

# Longest first or last name the store declares (VARCHAR(140)); not enforced by the store.
NAME_MAX_LENGTH = 140


@dataclass(frozen=True)
class ForeignKey:
    column: str
    target: str
    target_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """One table: declared columns in order, nullability, keys."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None = "id"
    nullable: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # The store re-delivers some rows: exact copies sharing one id.
    may_repeat: bool = False
    # Columns longer than NAME_MAX_LENGTH violate the declared limit.
    length_limited: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.nullable]

    def struct(self, **overrides: T.DataType) -> T.StructType:
        """StructType in declared order; `overrides` replaces single column types.

        Every field is nullable: raw exports may break the not-null rules,
        which `check_constraints` reports and ingestion quarantines.
        """
        return T.StructType([T.StructField(c, overrides.get(c, t), True) for c, t in self.columns])


USERS = TableSpec(
    "users",
    (("id", BIGINT), ("fname", STRING), ("lname", STRING)),
    length_limited=("fname", "lname"),
)
QUESTIONS = TableSpec(
    "questions",
    (("id", BIGINT), ("title", STRING), ("body", STRING), ("user_id", BIGINT)),
    foreign_keys=(ForeignKey("user_id", "users"),),
)
QUESTION_FOLLOWS = TableSpec(
    "question_follows",
    (("id", BIGINT), ("user_id", BIGINT), ("question_id", BIGINT)),
    foreign_keys=(ForeignKey("user_id", "users"), ForeignKey("question_id", "questions")),
    may_repeat=True,
)
REPLIES = TableSpec(
    "replies",
    (
        ("id", BIGINT),
        ("question_id", BIGINT),
        ("parent_id", BIGINT),
        ("user_id", BIGINT),
        ("body", STRING),
    ),
    nullable=("parent_id",),
    foreign_keys=(
        ForeignKey("user_id", "users"),
        ForeignKey("question_id", "questions"),
        ForeignKey("parent_id", "replies"),
    ),
)
# like_status is raw boolean text in the export and BOOLEAN once typed.
QUESTION_LIKES = TableSpec(
    "question_likes",
    (("id", BIGINT), ("user_id", BIGINT), ("like_status", STRING), ("question_id", BIGINT)),
    nullable=("like_status",),
    foreign_keys=(ForeignKey("user_id", "users"), ForeignKey("question_id", "questions")),
    may_repeat=True,
)
USER_CHANGES = TableSpec(
    "user_changes",
    (
        ("change_id", BIGINT),
        ("batch_id", BIGINT),
        ("id", BIGINT),
        ("fname", STRING),
        ("lname", STRING),
    ),
    key="change_id",
    nullable=("id", "fname", "lname"),
)
QUESTION_SUBMISSIONS = TableSpec(
    "question_submissions",
    (
        ("submission_id", BIGINT),
        ("batch_id", BIGINT),
        ("title", STRING),
        ("body", STRING),
        ("fname", STRING),
        ("lname", STRING),
    ),
    key="submission_id",
    nullable=("title", "body", "fname", "lname"),
)

EDGE_CHANGES = TableSpec(
    "edge_changes",
    (
        ("change_id", BIGINT),
        ("batch_id", BIGINT),
        ("kind", STRING),
        ("like_id", BIGINT),
        ("user_id", BIGINT),
        ("question_id", BIGINT),
        ("like_status", STRING),
        ("changed_at", T.TimestampNTZType()),
    ),
    key="change_id",
    nullable=("like_id", "like_status"),
)

# The five tables of the store, in the order the store defines them.
STORE_TABLES: tuple[TableSpec, ...] = (USERS, QUESTIONS, QUESTION_FOLLOWS, REPLIES, QUESTION_LIKES)
BATCH_TABLES: tuple[TableSpec, ...] = (USER_CHANGES, QUESTION_SUBMISSIONS, EDGE_CHANGES)
ALL_TABLES = {t.name: t for t in STORE_TABLES + BATCH_TABLES}


def spec(name: str) -> TableSpec:
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None


def typed_struct(table: TableSpec) -> T.StructType:
    """Schema once typed: like_status becomes BOOLEAN, all else as declared."""
    if table is QUESTION_LIKES:
        return table.struct(like_status=BOOLEAN)
    return table.struct()
