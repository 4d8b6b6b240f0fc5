"""Applying pending write batches: user inserts and updates, new questions.

A batch is every row with one batch_id; it is accepted or rejected whole.
New rows get dense ids M + 1, M + 2, ... (M the table's largest id before
the change, 0 if empty) in ascending (batch_id, row id) order. Numbering uses
`ordering.number_rows`, a range-partitioned global numbering, so ids do not
depend on how the input is split and no single task numbers every row.
All values are stored exactly as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.ordering import number_rows
from agora.operators.skew import join_to_one


def _max_id(table: DataFrame) -> Column:
    """Largest id of `table`, 0 if empty, as a scalar subquery."""
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0))


def _bool_any(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0)) == 1


# ---- any table with an id ------------------------------------------------


class DuplicateKey(ValueError):
    """A batch of changes names the same id twice."""


def append_with_ids(table: DataFrame, rows: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """`rows` (without `id_col`) with dense new ids max(table id) + 1, + 2, ...
    in ascending `order` (which must be total), in the table's column order."""
    numbered = number_rows(rows, [F.asc(c) for c in order], "__k")
    top = F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0))
    return numbered.withColumn(id_col, top + F.col("__k")).select(*table.columns)


def replace_by_id(table: DataFrame, changes: DataFrame, id_col: str = "id") -> DataFrame:
    """`table` with every row whose id appears in `changes` replaced by that
    change (all non-key columns); changes to ids not in the table change
    nothing. Two changes to one id are refused before anything is computed."""
    repeated = changes.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKey(f"changes name {id_col}={repeated[0][0]} more than once")
    new = changes.select(*table.columns)
    kept = table.join(new.select(F.col(id_col).alias("__cid")), F.col(id_col) == F.col("__cid"), "left_anti")
    replaced = new.join(table.select(F.col(id_col).alias("__tid")), F.col(id_col) == F.col("__tid"), "left_semi")
    return kept.unionByName(replaced)


def save(table: DataFrame, changes: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Insert-or-update on any table: changes with a null id are appended with
    new dense ids in `order`, the others replace the row with their id."""
    inserts = changes.where(F.col(id_col).isNull()).drop(id_col)
    updates = changes.where(F.col(id_col).isNotNull())
    return replace_by_id(table, updates, id_col).unionByName(append_with_ids(table, inserts, order, id_col))


# ---- user changes --------------------------------------------------------


def change_rejections(changes: DataFrame) -> DataFrame:
    """(batch_id, num_rows, null_name, repeated_id) for each rejected batch:
    a row has a null fname or lname, or two rows carry the same non-null id."""
    per_batch = changes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        _bool_any(F.col("fname").isNull() | F.col("lname").isNull()).alias("null_name"),
        (F.count("id") > F.count_distinct("id")).alias("repeated_id"),
    )
    return per_batch.where(F.col("null_name") | F.col("repeated_id"))


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Rows of batches that are not rejected."""
    rejected = change_rejections(changes).select(F.col("batch_id").alias("__rb"))
    return join_to_one(changes, rejected, "batch_id", "__rb", "left_anti", salt_by=["change_id"])


def inserted_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """(change_id, id, fname, lname) for each insert row of an accepted batch."""
    inserts = accepted_changes(changes).where(F.col("id").isNull()).select("change_id", "batch_id", "fname", "lname")
    numbered = number_rows(inserts, [F.asc("batch_id"), F.asc("change_id")], "__k")
    return numbered.select("change_id", (_max_id(users) + F.col("__k")).alias("id"), "fname", "lname")


def updated_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every user after the update rows of accepted batches: the latest
    batch's names win; ids that match no user change nothing."""
    updates = accepted_changes(changes).where(F.col("id").isNotNull())
    latest = updates.groupBy(F.col("id").alias("__uid")).agg(
        F.max_by(F.struct("fname", "lname"), "batch_id").alias("__new")
    )
    return users.join(latest, users["id"] == latest["__uid"], "left").select(
        "id",
        F.when(F.col("__uid").isNotNull(), F.col("__new.fname")).otherwise(F.col("fname")).alias("fname"),
        F.when(F.col("__uid").isNotNull(), F.col("__new.lname")).otherwise(F.col("lname")).alias("lname"),
    )


def user_overlay(users: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, fname, lname) of every user row the accepted batches change or
    add. Small (one row per changed or new user); laid over `users` with
    `apply_overlay` it gives the saved table, so publishing it costs the
    size of the changes, not of the users table."""
    updates = accepted_changes(changes).where(F.col("id").isNotNull())
    latest = updates.groupBy("id").agg(F.max_by(F.struct("fname", "lname"), "batch_id").alias("__new"))
    existing = latest.join(users.select(F.col("id").alias("__uid")), F.col("id") == F.col("__uid"), "left_semi")
    changed = existing.select("id", F.col("__new.fname").alias("fname"), F.col("__new.lname").alias("lname"))
    return changed.unionByName(inserted_users(users, changes).select("id", "fname", "lname"))


def apply_overlay(users: DataFrame, overlay: DataFrame) -> DataFrame:
    """`users` with each row of `overlay` replacing or adding the row with its id."""
    replaced = overlay.select(F.col("id").alias("__oid"))
    return users.join(replaced, users["id"] == replaced["__oid"], "left_anti").select("id", "fname", "lname").unionByName(
        overlay.select("id", "fname", "lname")
    )


def saved_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The users table after all accepted batches: updates and new users."""
    return apply_overlay(users, user_overlay(users, changes))


def applied_batches(changes: DataFrame) -> DataFrame:
    """(batch_id, num_rows) of accepted batches, the record of what was applied."""
    return accepted_changes(changes).groupBy("batch_id").agg(F.count(F.lit(1)).alias("num_rows"))


# ---- question submissions ------------------------------------------------


def _name_key(fname: str = "fname", lname: str = "lname") -> Column:
    """Exact (fname, lname) key; null when either part is null, so it matches nothing."""
    return F.when(F.col(fname).isNotNull() & F.col(lname).isNotNull(), F.struct(F.col(fname), F.col(lname)))


def user_names(users: DataFrame) -> DataFrame:
    """(__name, num_users, user_id) per exact name held by users."""
    return (
        users.select(_name_key().alias("__name"), "id")
        .where(F.col("__name").isNotNull())
        .groupBy("__name")
        .agg(F.count_distinct("id").alias("num_users"), F.min("id").alias("user_id"))
    )


def resolve_author_names(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """(fname, lname, num_users, user_id) for every distinct non-null name used
    in submissions; num_users 0 and user_id null when no user has it."""
    used = submissions.where(F.col("fname").isNotNull() & F.col("lname").isNotNull()).select("fname", "lname").distinct()
    names = user_names(users)
    return (
        used.withColumn("__key", _name_key())
        .join(names, F.col("__key") == F.col("__name"), "left")
        .select("fname", "lname", F.coalesce("num_users", F.lit(0)).alias("num_users"), "user_id")
    )


def checked_submissions(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submissions with user_id (smallest id of the exact name), `resolved`
    (name resolves and title and body are present) and `accepted` (the whole
    batch resolved)."""
    names = user_names(users).select("__name", "user_id")
    keyed = submissions.withColumn("__key", _name_key())
    resolved = join_to_one(keyed, names, "__key", "__name", "left", salt_by=["submission_id"]).withColumn(
        "resolved", F.col("user_id").isNotNull() & F.col("title").isNotNull() & F.col("body").isNotNull()
    )
    batches = resolved.groupBy(F.col("batch_id").alias("__b")).agg(F.min(F.col("resolved").cast("int")).alias("__ok"))
    return join_to_one(
        resolved, batches, "batch_id", "__b", "inner", salt_by=["submission_id"], hot_source=submissions.select("batch_id")
    ).select(
        "submission_id", "batch_id", "title", "body", "user_id", "resolved", (F.col("__ok") == 1).alias("accepted")
    )


def submission_rejections(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """(submission_id, batch_id, resolved) for every row of a rejected batch."""
    return checked_submissions(users, submissions).where(~F.col("accepted")).select("submission_id", "batch_id", "resolved")


def inserted_questions(questions: DataFrame, users: DataFrame, submissions: DataFrame) -> DataFrame:
    """(submission_id, id, title, body, user_id) for rows of accepted batches."""
    ok = checked_submissions(users, submissions).where(F.col("accepted"))
    numbered = number_rows(ok, [F.asc("batch_id"), F.asc("submission_id")], "__k")
    return numbered.select("submission_id", (_max_id(questions) + F.col("__k")).alias("id"), "title", "body", "user_id")
