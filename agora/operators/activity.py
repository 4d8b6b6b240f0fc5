"""What users did lately: who comes back, and news on followed questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one


def retention(changes: DataFrame) -> DataFrame:
    """(week, weeks_later, num_users, retention) from the time of every change.

    `week` is a Monday. Users active in the same weeks are counted together
    before weeks are paired, so the pairs depend on how many patterns of
    weeks there are, not on how many users.
    """
    day = F.col("changed_at").cast("date")
    active = changes.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).where("user_id IS NOT NULL AND week IS NOT NULL")
    patterns = (
        active.groupBy("user_id").agg(F.sort_array(F.collect_set("week")).alias("weeks"))
        .groupBy("weeks").agg(F.count(F.lit(1)).alias("users"))
    )
    pairs = patterns.select("weeks", "users", F.explode("weeks").alias("week")).select(
        "week", "users", F.explode(F.filter("weeks", lambda later: later >= F.col("week"))).alias("later")
    )
    counts = pairs.groupBy("week", (F.datediff("later", "week") / 7).cast("int").alias("weeks_later")).agg(
        F.sum("users").alias("num_users")
    )
    # At most one row for each two weeks.
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("num_users"))).over(Window.partitionBy("week"))
    return counts.withColumn("retention", F.col("num_users") / first)


def follower_digest(users: DataFrame, questions: DataFrame, follows: DataFrame, changes: DataFrame) -> DataFrame:
    """(user_id, question_id, title, new_follows, new_likes) per follower with news by others.

    News are new follows and new likes, not changes of stored likes. They are
    counted per question, and each follower's own are taken off, so a
    question's followers never meet its news row by row.
    """
    news = changes.where("kind = 'follow' OR (kind = 'like' AND like_id IS NULL)")
    counts = [F.count_if(F.col("kind") == kind) for kind in ("follow", "like")]
    per_question = news.groupBy(F.col("question_id").alias("__q")).agg(*[c.alias(f"__all{i}") for i, c in enumerate(counts)])
    titled = questions.select("id", "title").join(per_question, F.col("id") == F.col("__q")).drop("id")
    own = news.groupBy(F.col("user_id").alias("__u"), F.col("question_id").alias("__own")).agg(
        *[c.alias(f"__own{i}") for i, c in enumerate(counts)]
    )
    pairs = follows.select("user_id", "question_id").distinct()
    followers = join_to_one(
        pairs, users.select(F.col("id").alias("__user")), "user_id", "__user", "left_semi",
        salt_by=["question_id"], hot_source=follows.select("user_id"),
    )
    told = join_to_one(followers, titled, "question_id", "__q", salt_by=["user_id"], hot_source=follows.select("question_id"))
    left = [F.col(f"__all{i}") - F.coalesce(f"__own{i}", F.lit(0)) for i in (0, 1)]
    return (
        told.join(own, (F.col("user_id") == F.col("__u")) & (F.col("question_id") == F.col("__own")), "left")
        .select("user_id", "question_id", "title", left[0].alias("new_follows"), left[1].alias("new_likes"))
        .where("new_follows > 0 OR new_likes > 0")
    )
