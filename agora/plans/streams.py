"""Streaming jobs over a store folder: each streams one table of the folder
to the end, then returns the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.schema import QUESTION_SUBMISSIONS, USER_CHANGES
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum, table_path
from agora.streaming import jobs
from agora.streaming import threads as TH
from agora.streaming import trends as TR

STREAM_QUESTION_LIKE_COUNTS_SQL = """
SELECT question_id, count(*) AS num_likes FROM (SELECT DISTINCT id, question_id FROM question_likes) GROUP BY 1
"""

STREAM_REPLY_COUNTS_SQL = """
SELECT question_id, count(*) AS num_replies, count(*) FILTER (WHERE parent_id IS NULL) AS num_top_level,
       max(id) AS last_reply_id
FROM replies GROUP BY 1
"""


STREAM_DAILY_QUESTION_TRENDS_SQL = """
WITH b AS (SELECT batch_id, max(max(changed_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM edge_changes GROUP BY batch_id)
SELECT changed_at::DATE AS day, question_id, count(*) FILTER (WHERE kind = 'follow') AS num_follows,
       count(*) FILTER (WHERE kind = 'like') AS num_likes
FROM edge_changes JOIN b USING (batch_id)
WHERE (latest IS NULL OR changed_at >= latest - INTERVAL 48 HOUR) AND (kind = 'follow' OR (kind = 'like' AND like_id IS NULL))
GROUP BY 1, 2
"""


def _out(spark: SparkSession, output: str | None, label: str, folder: str) -> str:
    out = output or fresh_output_dir(spark, label)
    S.refuse_input_overlap(out, folder)
    return out


def stream_question_like_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "like_counts", folder)
    jobs.run_to_end(jobs.like_counts(spark, table_path(folder, "question_likes"), out))
    return jobs.current_counts(spark, out, "like_counts")


def stream_most_followed_questions(spark: SparkSession, folder: str, output: str | None = None, n: int = 10) -> DataFrame:
    out = _out(spark, output, "most_followed", folder)
    questions = Forum.load(spark, folder).questions
    jobs.run_to_end(jobs.follow_counts(spark, table_path(folder, "question_follows"), out))
    return jobs.most_followed(spark, out, questions, n).orderBy("rank")


def stream_reply_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "reply_counts", folder)
    jobs.run_to_end(jobs.reply_counts(spark, table_path(folder, "replies"), out))
    return jobs.current_counts(spark, out, "reply_counts")


def stream_follow_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "follow_dedup", folder)
    jobs.run_to_end(jobs.follow_dedup(spark, table_path(folder, "question_follows"), out))
    return spark.read.parquet(f"{out}/follows")


def stream_apply_user_changes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "user_changes", folder)
    users = Forum.load(spark, folder).users
    jobs.run_to_end(jobs.stage_rows(spark, table_path(folder, "user_changes"), USER_CHANGES, out))
    jobs.publish_user_changes(spark, users, out)
    return jobs.users_after_changes(spark, users, out)


def stream_question_submissions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "submissions", folder)
    f = Forum.load(spark, folder)
    jobs.run_to_end(jobs.stage_rows(spark, table_path(folder, "question_submissions"), QUESTION_SUBMISSIONS, out))
    jobs.publish_submissions(spark, f.questions, f.users, out)
    return S.read_latest(spark, f"{out}/questions_appended")


def stream_thread_depth(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "thread_depth", folder)
    jobs.run_to_end(TH.thread_depth(spark, table_path(folder, "replies"), out))
    return TH.current_depths(spark, out)


def stream_daily_question_trends(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = _out(spark, output, "daily_trends", folder)
    jobs.run_to_end(TR.daily_question_trends(spark, table_path(folder, "edge_changes"), out))
    return TR.current_trends(spark, out)
