"""Export of whole question pages from a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import pages as O
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

EXPORT_QUESTION_PAGES_SQL = """
WITH RECURSIVE l AS (
  SELECT r.id, r.question_id, p.id AS up FROM replies r LEFT JOIN replies p ON p.id = r.parent_id AND p.question_id = r.question_id
),
t(id, depth, path) AS (
  SELECT id, 0, [id] FROM l WHERE up IS NULL
  UNION ALL
  SELECT l.id, t.depth + 1, list_append(t.path, l.id) FROM t JOIN l ON l.up = t.id
),
d AS (
  SELECT r.question_id,
         list({'id': r.id, 'depth': t.depth::BIGINT, 'author': u.fname || ' ' || u.lname, 'body': r.body}
              ORDER BY t.id IS NULL, t.path, r.id) AS replies
  FROM replies r LEFT JOIN t ON t.id = r.id LEFT JOIN users u ON u.id = r.user_id GROUP BY 1
),
f AS (SELECT question_id, count(DISTINCT id) AS n FROM question_follows GROUP BY 1),
k AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1)
SELECT q.id AS question_id, q.title, q.body, u.fname || ' ' || u.lname AS author,
       coalesce(f.n, 0) AS num_follows, coalesce(k.n, 0) AS num_likes, coalesce(d.replies, []) AS replies
FROM questions q LEFT JOIN users u ON u.id = q.user_id LEFT JOIN f ON f.question_id = q.id
LEFT JOIN k ON k.question_id = q.id LEFT JOIN d ON d.question_id = q.id
"""


def export_question_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every question as one complete page under `root` and return the pages written.

    Each export is a run of its own; readers of `root` see the newest complete one.
    """
    root = root or fresh_output_dir(spark, "question-pages")
    S.refuse_input_overlap(root, folder)
    f = Forum.load(spark, folder)
    path = S.write_run(O.question_pages(f.users, f.questions, f.follows, f.likes, f.replies), root)
    return spark.read.parquet(path)
