"""A copy of the store in which every reference holds, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.references import unsupported_records
from agora.schema import STORE_TABLES
from agora.session import cut_lineage, fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

ENFORCE_FOREIGN_KEYS_SQL = """
WITH RECURSIVE q AS (SELECT id, user_id IN (SELECT id FROM users) AS stays FROM questions),
e AS (
  SELECT 'question_follows' AS table_name, id, user_id, question_id, NULL::BIGINT AS parent_id FROM (SELECT DISTINCT * FROM question_follows)
  UNION ALL SELECT 'question_likes', id, user_id, question_id, NULL FROM (SELECT DISTINCT * FROM question_likes)
  UNION ALL SELECT 'replies', id, user_id, question_id, parent_id FROM replies),
c AS (SELECT e.table_name, e.id, e.parent_id, q.stays,
             u.id IS NULL OR q.id IS NULL OR (e.parent_id IS NOT NULL AND p.id IS NULL) AS missing
      FROM e LEFT JOIN users u ON u.id = e.user_id LEFT JOIN q ON q.id = e.question_id LEFT JOIN replies p ON p.id = e.parent_id),
g AS (SELECT table_name, id FROM c WHERE missing OR NOT stays
      UNION SELECT c.table_name, c.id FROM c JOIN g ON g.table_name = 'replies' AND c.table_name = 'replies' AND c.parent_id = g.id)
SELECT table_name, id, missing AS target_missing FROM g JOIN c USING (table_name, id)
UNION ALL SELECT 'questions', id, true FROM q WHERE NOT stays
"""


def enforce_foreign_keys(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the largest copy of the store in which every reference holds; list what it leaves out.

    The five tables of the copy become current together under `root`
    (`sources.tables.read_store`), by default a fresh folder in the shared one.
    """
    root = root or fresh_output_dir(spark, "enforced")
    S.refuse_input_overlap(root, folder)
    forum = Forum.load(spark, folder)
    S.check_store(forum)
    gone = cut_lineage(unsupported_records({t.name: forum.stored(t.name) for t in STORE_TABLES}))
    run_id = S.new_run_id()
    for table in STORE_TABLES:
        left_out = gone.where(F.col("table_name") == table.name).select("id")
        S.write_run(S.typed_store_table(forum, table).join(left_out, "id", "left_anti"), f"{root}/{table.name}", run_id)
    S.publish_store(spark, root, run_id)
    return gone
