"""Full-text search over a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import search as O
from agora.session import cut_lineage, fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

PHRASES = ("install driver error", "CAFÉ laptop", "データ")

SEARCH_QUESTIONS_SQL = r"""
WITH d AS (SELECT id, title, regexp_extract_all(lower(nfc_normalize(title || ' ' || body)), '[\p{L}\p{M}\p{Nd}]+') AS words FROM questions),
t AS (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM d),
f AS (SELECT id, word, len(any_value(words)) AS l, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM d) GROUP BY 1, 2),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
p AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(nfc_normalize(phrase)), '[\p{L}\p{M}\p{Nd}]+')) AS word
      FROM (VALUES ('install driver error'), ('CAFÉ laptop'), ('データ')) v(phrase)),
s AS (SELECT phrase, id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM p JOIN f USING (word) JOIN n USING (word), t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id)::INT AS rank FROM s)
SELECT phrase, rank, id AS question_id, title, score FROM r JOIN d USING (id) WHERE rank <= 10
"""


def build_question_index(spark: SparkSession, folder: str, root: str) -> None:
    """Write the word index of all questions under `root`; searches use the newest complete one."""
    S.refuse_input_overlap(root, folder)
    texts = cut_lineage(O.question_words(Forum.load(spark, folder).questions))
    run_id = S.new_run_id()
    S.write_run(O.word_index(texts), f"{root}/words", run_id)
    # Written last: an index without its totals is not complete.
    S.write_run(O.index_totals(texts), f"{root}/totals", run_id)


def search_questions(
    spark: SparkSession, folder: str, phrases: tuple[str, ...] = PHRASES, root: str | None = None
) -> DataFrame:
    """The ten best questions for each phrase, from the index under `root`.

    Without `root`, or where it holds no index yet, one is built first.
    """
    root = root or fresh_output_dir(spark, "question-index")
    if S.latest_run(spark, f"{root}/totals") is None:
        build_question_index(spark, folder, root)
    totals = S.latest_run(spark, f"{root}/totals")
    index = spark.read.parquet(f"{root}/words/{totals.rsplit('/', 1)[1]}")
    return O.search(index, spark.read.parquet(totals), Forum.load(spark, folder).questions, list(phrases))
