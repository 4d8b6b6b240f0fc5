"""Question pages of a small made-up forum."""

import pytest

from agora.operators import threads
from agora.operators.threads import forum_order
from agora.plans.pages import export_question_pages
from agora.session import cut_lineage
from agora.sources.store import Forum
from tests.conftest import write_tables


def test_discussion_order_and_loops(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", {
        "users": [(1, "Ada", "Moss")],
        "questions": [(1, "t", "b", 1), (2, "t2", "b2", 9)],
        "question_follows": [(1, 1, 1), (1, 1, 1), (2, 8, 1)],
        "question_likes": [(1, 1, "false", 1)],
        # 3 answers 5, 6 answers a reply of another question, 7 and 8 answer each other, 9 answers 8.
        "replies": [(5, 1, None, 1, "a"), (3, 1, 5, 7, "b"), (4, 1, None, 1, "c"), (6, 1, 20, 1, "d"),
                    (7, 1, 8, 1, "e"), (8, 1, 7, 1, "f"), (9, 1, 8, 1, "g"), (20, 3, None, 1, "h")],
    })
    first, second = export_question_pages(spark, folder, f"{scratch}/out").orderBy("question_id").collect()
    assert [(r.id, r.depth) for r in first.replies] == [(4, 0), (5, 0), (3, 1), (6, 0), (7, None), (8, None), (9, None)]
    assert [r.author for r in first.replies[:3]] == ["Ada Moss", "Ada Moss", None]
    assert (first.author, first.num_follows, first.num_likes) == ("Ada Moss", 2, 1)
    assert (second.author, second.num_follows, second.num_likes, second.replies) == (None, 0, 0, [])


@pytest.mark.parametrize("in_task", [0, 3])
def test_large_discussions_are_ordered_like_small_ones(spark, small, in_task):
    replies = Forum.load(spark, small).replies

    def order(**limit):
        placed = forum_order(replies, **limit).join(replies.select("id", "question_id"), "id").toPandas()
        placed["depth"] = placed["depth"].fillna(-1)
        return placed.sort_values(["question_id", "position"])[["question_id", "id", "depth"]].values.tolist()

    assert order(in_task=in_task) == order()


def test_small_discussions_are_moved_once(spark, small, monkeypatch):
    written = []
    monkeypatch.setattr(threads, "cut_lineage", lambda df: written.append(df.columns) or cut_lineage(df))
    assert forum_order(Forum.load(spark, small).replies).count() > 0
    assert written == [["__large"]]
