"""Leaving out records whose references do not hold, and what the copy then holds."""

from agora.plans import references
from agora.sources.tables import read_store
from tests.conftest import write_tables


def test_a_loss_spreads_and_sound_cycles_stay(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", {
        "users": [(1, "a", "b")],
        "questions": [(10, "t", "b", 1), (11, "t", "b", 9)],  # the author of 11 does not exist
        "question_follows": [(1, 1, 10), (1, 1, 10), (2, 1, 11), (3, 1, 99)],
        "question_likes": [(1, 1, "t", 10), (2, 9, None, 11)],
        "replies": [
            (1, 10, None, 1, ""), (2, 10, 1, 1, ""), (3, 11, 2, 1, ""), (4, 10, 3, 1, ""), (5, 10, 4, 1, ""),
            (6, 10, 7, 1, ""), (7, 10, 6, 1, ""),  # a cycle that keeps all its references
            (8, 10, 9, 1, ""), (9, 10, 8, 9, ""), (10, 10, 8, 1, ""),  # and one that loses a user
        ],
    })
    gone = {tuple(r) for r in references.enforce_foreign_keys(spark, folder, f"{scratch}/out").collect()}
    assert gone == {
        ("questions", 11, True), ("question_follows", 2, False), ("question_follows", 3, True), ("question_likes", 2, True),
        ("replies", 3, False), ("replies", 4, False), ("replies", 5, False),
        ("replies", 8, False), ("replies", 9, True), ("replies", 10, False),
    }
    kept = {name: sorted(r.id for r in df.collect()) for name, df in read_store(spark, f"{scratch}/out").items()}
    assert kept == {"users": [1], "questions": [10], "question_follows": [1], "question_likes": [1], "replies": [1, 2, 6, 7]}
