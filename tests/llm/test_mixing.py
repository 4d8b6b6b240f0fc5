"""Source targets against filling sources step by step, and what a mix takes."""

import math

from odd_rows import documents, odd_documents

from agora.llm.mixing import mix, repeat_documents, source_targets


def fill(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else level * weight[s]
            rest -= target[s]
        free -= over or free
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 50, None: 7}, {"x": 5}, {"b": 0, "a": 3}, {chr(97 + i): (i * 37) % 90 + 1 for i in range(20)}):
        table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
        want = fill(sizes)
        assert got.keys() == want.keys()
        assert all(math.isclose(got[s], want[s], abs_tol=1e-9) for s in want)


def test_taken_words_come_near_the_target_and_reruns_agree(spark):
    docs = documents(spark, ["w " * (5 + i % 50) for i in range(6000)])
    rows = mix(docs).collect()
    assert sorted(rows) == sorted(mix(docs.repartition(7)).collect())
    assert all(r["copies"] <= 2 for r in rows)
    for target in {r["target"] for r in rows}:
        taken = sum(r["size"] * r["copies"] for r in rows if r["target"] == target)
        assert abs(taken / target - 1) < 0.05


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mix(docs).count() == docs.count()
    assert mix(docs.limit(0)).count() == 0
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r["copies"] for r in mix(docs).collect())
