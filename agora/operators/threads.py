"""Reply trees: roots, depths, ancestors, descendants, broken chains, layout.

Replies point at their parent through parent_id, across questions. A chain
ends at a reply with a null parent (its root), breaks at a parent_id that
matches no reply, or runs into a cycle.

All of this is computed by pointer jumping: every reply keeps a pointer up its
chain and a running value, and each round replaces the pointer by the
pointer's pointer, so a chain of length L is resolved in about log2(L) rounds
of one join each, however deep the threads are. Each round writes the rows
still climbing to the shared folder (resolved rows are written once, in the
round that resolves them), so a lost executor recomputes one round, not the
whole chain of rounds. The joins go through `skew.join_to_one`, because many
replies can point at the same ancestor. Only `forum_order` lays out small
discussions inside tasks instead.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.ordering import number_rows
from agora.operators.prefix import prefix_sum
from agora.operators.skew import join_to_one
from agora.session import cut_lineage

ROOT, MISSING, CYCLE = "root", "missing_parent", "cycle"

# Replies of a question, or of some questions together, that a task lays out at once.
IN_TASK = 200_000
LEAST_GROUPS = 64


def links(replies: DataFrame, rows: int | None = None) -> DataFrame:
    """(id, parent_id, parent_exists) for every reply; `rows`, the number of
    replies when the caller knows it."""
    nodes = replies.select("id", "parent_id")
    known = replies.select(F.col("id").alias("__known"))
    with_parent = join_to_one(nodes, known, "parent_id", "__known", "left", salt_by=["id"], rows_hint=rows)
    return with_parent.select("id", "parent_id", F.col("__known").isNotNull().alias("parent_exists"))


def resolve_chains(replies: DataFrame, rows: int | None = None, known_links: DataFrame | None = None) -> DataFrame:
    """(id, status, root_id, depth, missing_parent_id) for every reply.

    status is 'root' when the chain reaches a reply with a null parent (then
    root_id and depth are set; depth 0 for a top-level reply),
    'missing_parent' when it reaches a parent_id matching no reply, and
    'cycle' when it repeats a reply.
    """
    l = known_links if known_links is not None else links(replies, rows)
    top = F.col("parent_id").isNull()
    lost = ~top & ~F.col("parent_exists")
    state = l.select(
        "id",
        F.when(top, F.lit(ROOT)).when(lost, F.lit(MISSING)).alias("status"),
        F.when(top, F.col("id")).alias("root_id"),
        F.when(top, F.lit(0)).when(lost, F.lit(1)).cast("long").alias("depth"),
        F.when(lost, F.col("parent_id")).alias("missing_parent_id"),
        F.when(~top & ~lost, F.col("parent_id")).alias("nxt"),
        F.when(~top & ~lost, F.lit(1)).cast("long").alias("dist"),
    )
    ends = climb(state)
    return ends.withColumn("depth", F.when(F.col("status") == ROOT, F.col("depth")))


def climb(state: DataFrame) -> DataFrame:
    """(id, status, root_id, depth, missing_parent_id), every chain followed to its end.

    `state` has these columns, a status where a row's end is known, and for
    the others `nxt`, another id of `state`, `dist` links up. `depth` counts
    the links to the end: the root, or the parent that is missing.
    """
    state = cut_lineage(state)
    cols = ["id", "status", "root_id", "depth", "missing_parent_id", "nxt", "dist"]
    # Resolved rows are written once, in the round that resolves them; each
    # round rewrites only the rows still climbing.
    done_parts = [state.where(F.col("status").isNotNull())]
    todo = state.where(F.col("status").isNull())
    pending = todo.count()
    while pending:
        target = reduce(DataFrame.unionByName, done_parts + [todo]).select(
            F.col("id").alias("__t"), F.col("status").alias("__s"), F.col("root_id").alias("__r"),
            F.col("depth").alias("__d"), F.col("missing_parent_id").alias("__m"),
            F.col("nxt").alias("__n"), F.col("dist").alias("__dist"),
        )
        j = join_to_one(todo.select("id", "nxt", "dist"), target, "nxt", "__t", "inner", salt_by=["id"], rows_hint=pending)
        resolved = F.col("__s").isNotNull()
        stepped = cut_lineage(
            j.select(
                "id",
                F.col("__s").alias("status"),
                F.col("__r").alias("root_id"),
                (F.col("dist") + F.col("__d")).alias("depth"),
                F.col("__m").alias("missing_parent_id"),
                F.when(~resolved, F.col("__n")).alias("nxt"),
                F.when(~resolved, F.col("dist") + F.col("__dist")).alias("dist"),
            )
        )
        done_parts.append(stepped.where(F.col("status").isNotNull()))
        todo = stepped.where(F.col("status").isNull())
        still = todo.count()
        if still == pending:
            # A round that resolves nothing leaves only chains that never end.
            done_parts.append(todo.withColumn("status", F.lit(CYCLE)))
            break
        pending = still
    state = reduce(DataFrame.unionByName, [p.select(*cols) for p in done_parts])
    return state.select("id", "status", "root_id", "depth", "missing_parent_id")


def path_sums(nodes: DataFrame, weight: str) -> DataFrame:
    """(id, total): `weight` summed over each node and all nodes above it.

    `nodes` holds (id, parent_id, weight) of a forest: every non-null
    parent_id is an id of `nodes` and there are no cycles.
    """
    state = cut_lineage(
        nodes.select("id", F.col("parent_id").alias("nxt"), F.col(weight).cast("long").alias("acc"))
    )
    done_parts = [state.where(F.col("nxt").isNull())]
    todo = state.where(F.col("nxt").isNotNull())
    while pending := todo.count():
        target = reduce(DataFrame.unionByName, done_parts + [todo]).select(
            F.col("id").alias("__t"), F.col("nxt").alias("__n"), F.col("acc").alias("__a")
        )
        stepped = cut_lineage(
            join_to_one(todo, target, "nxt", "__t", "inner", salt_by=["id"], rows_hint=pending).select(
                "id", F.col("__n").alias("nxt"), (F.col("acc") + F.col("__a")).alias("acc")
            )
        )
        done_parts.append(stepped.where(F.col("nxt").isNull()))
        todo = stepped.where(F.col("nxt").isNotNull())
    state = reduce(DataFrame.unionByName, done_parts)
    return state.select("id", F.col("acc").alias("total"))


def thread_depth(replies: DataFrame) -> DataFrame:
    """(id, root_id, depth, broken) for every reply."""
    chains = resolve_chains(replies)
    ok = F.col("status") == ROOT
    return chains.select(
        "id", F.when(ok, F.col("root_id")).alias("root_id"), F.when(ok, F.col("depth")).alias("depth"),
        (~ok).alias("broken"),
    )


def broken_chains(replies: DataFrame) -> DataFrame:
    """(id, problem, missing_parent_id) for replies whose chain reaches no root."""
    chains = resolve_chains(replies)
    return chains.where(F.col("status") != ROOT).select(
        "id", F.col("status").alias("problem"), F.col("missing_parent_id")
    )


def _compose(first: DataFrame, then: DataFrame, rows: int | None = None) -> DataFrame:
    """(id, ancestor_id, distance) pairs reached by a `first` step then a `then`
    step; `rows` is the size of `first` when known."""
    a = first.select("id", F.col("ancestor_id").alias("__via"), F.col("distance").alias("__d0"))
    b = then.select(F.col("id").alias("__u"), F.col("ancestor_id").alias("__a"), F.col("distance").alias("__d1"))
    return join_to_one(a, b, "__via", "__u", "inner", salt_by=["id"], rows_hint=rows).select(
        "id", F.col("__a").alias("ancestor_id"), (F.col("__d0") + F.col("__d1")).alias("distance")
    )


def ancestors(replies: DataFrame) -> DataFrame:
    """(id, ancestor_id, distance) for every reply and every reply above it.

    Doubling: `reach` holds all ancestors at distance 1..2^k and `jump` the
    one at exactly 2^k; composing them adds distances 2^k+1..2^(k+1). Each
    pair keeps its smallest distance, a reply never lists itself, and the loop
    stops at the first round that adds no pair, which also ends cycles.
    """
    l = links(replies).where(F.col("parent_exists"))
    jump = cut_lineage(l.select("id", F.col("parent_id").alias("ancestor_id"), F.lit(1).cast("long").alias("distance")))
    reach = cut_lineage(jump.where(F.col("id") != F.col("ancestor_id")))
    size = reach.count()
    jumps = jump.count()
    while True:
        merged = cut_lineage(
            reach.unionByName(_compose(jump, reach, jumps))
            .where(F.col("id") != F.col("ancestor_id"))
            .groupBy("id", "ancestor_id")
            .agg(F.min("distance").alias("distance"))
        )
        new_size = merged.count()
        if new_size == size:
            return merged
        jump = cut_lineage(_compose(jump, jump, jumps))
        jumps = jump.count()
        reach, size = merged, new_size


def _cycle_members(replies: DataFrame, chains: DataFrame) -> DataFrame:
    """(id, cycle_key) for replies that lie on a cycle; cycle_key is the
    smallest id of the cycle.

    Only replies whose chain ends in a cycle are examined. Each climbs at
    least as many steps as there are such replies, doubling its step per
    round and noting the smallest id on the way. By then all have arrived on
    a cycle, every member of a cycle has been arrived at, and a member has
    been all the way round.
    """
    stuck = cut_lineage(
        replies.join(chains.where(F.col("status") == CYCLE).select("id"), "id", "left_semi")
        .select("id", F.col("parent_id").alias("up"), F.col("id").alias("low"))
    )
    rows, steps = stuck.count(), 1
    while steps < rows:
        above = stuck.select(F.col("id").alias("__t"), F.col("up").alias("__up"), F.col("low").alias("__low"))
        stuck = cut_lineage(
            join_to_one(stuck, above, "up", "__t", "inner", salt_by=["id"], rows_hint=rows).select(
                "id", F.col("__up").alias("up"), F.least("low", "__low").alias("low")
            )
        )
        steps *= 2
    arrived_at = stuck.select(F.col("up").alias("__member")).distinct()
    return stuck.join(arrived_at, F.col("id") == F.col("__member"), "left_semi").select(
        "id", F.col("low").alias("cycle_key")
    )


def forest_descendants(forest: DataFrame) -> DataFrame:
    """(id, num_descendants) in a forest of (id, parent_id), by doubling.

    cnt holds the descendants at distance 1..2^k, jump the ancestor at exactly
    2^k. Descendants at 2^k+1..2^(k+1) of v are those within 2^k of the
    nodes whose 2^k-th ancestor is v, so each round adds their counts.
    """
    edges = forest.where(F.col("parent_id").isNotNull())
    children = edges.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("__c"))
    cnt = cut_lineage(
        forest.select("id").join(children, "id", "left").select("id", F.coalesce("__c", F.lit(0)).cast("long").alias("cnt"))
    )
    jump = cut_lineage(edges.select("id", F.col("parent_id").alias("up")))
    while jumps := jump.count():
        lifted = jump.join(cnt, "id").groupBy(F.col("up").alias("id")).agg(F.sum("cnt").alias("__add"))
        cnt = cut_lineage(
            cnt.join(lifted, "id", "left").select("id", (F.col("cnt") + F.coalesce("__add", F.lit(0))).alias("cnt"))
        )
        nxt = jump.select(F.col("id").alias("__u"), F.col("up").alias("__up"))
        jump = cut_lineage(
            join_to_one(jump, nxt, "up", "__u", "inner", salt_by=["id"], rows_hint=jumps).select(
                "id", F.col("__up").alias("up")
            )
        )
    return cnt.select("id", F.col("cnt").alias("num_descendants"))


def descendant_counts(replies: DataFrame) -> DataFrame:
    """(id, num_children, num_descendants) for every reply.

    Edges out of replies on a cycle are cut, leaving a forest whose roots
    include the cycle members; forest counts are exact for every reply off a
    cycle. A reply on a cycle reaches every other member and everything
    hanging below any member.
    """
    l = cut_lineage(links(replies))
    chains = resolve_chains(replies, known_links=l)
    cycles = _cycle_members(replies, chains)
    children = (
        l.where(F.col("parent_exists"))
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("num_children"))
    )
    forest = l.join(cycles.select(F.col("id").alias("__cyc")), F.col("id") == F.col("__cyc"), "left").select(
        "id", F.when(F.col("parent_exists") & F.col("__cyc").isNull(), F.col("parent_id")).alias("parent_id")
    )
    fdesc = forest_descendants(forest)
    per_cycle = (
        cycles.join(fdesc, "id")
        .groupBy("cycle_key")
        .agg((F.count(F.lit(1)) - 1 + F.sum("num_descendants")).alias("__cycle_desc"))
    )
    on_cycle = cycles.join(per_cycle, "cycle_key").select(F.col("id").alias("__cid"), "__cycle_desc")
    return (
        fdesc.join(on_cycle, F.col("id") == F.col("__cid"), "left")
        .join(children, "id", "left")
        .select(
            "id",
            F.coalesce("num_children", F.lit(0)).cast("long").alias("num_children"),
            F.coalesce("__cycle_desc", "num_descendants").cast("long").alias("num_descendants"),
        )
    )


def thread_order(replies: DataFrame, question_id: int) -> DataFrame:
    """(id, position, depth): one question's replies laid out depth-first.

    Within the question a reply's parent counts only if it is a reply of the
    same question; otherwise the reply is top-level here. Top-level replies
    and siblings go by ascending id, each followed by its whole subtree.
    A reply's position is the sum, over it and its ancestors, of one plus the
    subtree sizes of its earlier siblings. Replies in or below a cycle come
    last by ascending id, with null depth.
    """
    rq = replies.where(F.col("question_id") == F.lit(question_id)).select("id", "parent_id")
    n = rq.count()
    local = join_to_one(
        rq, rq.select(F.col("id").alias("__p")), "parent_id", "__p", "left", salt_by=["id"], rows_hint=n
    ).select("id", F.col("__p").alias("parent_id"))
    return _laid_out(cut_lineage(local), n)


def forum_order(replies: DataFrame, in_task: int = IN_TASK) -> DataFrame:
    """(id, position, depth): the replies of every question in the order of `thread_order`.

    Positions of one question ascend in its order; they need not start at 1 or
    be consecutive. Questions of at most `in_task` replies are laid out many at
    a time inside tasks, which moves each reply once; larger ones in rounds.
    """
    nodes = replies.where(F.col("id").isNotNull()).select("id", "parent_id", "question_id")
    # At most all replies / in_task questions.
    large = cut_lineage(
        nodes.groupBy(F.col("question_id").alias("__large")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > in_task).select("__large")
    )
    is_large = F.col("question_id") == F.col("__large")
    groups = max(LEAST_GROUPS, ceil(nodes.count() / IN_TASK))
    group = F.pmod(F.xxhash64("question_id"), F.lit(groups)).alias("__group")
    small = nodes.join(F.broadcast(large), is_large, "left_anti").select("id", "parent_id", "question_id", group)
    placed = small.groupBy("__group").applyInArrow(_reading_order, "id bigint, position bigint, depth bigint")
    if large.isEmpty():
        return placed
    nodes = nodes.join(F.broadcast(large), is_large, "left_semi")
    above = nodes.select(F.col("id").alias("__p"), F.col("question_id").alias("__pq"))
    same = F.when(F.col("question_id") == F.col("__pq"), F.col("parent_id"))
    local = cut_lineage(join_to_one(nodes, above, "parent_id", "__p", "left", salt_by=["id"]).select("id", same.alias("parent_id")))
    return placed.unionByName(_laid_out(local, local.count()))


def _reading_order(replies: pa.Table) -> pa.Table:
    """(id, position, depth) of all replies (id, parent_id, question_id) of some questions."""
    ids, parents, questions = (replies[c].to_pylist() for c in ("id", "parent_id", "question_id"))
    question = dict(zip(ids, questions))
    top, answers = [], defaultdict(list)
    for i, parent, q in sorted(zip(ids, parents, questions), key=itemgetter(0), reverse=True):
        (answers[parent] if question.get(parent) == q else top).append(i)
    order, depths, waiting = [], [], [(i, 0) for i in top]
    while waiting:
        i, depth = waiting.pop()
        order.append(i)
        depths.append(depth)
        waiting += [(a, depth + 1) for a in answers.pop(i, ())]
    # What is left answers itself in a circle, or hangs below one.
    rest = sorted(i for below in answers.values() for i in below)
    order += rest
    columns = (order, range(len(order)), depths + [None] * len(rest))
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "position", "depth"), columns)})


def _laid_out(local: DataFrame, n: int) -> DataFrame:
    """(id, position, depth) of `n` rows (id, parent_id) whose parents are all among them."""
    chains = resolve_chains(local, n, local.withColumn("parent_exists", F.col("parent_id").isNotNull()))
    reachable = local.join(chains.where(F.col("status") == ROOT).select("id", "depth"), "id")
    sizes = forest_descendants(reachable.select("id", "parent_id")).select(
        "id", (F.col("num_descendants") + 1).alias("size")
    )
    grouped = reachable.join(sizes, "id").withColumn(
        "__grp", F.coalesce(F.col("parent_id").cast("string"), F.lit("top"))
    )
    before = prefix_sum(grouped, [F.asc("__grp"), F.asc("id")], "size", "__before")
    starts = before.groupBy(F.col("__grp").alias("__g")).agg(F.min("__before").alias("__start"))
    offs = join_to_one(before, starts, "__grp", "__g", "inner", salt_by=["id"], rows_hint=n).select(
        "id", "parent_id", "depth", (F.col("__before") - F.col("__start") + 1).alias("off")
    )
    positions = path_sums(offs.select("id", "parent_id", "off"), "off").join(offs.select("id", "depth"), "id")
    placed = positions.select("id", F.col("total").alias("position"), "depth")
    n_placed = reachable.select(F.count(F.lit(1))).scalar()
    rest = local.join(reachable.select("id"), "id", "left_anti")
    rest = number_rows(rest.select("id"), [F.asc("id")], "position", start=n_placed).select(
        "id", "position", F.lit(None).cast("long").alias("depth")
    )
    return placed.unionByName(rest)


def thread_stats(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Per existing question with replies: num_replies, num_top_level,
    max_depth (over replies whose chain reaches a root) and num_participants."""
    chains = resolve_chains(replies)
    r = replies.select("id", "question_id", "parent_id", "user_id").join(chains.select("id", "status", "depth"), "id")
    per_q = r.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.sum(F.when(F.col("parent_id").isNull(), 1).otherwise(0)).cast("long").alias("num_top_level"),
        F.max(F.when(F.col("status") == ROOT, F.col("depth"))).alias("max_depth"),
        F.count_distinct("user_id").alias("num_participants"),
    )
    return per_q.join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
