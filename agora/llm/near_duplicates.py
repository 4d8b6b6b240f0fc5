"""Groups of near-duplicate documents, by SetSketch and full comparison.

A document is the set of its five-word shingles; two are linked if they share
at least 75% of all their shingles. For every document a SetSketch is kept:
each of its registers holds the smallest of the exponentially distributed
values that the shingles draw for it, on a logarithmic scale. Registers of
two sets agree about as often as the sets overlap, so documents that agree on
some band of four registers are candidates. Sketches of parts merge by taking
the larger register. Candidates that the sketches show to be unlike, by the
likelihood of all registers together, are left; the rest are compared on
their full sets.

Documents with equal sets are one node. Within a bucket of documents that
agree on a band, all are first compared with the most typical of them, the
one whose own buckets are fullest. For copies of a text that is the text they
were made from, so this joins them without looking at all pairs. Only members
that are still in different components are then compared with each other, in
blocks: first their sketches, then the full sets of those that may be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.text import blocks, find_words, hash_runs, mix
from agora.session import cut_lineage

SHINGLE = 5
PERCENT = 75
REGISTERS = 128
BAND = 4
# Up to so many ids (about 5 MB) are sent to where the texts are; beyond it, texts move to the ids.
BROADCAST_IDS = 200_000
# A block has two pieces of a bucket, each of about so many documents or shingles at most.
PIECE, PIECE_SHINGLES = 400, 1_000_000
# With 32 bands of 4 registers, sets that overlap by 75% miss all bands once in 180,000 pairs.

_BASE, _RATE, _TOP = 1.001, 20.0, 65534
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, A-Z taken as a-z.

    A text of fewer than five words has one shingle, all its words; a text
    without words has none.
    """
    begin, end, first = find_words(data, offsets)
    word = hash_runs(data, begin, end, any_case=True)
    rolled = np.zeros(max(len(word) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        rolled = mix(rolled * _ODD + word[k : len(word) - SHINGLE + 1 + k])
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(rolled[a : b - SHINGLE + 1]))
        else:
            whole = np.full(1, b - a, np.uint64)
            for w in word[a:b]:
                whole = mix(whole * _ODD + w)
            sets.append(whole[: b - a])
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """REGISTERS registers for each set; an empty set has zeros.

    Every element sends out a sequence of growing values, each to a random
    register. A value above the largest minimum of a set so far cannot
    matter, so an element stops there.
    """
    lengths = np.array([len(s) for s in sets])
    state = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    value = np.zeros(len(state))
    least = np.full(len(sets) * REGISTERS, np.inf)
    while len(state):
        state = mix(state + _ODD)
        value = value - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / REGISTERS
        np.minimum.at(least, owner * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64), value)
        going = value < least.reshape(-1, REGISTERS).max(1)[owner]
        state, owner, value = state[going], owner[going], value[going]
    scaled = np.floor(1 - np.log(least / _RATE) / np.log(_BASE))
    return np.clip(scaled, 0, _TOP).astype(np.uint16).reshape(-1, REGISTERS)


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the most likely overlap of `a` and `b`, rows of registers, comes near PERCENT.

    With the sizes known, the numbers of registers larger in `a`, larger in
    `b` and equal depend on the overlap alone. Their likelihood has one peak,
    which lies above a value if the likelihood still rises there. The
    estimate is off by more than 0.2 about once in ten million pairs.
    """
    least = PERCENT / 100 - 0.2
    more, less = (a > b).sum(1), (a < b).sum(1)
    u = size_a / (size_a + size_b)
    only_a, only_b = u - (1 - u) * least, (1 - u) - u * least
    possible = (only_a > 0) & (only_b > 0)
    only_a, only_b = np.where(possible, only_a, 1), np.where(possible, only_b, 1)
    return possible & ((REGISTERS - more - less) / least >= more * (1 - u) / only_a + less * u / only_b)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers, bands) for every row.

    `set_a` and `set_b` together identify the set of shingles.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(1, REGISTERS // BAND + 1, dtype=np.uint64) * _ODD
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                registers = sketch(sets)
                bands = mix(registers.view(np.uint64) ^ number).view(np.int64)
                sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sums[:, 0]),
                        pa.array(sums[:, 1]),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.array([b.tobytes() for b in bands], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands binary"
    )


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (member, centre) whose sketches allow an overlap of PERCENT."""
    side = lambda p: sketches.select(F.col("doc_id").alias(p), F.col("registers").alias(f"r_{p}"), F.col("n_shingles").alias(f"n_{p}"))
    both = pairs.join(side("member"), "member").join(side("centre"), "centre")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                member, centre, a, b, n_a, n_b = (batch.column(i) for i in range(6))
                near = likely(_registers(a), _registers(b), n_a.to_numpy(), n_b.to_numpy())
                yield pa.RecordBatch.from_arrays([member, centre], ["member", "centre"]).filter(pa.array(near))

    return both.select("member", "centre", "r_member", "r_centre", "n_member", "n_centre").mapInArrow(
        test, "member long, centre long"
    )


def _confirm(pairs: DataFrame, docs: DataFrame, piece: int = 200) -> DataFrame:
    """(high, low) for the pairs whose full sets overlap by at least PERCENT.

    The texts that are compared with one centre are brought to it in pieces
    of about `piece`, so a text with many copies fills no task. Each task
    reads a piece in order: first the centre, then the others, one at a time.
    """
    pieces = F.ceil(F.col("n") / piece).cast("int")
    sizes = cut_lineage(pairs.groupBy("centre").agg(F.count("*").alias("n")))
    members = pairs.join(sizes, "centre").select(
        "centre", F.pmod(F.xxhash64("member"), pieces).cast("int").alias("piece"), F.lit(True).alias("other"), "member"
    )
    centres = sizes.select(
        "centre", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), F.lit(False).alias("other"), F.col("centre").alias("member")
    )
    wanted = cut_lineage(members.unionByName(centres))
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("member"), "text")
        .join(wanted, "member")
        .select("centre", "piece", "other", "member", "text")
        .repartition("centre", "piece")
        .sortWithinPartitions("centre", "piece", "other")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, common = None, []
        for batch in batches:
            found = []
            centre, piece, other, member = (batch.column(i).to_pylist() for i in range(4))
            for first, _, data, offsets in blocks(batch.column(4)):
                for i, own in enumerate(shingle_sets(data, offsets), first):
                    if (centre[i], piece[i]) != group:
                        group, common = (centre[i], piece[i]), []
                    if not other[i]:
                        common.append(own)  # several, if rows share the centre's id
                    elif any(_alike(own, c) for c in common):
                        found.append((max(member[i], centre[i]), min(member[i], centre[i])))
            high, low = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    return rows.mapInArrow(compare, "high long, low long").distinct()


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, doc_id, size) for every band of every document."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            ids, sizes = (np.repeat(batch.column(i).to_numpy(), REGISTERS // BAND) for i in (0, 2))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (buckets, ids, sizes))), ["bucket", "doc_id", "size"])

    return sketches.select("doc_id", "bands", "n_shingles").mapInArrow(spread, "bucket long, doc_id long, size long")


def _shared(buckets: DataFrame) -> DataFrame:
    """(bucket, doc_id, size, centre) for buckets with several documents."""
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = cut_lineage(buckets.join(cut_lineage(several.where("a < b").select("bucket", "n")), "bucket"))
    typical = cut_lineage(shared.groupBy("doc_id").agg(F.sum("n").alias("weight")))
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("id")))
    centres = shared.join(typical, "doc_id").groupBy("bucket").agg((-best["id"]).alias("centre"))
    return shared.select("bucket", "doc_id", "size").join(cut_lineage(centres), "bucket")


def _in_blocks(members: DataFrame) -> DataFrame:
    """(block, doc_id, component) such that any two members of a bucket meet in a block.

    A large bucket is cut into pieces and every two of them make a block, so
    a member is copied once per piece and no block outgrows a task.
    """
    size = cut_lineage(members.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / PIECE, F.sum("size") / PIECE_SHINGLES)).cast("int").alias("pieces")
    ))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    copies = members.join(size, "bucket").select(
        "*", piece.alias("piece"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    )
    # Two blocks of equal hash are compared as one, which changes no result.
    block = F.xxhash64("bucket", F.least("piece", "other"), F.greatest("piece", "other"))
    return copies.where("piece <> other or pieces = 1").select(block.alias("block"), "doc_id", "component")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block at a time, from batches sorted by their first column."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        block = table.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1)]
        for first, end in zip(starts, starts[1:]):
            yield table.slice(first, end - first).combine_chunks()
        rest = table.slice(starts[-1])
    if rest:
        yield rest.combine_chunks()


def _across(component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members with those of other components, each such pair once.

    Members of the largest component only come up as partners. Components
    that the caller joins in `component` are no longer compared.
    """
    names, sizes = np.unique(component, return_counts=True)
    largest = component == names[sizes.argmax()]
    order = np.argsort(largest, kind="stable")
    for k, i in enumerate(order[: len(order) - largest.sum()], 1):
        yield i, order[k:][component[order[k:]] != component[i]]


def _likely_members(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of `members` (block, doc_id, component) that may be linked to another component in their block."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            size, registers = rows.column(3).to_numpy(), _registers(rows.column(4))
            near = np.zeros(len(rows), bool)
            for i, others in _across(rows.column(2).to_numpy()):
                alike = others[likely(registers[i], registers[others], size[i], size[others])]
                near[alike] = True
                near[i] |= len(alike) > 0
            yield from rows.select([0, 1, 2]).filter(pa.array(near)).to_batches()

    rows = members.join(sketches, "doc_id").select("block", "doc_id", "component", "n_shingles", "registers")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(test, "block long, doc_id long, component long")


def _links_across(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(high, low) links that join all components of a block that full sets link."""
    if members.count() <= BROADCAST_IDS:
        members = F.broadcast(members)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = texts.join(members, "doc_id").select("block", "doc_id", "component", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            text = rows.column(3).combine_chunks()
            sets = [s for _, _, data, offsets in blocks(text) for s in shingle_sets(data, offsets)]
            size = np.array([len(s) for s in sets])
            ids, component = (rows.column(i).to_numpy()[size > 0] for i in (1, 2))  # rows that share an id may be empty
            size = size[size > 0]
            _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
            first = np.cumsum(size) - size
            own, found = np.zeros(len(shingle), np.int32), []
            component = component.copy()
            for i, others in _across(component) if len(ids) else ():
                mine = shingle[first[i] : first[i] + size[i]]
                own[mine] = 1
                shared = np.add.reduceat(own[shingle], first)[others]
                own[mine] = 0
                alike = others[100 * shared >= PERCENT * (size[i] + size[others] - shared)]
                joined, one_each = np.unique(component[alike], return_index=True)
                found += [(max(ids[i], ids[j]), min(ids[i], ids[j])) for j in alike[one_each]]
                component[np.isin(component, joined)] = component[i]
            high, low = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "high long, low long").distinct()


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    `component_id` is the smallest id that links lead to, the document's own
    included, and `kept` marks the document with that id. A null, empty or
    blank text is linked with nothing. A row without id is not compared; it
    has no component and is kept. Rows that share an id form one node with
    the links of all of them. Other columns of `docs` are ignored.
    """
    all_sketches = cut_lineage(sketch_documents(docs))
    sketches = all_sketches.where("n_shingles > 0 and doc_id is not null")
    same_set = sketches.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    same_set = cut_lineage(same_set)
    nodes = cut_lineage(sketches.join(same_set.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    buckets = cut_lineage(_shared(_buckets(nodes)))
    stars = cut_lineage(buckets.where("doc_id <> centre").select(F.col("doc_id").alias("member"), "centre").distinct())
    links = cut_lineage(_confirm(cut_lineage(_likely(stars, nodes)), docs))
    found = connected_components(links)

    # Members of a bucket that the first comparison left in different components.
    placed = buckets.select("bucket", "doc_id", "size").join(found, F.col("doc_id") == F.col("node"), "left")
    placed = cut_lineage(placed.select("bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")))
    members = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"), members)
    # Of buckets with the same members one is enough.
    apart = apart.where("a < b").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    left = cut_lineage(_in_blocks(cut_lineage(placed.join(apart, "bucket", "left_semi"))))
    more = cut_lineage(_links_across(cut_lineage(_likely_members(left, nodes)), docs))

    # Documents with several rows may stand for several sets; copies join their first document.
    copies = sketches.join(same_set.where("first_id < last_id"), ["set_a", "set_b"]).where("doc_id > first_id")
    copies = copies.select(F.col("doc_id").alias("high"), F.col("first_id").alias("low"))
    edges = found.toDF("high", "low").unionByName(more).unionByName(copies)
    final = cut_lineage(connected_components(edges))
    out = all_sketches.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The smallest id stays. Of several rows with that id the first in the
    order of their columns stays; rows without an id all stay.
    """
    found = cut_lineage(find_near_duplicates(docs).where("doc_id is not null"))
    ids = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    dropped = ids.where("component_id <> doc_id or n > 1").select("doc_id")
    repeated = ids.where("component_id = doc_id and n > 1").select("doc_id")
    row = F.min(F.struct(*docs.columns)).alias("row")
    one_each = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row).select("row.*")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).unionByName(one_each)
