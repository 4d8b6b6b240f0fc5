"""Packing documents into training sequences of a fixed length.

Documents are dealt to groups of bounded size by a hash, and each group is
packed by best fit: the longest first, each into the fullest sequence that
still has room. A sequence takes no two texts of one duplicate cluster, and
no more of a source once that source fills its share. Both are kept as
bitmaps, so the search for the next best sequence tests two bits.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.near_duplicates import find_near_duplicates
from agora.llm.text import WORD
from agora.session import cut_lineage


def pack(length: np.ndarray, source: np.ndarray, cluster: np.ndarray, capacity: int, source_share: float) -> np.ndarray:
    """The sequence, from 0, of every piece; no piece is longer than `capacity`.

    `source` and `cluster` are numbers from 0. Open sequences are kept in the
    order of the room they have left; the search starts at the least room
    that suffices and goes on until source and cluster allow the sequence.
    """
    bins = np.zeros(len(length), np.int64)
    room: list[tuple[int, int]] = []
    full_sources: list[int] = []
    clusters: list[int] = []
    held: list[dict[int, int]] = []
    for i in np.lexsort((np.arange(len(length)), -length)):
        size, s, c = int(length[i]), int(source[i]), int(cluster[i])
        at = bisect_left(room, (size, -1))
        while at < len(room) and ((full_sources[room[at][1]] >> s) | (clusters[room[at][1]] >> c)) & 1:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            full_sources.append(0)
            clusters.append(0)
            held.append({})
        bins[i] = chosen
        clusters[chosen] |= 1 << c
        held[chosen][s] = held[chosen].get(s, 0) + size
        if held[chosen][s] >= source_share * capacity:
            full_sources[chosen] |= 1 << s
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def pack_documents(
    docs: DataFrame, capacity: int = 2048, source_share: float = 0.5, group_size: int = 2000, cluster: str | None = None,
    near_copies: bool = False,
) -> DataFrame:
    """Where every word of `docs` goes: one row per piece of a document.

    (doc_id, copy, start, length, sequence_id, position): `length` words from
    word `start` stand at word `position` of the sequence. A text longer than
    `capacity` words is cut into full pieces and a rest. `copy` tells rows
    with the same id apart. `cluster` names a column of duplicate clusters;
    without it, equal texts are one cluster, and with `near_copies` all texts
    that `find_near_duplicates` links. Texts without words take no room
    and have no row. Groups hold about `group_size` documents; each leaves
    a few sequences partly empty. Rows without an id are dealt by their text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    node = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))  # rows without an id are compared too
    sized = docs.select(
        node.alias("node"),
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.xxhash64(text) if cluster is None else F.xxhash64(F.col(cluster))).alias("cluster"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    ).where("words > 0")
    if near_copies:
        found = find_near_duplicates(docs.select(node.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("node"))
        # Joined to the word counts, so that no text is moved.
        sized = sized.drop("cluster").join(cut_lineage(found.agg(F.min("component_id").alias("cluster"))), "node")
    groups = max(1, -(-docs.count() // group_size))
    # The draw includes the cluster's own hash only through the id, so copies of a text spread over groups.
    dealt = sized.withColumn("batch", F.pmod(F.xxhash64("node"), F.lit(groups))).drop("node")

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "source", "cluster", "words"], ignore_index=True)
        rows["copy"] = rows.groupby("doc_id", dropna=False).cumcount()
        words = rows["words"].to_numpy()
        pieces = -(-words // capacity)
        at = np.repeat(np.arange(len(rows)), pieces)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(words[at] - nth * capacity, capacity)
        source, cluster = (pd.factorize(rows[c])[0][at] for c in ("source", "cluster"))
        bins = pack(length, source, cluster, capacity, source_share)
        out = rows.loc[at, ["doc_id", "copy"]].reset_index(drop=True)
        out["start"], out["length"] = nth * capacity, length
        out["sequence_id"] = int(rows["batch"].iloc[0]) * 2**32 + bins
        out["position"] = out.groupby("sequence_id")["length"].cumsum() - length
        return out

    return dealt.groupBy("batch").applyInPandas(
        pack_group, "doc_id long, copy long, start long, length long, sequence_id long, position long"
    )
