"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
OVERHEAD = 16  # what a sequence costs besides its slots, in slots
ATTENTION = 12 * 2048  # length at which causal attention costs as much as all else: twelve times the model's width
GROUP = 20_000  # documents packed together, about


def sequence_cost(capacity: int) -> float:
    """What training on one sequence costs, in slots: attention grows with the square of its length."""
    return OVERHEAD + capacity + capacity * capacity / ATTENTION


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each piece, and each bin's capacity.

    Longest first, a piece goes to the open bin that it leaves with the least room. If none
    has room, a bin opens with the capacity that costs least for each slot it can be
    expected to fill: the piece, and what the largest pieces still to come that fit take of
    the rest, if open bins have no room for them. So a short bin opens where short pieces
    will fill it, and a long one where only several long pieces do.
    At the end every bin shrinks to the smallest capacity that holds its contents.
    """
    capacities = tuple(sorted(capacities))
    order = np.argsort(-lengths, kind="stable")
    rising = lengths[order[::-1]]  # the pieces still to come are always the first of these
    held = np.concatenate([[0], np.cumsum(rising)]).tolist()
    rising = rising.tolist()
    open_room = 0
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[int] = []  # the distinct amounts of room, sorted
    bins: dict[int, list[int]] = {}
    shortest = int(lengths.min()) if len(lengths) else 0

    for done, i in enumerate(order.tolist(), 1):
        size = int(lengths[i])
        at = bisect.bisect_left(room, size)
        if at < len(room):
            left = room[at]
            open_room -= left
            b = bins[left].pop()
            if not bins[left]:
                del bins[left], room[at]
        else:
            def cost(c: int) -> float:
                rest, last = c - size, min(bisect.bisect_right(rising, c - size), len(rising) - done)
                unclaimed = max(0, held[last] - open_room)
                while last:
                    rest -= rising[last - 1]
                    last = min(bisect.bisect_right(rising, rest), last - 1)
                return sequence_cost(c) / (size + min(c - size - rest, unclaimed))
            left = min((c for c in capacities if c >= size), key=cost)
            b = len(used)
            used.append(0)
        where[i], offset[i] = b, used[b]
        used[b] += size
        left -= size
        if left >= shortest:
            open_room += left
            if left not in bins:
                bisect.insort(room, left)
            bins.setdefault(left, []).append(b)
    final = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)
    return where, offset, final


def pack_documents(docs: DataFrame, length: Column, capacities: tuple[int, ...] = CAPACITIES, groups: int | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, sequence, position, capacity.

    `length` is a document's length in tokens. One longer than the largest capacity is cut
    into full pieces and a rest, so no token is lost; documents of length 0 or null have no
    piece. `sequence` names the training sequence, `position` the piece's place in it.
    Documents are dealt by a hash into groups of about GROUP, each packed on its own; a
    group costs at most a few part-filled sequences. Repeated rows are packed each.
    """
    largest = max(capacities)
    sized = docs.select(F.col("doc_id"), length.cast("long").alias("n")).where("n > 0")
    groups = groups or max(1, sized.count() // GROUP)
    copies = sized.groupBy("doc_id", "n").count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    pieces = copies.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / largest).cast("int")))).select(
        "doc_id", "piece", (F.col("piece") * F.lit(largest).cast("long")).alias("start"),
        F.least(F.lit(largest).cast("long"), F.col("n") - F.col("piece") * largest).alias("length"),
        F.pmod(F.xxhash64("doc_id", "n", "piece", "copy"), F.lit(groups)).alias("group"))

    def one(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece"], ignore_index=True)
        where, offset, size = pack(pdf["length"].to_numpy(), capacities)
        return pdf.drop(columns="group").assign(sequence=[f"{key[0]}-{b}" for b in where], position=offset, capacity=size[where])

    return pieces.groupBy("group").applyInPandas(
        one, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
             "sequence string, position long, capacity long")
