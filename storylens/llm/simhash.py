"""SimHash fingerprints and exact linking of those that differ in few bits.

Linking follows the generalised pigeonhole principle: cut the 64 bits into m
parts with thresholds that add up to ``distance - m + 1``; two fingerprints
within the distance then agree up to its threshold in at least one part (a part
with threshold -1 is never looked at).  Bits that vary together share a part,
and a dynamic program gives each part the threshold that costs the fewest
probes and candidates.  Thresholds change the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored
from storylens.operators.graph import connected_components

BITS = 64
SEED = 42
#: Shuffling and joining one probe costs about as much as comparing this many candidates.
PROBE_COST = 100
#: bit value of every byte value, for counting set bits per column
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 without words.

    Words are separated by ASCII white space and compared with A-Z lowered.  A
    text with fewer words than a shingle is one shingle.  A bit is set if more
    than half of the shingles, repeats included, have it in their XXH64.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, joined = np.concatenate([[0], ends[:-1]]), b" ".join(words)
    last = ends[min(words_per_shingle, len(words)) - 1 :] - 1
    count = len(last)
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros((8, 8), np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), last[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        columns = hashes.view(np.uint8).reshape(-1, 8) + _COLUMNS
        set_bits += np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits((2 * set_bits > count).ravel(), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; a null text counts as empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, words_per_shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(prints, f"doc_id {kind}, fingerprint bigint")


@dataclass(frozen=True)
class Part:
    """Some of the bits, as a mask, and how many of them may differ."""

    mask: int
    threshold: int


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _grouped_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in groups of nearly equal size; correlated bits share a group."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0)
    norm = np.sqrt((bits**2).sum(0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(norm, norm)
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        order = sorted(left)
        group = [order[int(np.argmax(related[np.ix_(order, order)].sum(1)))]]
        left.discard(group[0])
        while len(group) < size:
            order = sorted(left)
            group.append(order[int(np.argmax(related[np.ix_(order, group)].sum(1)))])
            left.discard(group[-1])
        groups.append(group)
    return groups


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Parts and thresholds for ``total`` fingerprints that ``sample`` stands for.

    For each number of parts, the share of pairs that agree in a part up to
    each threshold is estimated from the sample's pairs, with independent fair
    bits counted in as one more pair.  The cheapest plan wins.
    """
    sample = np.ascontiguousarray(sample, "<u8")
    best: tuple[float, list[Part]] = (float("inf"), [])
    for parts in range(1 + distance // 3, distance + 2):
        budget, costs, masks = distance - parts + 1, [], []
        for group in _grouped_bits(sample, parts):
            width, mask = len(group), sum(1 << b for b in group)
            own = sample & np.uint64(mask)
            apart = np.bincount(np.concatenate([np.bitwise_count(own[i + 1 :] ^ own[i]) for i in range(len(own))] or [np.zeros(0, np.uint8)]), minlength=BITS + 1)
            ball = np.cumsum([comb(width, t) for t in range(budget + 1)])
            share = (np.cumsum(apart)[: budget + 1] + ball / 2.0**width) / (apart.sum() + 1)
            probes = PROBE_COST * total * (1 + ball)
            costs.append([0.0, *(probes + share * total * total)])
            masks.append(mask)
        # reach[i][s]: least cost of the first i parts with thresholds adding up to s - i
        reach: list[dict[int, tuple[float, list[int]]]] = [{0: (0.0, [])}]
        for cost in costs:
            row: dict[int, tuple[float, list[int]]] = {}
            for spent, (before, chosen) in reach[-1].items():
                for extra, more in enumerate(cost):
                    key, value = spent + extra, before + more
                    if key <= budget + parts and value < row.get(key, (float("inf"), []))[0]:
                        row[key] = (value, [*chosen, extra - 1])
            reach.append(row)
        cost, thresholds = reach[-1][budget + parts]
        if cost < best[0]:
            best = (cost, [Part(m, t) for m, t in zip(masks, thresholds) if t >= 0])
    return best[1]


def _flips(mask: int, radius: int) -> list[int]:
    """All values with at most ``radius`` bits, each within the mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(c)) for r in range(radius + 1) for c in combinations(bits, r)]


def _keyed(prints: DataFrame, parts: list[Part], spread: bool) -> DataFrame:
    """A row for each part: its number, the value to meet at and the fingerprint."""
    rows = []
    for number, part in enumerate(parts):
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(part.mask)))
        flips = F.array(*map(F.lit, _flips(part.mask, part.threshold if spread else 0)))
        rows.append(prints.select(F.lit(number).alias("part"), own.alias("own"), F.explode(flips).alias("flip"), "fingerprint"))
    out = rows[0]
    for more in rows[1:]:
        out = out.union(more)
    return out.select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("meet"), "fingerprint")


def _links_of_crowd(crowd: DataFrame, distance: int) -> DataFrame:
    """Links that connect a crowd as all its pairs would, without the pairs.

    Two values are within the distance just if some value lies within half of
    it (rounded down) from one and within the rest from the other.  So each
    fingerprint names the values around it, and whoever names one is linked to
    the least that is within the smaller half of it.
    """
    near = distance // 2
    flips = [(f, f.bit_count() if f >= 0 else BITS - (~f).bit_count()) for f in _flips((1 << BITS) - 1, distance - near)]
    around = crowd.select("fingerprint", F.explode(F.array(*(F.struct(F.lit(f).alias("flip"), F.lit(n <= near).alias("near")) for f, n in flips))).alias("x"))
    named = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("x.flip")).alias("middle"), "x.near")
    heads = named.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("head"), F.count("*").alias("n")).where("n > 1 and head is not null")
    return named.join(heads, "middle").where("fingerprint <> head").select("fingerprint", "head").distinct()


def close_pairs(prints: DataFrame, distance: int, sample_rows: int = 2_000, crowd: int = 20_000) -> DataFrame:
    """Links between distinct fingerprints that connect all within ``distance`` bits.

    ``prints`` has one distinct ``fingerprint`` a row.  Pairs meet in the plan's
    parts and are verified on all bits.  Where more than ``crowd`` fingerprints
    meet at one value, their number of pairs would grow with its square; those
    are connected through the values between them instead, which gives the same
    components.
    """
    total = prints.count()
    if total < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a <> b")
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).toArrow().column(0).to_numpy()
    parts = plan_parts(sample.astype(np.int64).view(np.uint64), total, distance)
    index, probes = _keyed(prints, parts, False), _keyed(prints, parts, True)
    crowded = stored(index.groupBy("part", "meet").count().where(F.col("count") > crowd).select("part", "meet"), "crowded")
    links = None
    if not crowded.isEmpty():
        members = probes.join(crowded, ["part", "meet"]).select("fingerprint").distinct()
        links = _links_of_crowd(stored(members, "crowd"), distance).toDF("a", "b")
        index = index.join(crowded, ["part", "meet"], "left_anti")
    x, y = index.withColumnRenamed("fingerprint", "a"), probes.withColumnRenamed("fingerprint", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = x.join(y, (x.part == y.part) & (x.meet == y.meet) & (F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")
    return pairs if links is None else pairs.union(links)


def near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``distance`` bits, the row's own included.  Texts without words
    have fingerprint 0 and link like any other; rows with a null id get their
    component's id.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "groups")
    found = connected_components(close_pairs(groups.select("fingerprint"), distance))
    rooted = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
