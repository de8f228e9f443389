"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are found by sampling and one full count.  A sample proposes
phrases; the full pass counts exactly these and their negative border, which is
every other phrase whose parts (all words but the last, all but the first) were
proposed.  If a border phrase turns out frequent, the sample missed it, and longer
phrases around it may be missing too: it joins the proposals, and an expansion pass
counts what the border grows by.  That pass takes every phrase it counts for a
frequent one, so it goes on to the longest phrases at once and leaves the border
closed: every frequent phrase has been counted, whatever the sample was.

Tasks need to know which phrases are proposed.  They get a bitmap of hashed phrases,
whose size is fixed.  Two phrases on one bit cost some counting, never a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.storage import stored

#: Bits of the bitmap of proposed phrases (8 MB).
BITS = 1 << 26
#: Words that a task holds before it counts those of the commonest language among them.
BLOCK_WORDS = 1_500_000
#: Up to so many languages, each task gets all their totals.
BROADCAST_LANGS = 100_000
#: Share of the documents in the sample, and how frequent a phrase must be there, of what would be expected.
SAMPLE, SLACK = 0.05, 0.8
#: Words of the longest phrases that the sample proposes; longer ones are rare and left to the expansion pass.
PROPOSED_WORDS = 3

#: Bytes that end a piece of text become a full stop, a tab becomes a space, A to Z are lowered.
_SIGNS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * 9 + b" abcdefghijklmnopqrstuvwxyz")
_STOP = b"."
_FACTOR, _MIX = 0x9E3779B97F4A7C15, 29
COUNTS = "lang string, phrase string, n bigint"


def _codes(lang: str, words: Collection[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _longer(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The codes of phrases with one more word at their end."""
    found = (codes * np.uint64(_FACTOR)) ^ words
    return found ^ (found >> np.uint64(_MIX))


def _known(bitmap: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Whether phrases are proposed; without a bitmap all are."""
    if bitmap is None:
        return np.ones(len(codes), bool)
    at = codes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


class _Block:
    """Some texts of one language as word numbers; number 0 ends a piece."""

    def __init__(self, lang: str):
        self.lang, self.size, self.parts = lang, 0, []
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[_STOP]

    def add(self, text: bytes) -> None:
        words = text.translate(_SIGNS).replace(_STOP, b" . ").split()
        words.append(_STOP)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def counts(self, longest: int, proposed: np.ndarray | None, counted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Phrases whose parts are proposed, and words.

        In an expansion pass, ``counted`` is what the full pass had for ``proposed``;
        what that pass counted is left out, and all else counts as proposed.
        """
        at = np.concatenate(self.parts).astype(np.int64)
        self.parts = []
        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        word_codes = _codes(self.lang, self.numbers)
        times = np.bincount(at, minlength=len(words))
        times[0] = 0
        first = counted is None
        if first:
            yield self._batch(pa.array([""]), times.sum(keepdims=True))
            yield self._batch(words.slice(1), times[1:])
        phrases, codes, last = words, word_codes, np.arange(len(words))
        old = np.ones(len(words), bool)  # whether the full pass counts the phrase
        real = np.arange(len(words)) > 0
        for _ in range(2, longest + 1):
            use, before = real & (_known(proposed, codes) | ~old), old & _known(proposed if first else counted, codes)
            ok = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
            ok = ok[use[at[ok]] & use[at[ok + 1]]]
            if not len(ok):
                return
            pairs, place, times = np.unique(at[ok] * len(codes) + at[ok + 1], return_inverse=True, return_counts=True)
            head, tail = np.divmod(pairs, len(codes))
            at = np.full(len(at) - 1, -1)
            at[ok] = place
            old = before[head] & before[tail]
            last = last[tail]
            codes = _longer(codes[head], word_codes[last])
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(head)), words.take(pa.array(last)), " ")
            real = np.ones(len(codes), bool)
            new = np.flatnonzero(old if first else ~old)
            yield self._batch(phrases.take(pa.array(new)), times[new])

    def _batch(self, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        langs = pa.repeat(pa.scalar(self.lang), len(times))
        return pa.RecordBatch.from_arrays([langs, phrases, pa.array(times.astype(np.int64))], ["lang", "phrase", "n"])


def _counted(texts: DataFrame, longest: int, proposed: np.ndarray | None, counted: np.ndarray | None = None) -> DataFrame:
    """Summed counts of one pass over ``texts(lang, text)``; the empty phrase has the number of all words."""
    shared = texts.sparkSession.sparkContext.broadcast((proposed, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, _Block] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    if lang not in blocks:
                        blocks[lang] = _Block(lang)
                    blocks[lang].add(text)
                while sum(b.size for b in blocks.values()) >= BLOCK_WORDS:
                    largest = max(blocks, key=lambda lang: blocks[lang].size)
                    yield from blocks.pop(largest).counts(longest, *shared.value)
        for block in blocks.values():
            yield from block.counts(longest, *shared.value)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _with_phrases(bitmap: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``bitmap`` with the bits of ``phrases`` set; only words of the bitmap come to the driver."""
    size = len(bitmap)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, int] = {}
        for batch in batches:
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                at = int(reduce(_longer, _codes(lang, phrase.encode().split(b" "))[:, None])[0]) % (64 * size)
                own[at >> 6] = own.get(at >> 6, 0) | 1 << (at & 63)
        values = np.fromiter(own.values(), np.uint64, len(own)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), pa.array(values)], ["at", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = bitmap.copy()
    bitmap[found.column("at").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, sample: float = SAMPLE, seed: int = 5) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of up to ``longest`` words that occurs ``min_count`` times.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are
    ignored and equal rows count each.  A-Z are lowered.  Phrases don't reach over
    ``.,;:!?`` or line ends, and overlapping occurrences all count.  The row with
    the empty phrase and 0 words has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    least = max(1, round(min_count * sample * SLACK))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words")

    def frequent(counts: DataFrame) -> DataFrame:
        return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")).select("lang", "phrase", words, "n"), "phrases")

    proposals = _counted(texts.sample(sample, seed), min(PROPOSED_WORDS, longest - 1), None).where((F.col("n") >= least) & (F.col("phrase") != ""))
    proposed = _with_phrases(np.zeros(BITS // 64, np.uint64), proposals)
    found = frequent(_counted(texts, longest, proposed))
    grown = _with_phrases(proposed, found.where(F.col("words").between(1, longest - 1)))
    return found if (grown == proposed).all() else found.union(frequent(_counted(texts, longest, grown, proposed)))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two words or more.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two sides do where
    it is cut, and ``n`` the number of all words; ``score`` is ``1000 * a * n / (l * r)``
    rounded down, at the cut that makes it least.  A phrase that only occurs inside a
    longer one is left out.  Equal scores go by ``a``, then by phrase.
    """
    found = frequent_phrases(docs, min_count, longest)
    counts = found.where("words > 0").select("lang", "phrase", "words", "n")
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")
    word = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(word, start, length), " ")

    inner = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")
    covered = candidates.where("words > 2").select("lang", inner, "a").distinct()  # as frequent as a longer phrase around it
    own = candidates.join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]
    if totals.count() <= BROADCAST_LANGS:
        totals = F.broadcast(totals)
    both = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang")
    exact = [F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")]
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact[0] * exact[1], exact[2] * exact[3])
    best = both.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
