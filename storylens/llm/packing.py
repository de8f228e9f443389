"""Packing of tokenised documents into training sequences of related texts.

Documents are dealt to index shards by a term drawn from each, rare terms first,
so related documents tend to share a shard.  Within a shard a BM25 inverted index
answers, for each seed document, which unused documents are closest; they fill
the seed's sequence one after the other.  The first one that no longer fits is
cut, and its rest seeds the next sequence, so sequences are full but for the last
of a task.

Documents with a training order are dealt to shards by that order instead, so
related ones are only brought together within a short stretch of the training.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from storylens.llm.storage import stored

#: BM25: how fast repeated terms saturate, and how much long documents are discounted.
K1, B = 1.2, 0.75
#: Terms of a seed that are looked up, the weightiest ones.
QUERY_TERMS = 32
#: Neighbours that a seed asks its index for.
NEIGHBOURS = 128
#: Size of one index shard: whichever comes first.
SHARD_DOCS, SHARD_TOKENS = 4_096, 8_000_000
#: A shard of ordered documents has at most this part of them.
STRETCHES = 64
#: Tokens that one task packs, about.
TASK_TOKENS = 16_000_000
#: Texts whose ids are held before they are passed on.
ENCODED_ROWS = 1_000

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


#: How the tokenizer splits lowered texts, and the same for texts of ASCII and Latin-1 letters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+")
#: What only the tokenizer itself knows how to treat: any other sign, or the start of a special token.
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")
_WORD = re.compile(r"[^\t-\r ]+")


class Encoder:
    """Texts to token ids, each piece of a text encoded once.

    The tokenizer lowers texts, drops white space and encodes the pieces between
    by themselves, so a text's ids are those of its pieces in a row.  New pieces
    are encoded together.  Words with signs beyond Latin-1 letters go through the
    whole tokenizer.
    """

    LIMIT = 1_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if json.dumps(SPLIT) not in self.tokenizer.to_str():
            raise ValueError(f"the tokenizer in {path} splits texts by another pattern")
        signs = ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {c: signs.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        text = " ".join(pieces)
        if _OTHER.search(text):
            for piece in filter(_OTHER.search, pieces):
                self.known[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
            pieces = {p for p in pieces if not _OTHER.search(p)}
            text = " ".join(pieces)
        found = self.model.encode(text if text.isascii() else text.translate(self.signs), add_special_tokens=False)
        bounds = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1)) * 4
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update(zip(pieces, (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))))

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if "<|" not in text if text.isascii() else not _OTHER.search(text):
            return _PIECE.findall(text.lower())
        return [p for w in _WORD.findall(text) for p in ([w] if _OTHER.search(w) else _PIECE.findall(w.lower()))]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, little-endian unsigned 32-bit."""
        for at in range(0, len(texts), 200):
            split = [self._pieces(t or "") for t in texts[at : at + 200]]
            if len(self.known) > self.LIMIT:
                self.known.clear()
            new = set().union(*split).difference(self.known)
            for some in ({p for p in new if p.isascii()}, {p for p in new if not p.isascii()}):
                if some:
                    self._learn(some)
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One for each worker process, which keeps its words from task to task."""
    return Encoder(path)


def _term_draws(terms: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token id a number drawn from its hash over its weight, and the hash.

    Vocabularies list frequent tokens first, which makes the id a measure of
    rarity.
    """
    ids = np.arange(terms, dtype=np.uint64)
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    draws = -np.log((mixed >> np.uint64(11)) / 2.0**53 + 1e-18) / np.log2(ids + 2.0) ** 4
    return draws, (mixed >> np.uint64(1)).astype(np.int64)


def distinct(ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The distinct ids; ``last`` is scratch space with a place for every id."""
    places = np.arange(len(ids))
    last[ids] = places
    return ids[last[ids] == places]


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int, order: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit), ``tokens``, ``anchor``.

    The anchor is a term of the document.  Each term has its draw and the least
    wins, so documents share anchors as far as their rarer terms are alike.  With
    ``order``, the anchor is the value of that column.

    A null text has the end id alone.  The tokenizer must be one that
    ``Encoder`` knows.

    Each task adds a row with -1 ``tokens`` whose ``ids`` say in how many of its
    documents each id occurs; ``document_frequencies`` adds them up.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        terms = max(known.tokenizer.get_vocab_size(), end_id + 1)
        draws, hashes = _term_draws(terms)
        seen, last = np.zeros(terms, "<u4"), np.zeros(terms, np.int64)
        names = ["doc_id", "ids", "tokens", "anchor"]
        kinds = None
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(at, ENCODED_ROWS)
                ids = [own + end for own in known.encode(part.column("text").to_pylist())]
                own = [distinct(np.frombuffer(x, "<u4"), last) for x in ids]
                for x in own:
                    seen[x] += 1
                if order:
                    anchors = part.column("anchor")
                else:
                    anchors = pa.array([int(hashes[x[np.argmin(draws[x])]]) for x in own], pa.int64())
                columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()), anchors]
                kinds = [c.type for c in columns]
                yield pa.RecordBatch.from_arrays(columns, names)
        if kinds:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((None, seen.tobytes(), -1, None), kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    given, place = ([F.col(order).alias("anchor")], docs.schema[order].dataType.simpleString()) if order else ([], "bigint")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *given).mapInArrow(encode, f"doc_id {kind}, ids binary, tokens bigint, anchor {place}")


def document_frequencies(tokens: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the token ids below ``terms`` occurs, from the tasks' own counts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, np.int64)
        for batch in batches:
            for counts in batch.column("ids").to_pylist():
                seen += np.frombuffer(counts, "<u4")
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["term", "docs"])

    found = tokens.where("tokens < 0").select("ids").mapInArrow(add, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    counts = np.zeros(terms)
    counts[found.column("term").to_numpy()] = found.column("docs").to_numpy()
    return counts


class Shard:
    """A BM25 inverted index over a bounded number of documents."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, mean_tokens: float):
        scratch = np.zeros(len(rarity), np.int64)
        found, repeats = [], []
        for own in ids:
            found.append(distinct(own, scratch))
            scratch[found[-1]] = np.arange(len(found[-1]))
            repeats.append(np.bincount(scratch[own]))
        sizes = np.array([len(t) for t in found])
        terms, times = np.concatenate(found).astype(np.int64), np.concatenate(repeats).astype(np.float32)
        docs = np.repeat(np.arange(len(ids)), sizes)
        self.lengths = np.array([len(x) for x in ids])
        length = self.lengths[docs] / mean_tokens
        weights = (rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length))).astype(np.float32)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, self.weights, self.rarity = terms, weights, rarity
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], weights[order]
        self.first = np.searchsorted(terms[order], np.arange(len(rarity) + 1))
        self.unused = np.ones(len(ids), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """The closest unused documents that share a looked-up term with the seed, best first."""
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        terms = self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms.tolist()]
        total = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.scores[s] for s in spans]), len(self.unused))
        total[~self.unused] = 0
        hits = np.flatnonzero(total)
        if len(hits) > NEIGHBOURS:
            hits = hits[np.argpartition(-total[hits], NEIGHBOURS)[:NEIGHBOURS]]
        return hits[np.argsort(-total[hits], kind="stable")]


class _Packer:
    """Fills one sequence after the other; the open one carries over to the next shard."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.rows: list[tuple] = []

    def place(self, doc, ids: np.ndarray, start: int) -> int:
        """Put what fits of the document from ``start``; return where its rest begins."""
        length = min(len(ids) - start, self.window - self.filled)
        self.rows.append((doc, start, length, ids[start : start + length].tobytes(), len(ids), self.sequence, self.filled))
        self.filled += length
        if self.filled == self.window:
            self.sequence, self.filled = self.sequence + 1, 0
        return start + length

    def pack(self, names: list, ids: list[np.ndarray], shard: Shard) -> None:
        waiting = 0
        seed, start = None, 0
        while True:
            if seed is None:
                while waiting < len(ids) and not shard.unused[waiting]:
                    waiting += 1
                if waiting == len(ids):
                    return
                seed, start = waiting, 0
                shard.unused[seed] = False
            while start < len(ids[seed]):
                start = self.place(names[seed], ids[seed], start)
            here, seed = seed, None
            if not self.filled:
                continue
            near = shard.neighbours(here)
            whole = near[shard.lengths[near] <= self.window - self.filled]
            for doc in whole.tolist():
                if shard.lengths[doc] <= self.window - self.filled:
                    shard.unused[doc] = False
                    self.place(names[doc], ids[doc], 0)
                    if not self.filled:
                        break
            left = near[shard.unused[near]]
            if self.filled and len(left):
                seed, start = int(left[0]), 0
                shard.unused[seed] = False


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, order: str | None = None) -> DataFrame:
    """Every token of every row of ``docs(doc_id, text)`` in exactly one sequence.

    One row a piece: ``doc_id``, ``start`` and ``length`` within its document,
    its ``ids``, the document's ``doc_tokens``, and its ``sequence_id`` and
    ``offset`` there.  Each document ends with ``end_id``; an empty or null text
    is that id alone.  Equal rows are packed once each.  Only the last sequence
    of a task can be short.  ``order`` names a column whose order the sequences
    follow, stretch by stretch.
    """
    tokens = stored(tokenised(docs, tokenizer_path, end_id, order), "tokens")
    counts = document_frequencies(tokens, max(encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1))
    tokens = tokens.where("tokens >= 0")
    rows, total = tokens.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    rarity = docs.sparkSession.sparkContext.broadcast(np.log1p((rows - counts + 0.5) / (counts + 0.5)).astype(np.float32))
    mean_tokens = total / max(rows, 1)
    shard_docs = min(SHARD_DOCS, ceil(rows / STRETCHES)) if order else SHARD_DOCS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a worker that encoded before needs its memory for the index now
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        names: list = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            packer.pack(names, ids, Shard(ids, rarity.value, mean_tokens))
            columns = list(zip(*packer.rows))
            packer.rows = []
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", *(x.split()[0] for x in PIECES.split(", "))])

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for name, own in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                names.append(name)
                ids.append(np.frombuffer(own, "<u4"))
                held += len(ids[-1])
                if len(ids) >= shard_docs or held >= SHARD_TOKENS:
                    yield packed()
                    names, ids, held = [], [], 0
        if ids:
            yield packed()

    tasks = max(1, ceil(total / TASK_TOKENS))
    dealt = tokens.repartitionByRange(tasks, "anchor", "doc_id").sortWithinPartitions("anchor", "doc_id", "tokens").select("doc_id", "ids")
    return dealt.mapInArrow(fill, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")
