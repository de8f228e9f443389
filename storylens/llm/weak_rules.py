"""Quality rules that vote, weighed by weak supervision.

Each rule looks at one trait of a text and votes good or bad, or abstains where
the trait says nothing.  No labels are needed: expectation-maximisation finds from
how the rules agree how often each one votes right, wrong or not at all on good and
on bad texts, and gives every text its probability of being good.  A rule that
misfires now and then thus costs no text that the others vouch for.

The rules see counts only, so they hold for any language written in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored

#: Words of the windows that count as repeated.
WINDOW = 5
#: Counts of a text, all bigint.
TRAITS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_varied", "n_letterless", "n_odd_ends", "n_capitals", "n_small", "n_stops", "n_exclamations",
)
_SYMBOLS, _BLANKS = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
_NO_LETTERS = bytes(c for c in range(0x80) if not chr(c).isalpha())
_ODD_ENDS = bytes(c for c in range(0x80) if not chr(c).isalnum() and chr(c) not in ".,;:!?\"')]")

#: When each rule votes good and when bad.  Most only object: that a text lacks a fault says little.
#: ``n_varied`` is the number of distinct words among the first 100.
RULES: dict[str, tuple[str, str]] = {
    "sentences": ("n_words between 4 * n_stops and 40 * n_stops", "n_words > 120 * (n_stops + 1)"),
    "variety": ("n_varied > 0.6 * least(n_words, 100)", "n_varied < 0.3 * least(n_words, 100)"),
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "odd word ends": ("false", "n_odd_ends > 0.2 * n_words"),
    "no letters": ("false", "n_letterless > 0.2 * n_words"),
    "repeated words": ("false", "n_repeat_words > 0.2 * n_words"),
    "repeated lines": ("false", "n_dup_lines > 0.3 * n_lines"),
    "capitals": ("false", "n_capitals > 0.4 * (n_capitals + n_small)"),
    "exclamations": ("false", "n_exclamations > 0.15 * n_words"),
}
#: To what each rule shows, this many texts of either kind are added, so a few texts decide nothing.
PRIOR_TEXTS, PRIOR_GOOD = 100.0, 0.8
#: How those vote: against, not at all, in favour; first the good ones.
PRIOR_VOTES = ((0.01, 0.55, 0.44), (0.3, 0.5, 0.2))


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in windows that occur twice or more; words come as numbers from 0."""
    places = len(numbers) - window + 1
    if places < 2:
        return 0
    spans, times = numbers, np.zeros(0)
    for size in range(2, window + 1):
        # a span of words is its first words and its last one, numbered anew
        pairs = spans[:-1] * (int(numbers.max()) + 1) + numbers[size - 1 :]
        found, spans, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(found) == len(pairs):
            return 0
    edges = np.zeros(len(numbers) + 1, np.int64)
    again = np.flatnonzero(times[spans] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def traits(text: bytes) -> tuple[int, ...]:
    """``TRAITS`` of a whole text in UTF-8; words are parted by ASCII white space."""
    words = text.split()
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    order = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    signs = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    # words that occur together are looked at once; bytes from 0x80 on count as letters
    times = np.bincount(order, minlength=len(numbers))
    letterless = np.fromiter((not word.translate(None, _NO_LETTERS) for word in numbers), bool, len(numbers))
    odd_ends = np.fromiter((word[-1] in _ODD_ENDS for word in numbers), bool, len(numbers))
    return (
        len(words),
        int(signs[:0x80].sum() + signs[0xC0:].sum() - signs[list(_BLANKS)].sum()),
        int(signs[list(_SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(order),
        len(lines),
        len(set(words[:100])),
        int(times[letterless].sum()),
        int(times[odd_ends].sum()),
        int(signs[65:91].sum()),
        int(signs[97:123].sum()),
        int(signs[list(b".?!")].sum()),
        int(signs[33]),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``TRAITS`` of every row; a null text has no words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([traits(t or b"") for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(TRAITS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(rows.T))], ["doc_id", *TRAITS])

    text = F.col("text").cast("string").cast("binary").alias("text")
    return docs.select("doc_id", text).mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{t} bigint" for t in TRAITS)]))


def votes() -> list[Column]:
    """Each rule's vote on a row of traits: 1 good, -1 bad, 0 for none; texts without words get none."""
    return [F.when(F.col("n_words") == 0, 0).when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for good, bad in RULES.values()]


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """The probability that texts with these votes are good.

    ``patterns`` has a row for each combination of votes and a column a rule,
    ``counts`` how many texts have it.  Each round takes the rules' accuracies
    from the present probabilities, and new probabilities from these accuracies.
    At first, texts are bad if any rule says so.
    """
    cast = np.stack([patterns == vote for vote in (-1, 0, 1)]).astype(float)  # vote, pattern, rule
    prior = PRIOR_TEXTS * np.array(PRIOR_VOTES)[:, :, None]
    good = np.where((patterns < 0).any(1), 0.05, 0.95)
    for _ in range(rounds):
        before, texts = good, np.stack([good, 1 - good]) * counts  # kind, pattern
        accuracy = (np.einsum("kp,vpr->kvr", texts, cast) + prior) / (texts.sum(1) + PRIOR_TEXTS)[:, None, None]
        share = texts.sum(1) + PRIOR_TEXTS * np.array([PRIOR_GOOD, 1 - PRIOR_GOOD])
        odds = np.log(share) + np.einsum("kvr,vpr->pk", np.log(accuracy), cast)
        good = 1 / (1 + np.exp(np.clip(odds[:, 1] - odds[:, 0], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return good


def judged(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``TRAITS``, ``good_probability`` and ``good``, one row for each of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ids may be null or repeated, and other columns
    are ignored.  Texts on which no rule votes get the share of good texts.  Only
    the number of texts for each combination of votes, at most three to the power
    of the number of rules, comes to the driver.
    """
    spark = docs.sparkSession
    rows = measured(docs)
    pattern = sum(((vote + 1) * 3**i for i, vote in enumerate(votes())), F.lit(0))
    rows = stored(rows.withColumn("pattern", pattern.cast("int")), "traits")
    counted = rows.groupBy("pattern").count().orderBy("pattern").toArrow()
    numbers = counted.column("pattern").to_numpy()
    found = good_probability(numbers[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1, counted.column("count").to_numpy())
    table = spark.createDataFrame(pa.table({"pattern": pa.array(numbers, pa.int32()), "good_probability": pa.array(found, pa.float64())}))
    return rows.join(F.broadcast(table), "pattern").select("doc_id", *TRAITS, "good_probability", (F.col("good_probability") >= least).alias("good"))
