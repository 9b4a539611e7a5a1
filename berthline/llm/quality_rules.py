"""Document quality by weak supervision: rules vote, and the votes' agreement weighs them.

Each rule calls a text good or bad, or abstains. Expectation-maximisation
over how often each combination of votes occurs estimates how reliable every
rule is without any label, and gives each combination a posterior probability
of good quality. There are at most ``3 ** len(RULES)`` combinations, however
many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthline.llm.rolling import CODES, SPACE, Rolling, Texts, chunks, words
from berthline.llm.rows import packed, saved, unpacked

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

SYMBOL, CAPITAL, MARK = (np.zeros(256, dtype=np.int64) for _ in range(3))
SYMBOL[list(b"#*$%&|<>")] = 1
CAPITAL[65:91] = 1
MARK[list(b"!?")] = 1

#: For each rule what it looks at, up to where it votes good (None: never), and from where it votes bad; else it abstains.
#: The last value tells whether it sees a fault itself, or only a sign that often goes with one.
RULES = [
    ("n_symbols / n_words", None, 0.1, True),
    ("n_dup_lines / n_lines", None, 0.5, True),
    ("n_repeat_words / n_words", None, 0.4, True),
    ("abs(word_chars / n_words - 6)", None, 4.5, False),
    ("n_capitals / word_chars", 0.1, 0.3, False),
    ("n_marks / n_words", 0.05, 0.2, False),
]

#: The least probability of bad quality that a rule's vote for it gives a text, if the rule sees a fault itself.
TRUST = 0.8
#: How often the votes for good quality can multiply a text's odds, all together.
PRAISE = 2
#: The share of good texts expected before any vote; votes that are mostly withheld can't tell it.
USUAL = 0.9


def _repeats(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks keys that a document has more than once, and those that it had before."""
    order = np.lexsort((keys, document))
    same = (keys[order][1:] == keys[order][:-1]) & (document[order][1:] == document[order][:-1])
    any_, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def measures(texts: Texts) -> list[np.ndarray]:
    """The ``MEASURES`` of every document of a chunk."""
    data, offsets = texts.data, texts.offsets
    total = lambda flags, bounds=offsets: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
    rolling, found = Rolling(CODES[data]), words(texts)
    solid = ~SPACE[data]

    breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:] - 1)
    breaks = breaks[breaks >= 0]
    starts = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
    ends = np.where(data[breaks] == 10, breaks, breaks + 1)
    filled = np.concatenate([[0], np.cumsum(solid)])
    own = filled[ends] > filled[starts]
    starts, ends = starts[own], ends[own]
    line_of = np.searchsorted(offsets, starts, side="right") - 1
    repeated_lines = np.bincount(line_of, _repeats(rolling.spans(starts, ends), line_of)[1], len(texts))

    document = found.documents()
    windows = Rolling(rolling.spans(found.starts, found.ends)).windows(3)
    inside = np.flatnonzero(document[: len(windows)] == document[2:]) if len(document) > 2 else np.zeros(0, dtype=np.int64)
    again = inside[_repeats(windows[inside], document[inside])[0]]
    covered = np.zeros(len(document), dtype=bool)
    for i in range(3):
        covered[again + i] = True

    return [
        np.diff(found.bounds),
        total(solid & ((data & 0xC0) != 0x80)),
        total(SYMBOL[data]),
        repeated_lines.astype(np.int64),
        total(covered, found.bounds),
        np.bincount(line_of, minlength=len(texts)),
        total(CAPITAL[data]),
        total(MARK[data]),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``MEASURES``; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measures(texts) for texts in chunks(batch.column("text"))]
            new = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)] or [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *MEASURES])

    rows = packed(docs)
    found = rows.mapInArrow(run, StructType([*rows.schema.fields, *(StructField(m, LongType()) for m in MEASURES)]))
    return unpacked(found, docs.columns, *MEASURES)


def votes() -> Column:
    """One letter a rule: ``g`` for good, ``b`` for bad, ``-`` for none."""
    return F.concat(*(F.when(F.expr(x) >= bad, "b").when(F.expr(x) <= F.lit(good), "g").otherwise("-") for x, good, bad, _ in RULES))


def posteriors(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability of good quality for each combination of votes, from how often each occurs.

    The first belief trusts the rules that see a fault themselves; the rounds
    then correct it by how each rule's votes go with those of the others.
    Without bounds, rules that happen to agree would outvote one that alone
    sees its kind of fault. So such a rule's vote for bad never weighs less
    than ``TRUST`` asks, and votes for good, which only say that other faults
    are missing, never more than ``PRAISE``. Both bounds hold however common a
    fault is. A sign has no such bound: it makes a text bad as far as it is
    found to go with other votes for bad, and may weigh nothing. To abstain
    says nothing.
    """
    if not counts:
        return {}
    cast = np.array([["gb-".index(v) for v in key] for key in counts])
    weight = np.array(list(counts.values()), dtype=float)
    faults = [fault for *_, fault in RULES]
    belief = np.where((cast[:, faults] == 1).any(axis=1), 0.05, 0.95)
    usual = np.log(USUAL / (1 - USUAL))
    least = np.log((1 - TRUST) / TRUST) - usual
    for _ in range(rounds):
        praise, blame = np.zeros(len(weight)), np.zeros(len(weight))
        for rule, fault in zip(cast.T, faults):
            for_good, for_bad = (np.bincount(rule, weight * b, 3) + 1 for b in (belief, 1 - belief))
            good, bad, _ = np.log(for_good / for_good.sum() / (for_bad / for_bad.sum()))
            praise += np.where(rule == 0, good, 0)
            blame += np.where(rule == 1, min(bad, least if fault else 0), 0)
        odds = usual + np.clip(praise, 0, np.log(PRAISE)) + blame
        before, belief = belief, 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(belief - before).max() < 1e-6:
            break
    return dict(zip(counts, belief.tolist()))


def rate_quality(docs: DataFrame) -> DataFrame:
    """The ids of ``docs (doc_id, text)`` with their ``MEASURES`` and ``quality``, the probability of good quality.

    A text without words gets no votes, and so the corpus's usual quality.
    """
    rows = saved(measured(docs.select("doc_id", "text")).drop("text").withColumn("votes", F.when(F.col("n_words") > 0, votes()).otherwise("-" * len(RULES))), "measures")
    found = posteriors({r.votes: r.n for r in rows.groupBy("votes").agg(F.count("*").alias("n")).collect()})
    table = docs.sparkSession.createDataFrame(list(found.items()), "votes string, quality double")
    return rows.join(F.broadcast(table), "votes")
