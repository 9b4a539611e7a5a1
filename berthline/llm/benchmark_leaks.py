"""Benchmark items that documents contain, also paraphrased or edited.

Three-word grams of the items that the corpus would hardly form by chance are
seeds. Where a document contains a seed, the words around it are aligned with
the item by Smith-Waterman, and the local alignment's score is the finding.
The items travel to the documents in blocks of bounded size, one scan each,
so no document moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.rolling import SPACE, Rolling, Texts, Words, chunks, word_hashes, words

SEED = 3
#: A gram is rare if independent words form it at most once in so many places.
RARE = 10_000_000
#: Score of an alignment, a share of the item's words, from which an item counts as contained.
SIMILARITY = 0.4
#: The least such score in words, as far as an item has them; a few words agree by chance.
LEAST = 8
#: Words of benchmark items sent to the documents at once.
BLOCK_WORDS = 1_000_000

#: Everything but letters, digits and non-ASCII characters separates words here, so punctuation doesn't hide a copy.
BREAKS = SPACE.copy()
BREAKS[:48] = BREAKS[58:65] = BREAKS[91:97] = BREAKS[123:128] = True


@dataclass
class Items:
    """Benchmark items as word hashes: item ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass
class Seeds:
    """Rare grams in sorted order, each with the item and the place in it."""

    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _codes(texts: Texts) -> tuple[Words, np.ndarray]:
    found = words(texts, BREAKS)
    return found, word_hashes(texts, found)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """All items that have a seed's length, in blocks of about ``BLOCK_WORDS`` words."""
    ids, codes, size = [], [], 0
    for row in items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.lower("text").alias("text")).distinct().toLocalIterator():
        for texts in chunks(pa.array([row.text])):
            own = _codes(texts)[1]
            if len(own) >= SEED:
                ids.append(row.item_id)
                codes.append(own)
                size += len(own)
        if size >= BLOCK_WORDS:
            yield Items(np.array(ids), np.concatenate(codes), np.cumsum([0, *map(len, codes)]))
            ids, codes, size = [], [], 0
    if ids:
        yield Items(np.array(ids), np.concatenate(codes), np.cumsum([0, *map(len, codes)]))


def _word_shares(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The share of each of the sorted ``vocabulary`` hashes among all words of the corpus."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                codes = _codes(texts)[1]
                at = np.searchsorted(vocabulary, codes)
                at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != codes] = len(vocabulary)
                totals += np.bincount(at, minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)], ["word", "n"])

    totals = np.zeros(len(vocabulary) + 1)
    for row in docs.select("text").mapInArrow(counts, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        totals[row.word] = row.n
    return np.maximum(totals[:-1], 1) / max(totals.sum(), 1)


def rare_seeds(items: Items, docs: DataFrame) -> Seeds:
    """The rare grams of every item, and in any case the rarest third of its grams."""
    vocabulary, words_of = np.unique(items.codes, return_inverse=True)
    shares = np.log(_word_shares(docs, vocabulary))
    rare = max(-np.log(RARE), shares.min())  # in a small corpus, no likelier than its rarest word
    chance = shares[words_of]
    last = len(items.codes) - SEED + 1
    chance = sum(chance[i : i + last] for i in range(SEED))
    item = np.repeat(np.arange(len(items.ids)), np.diff(items.bounds))
    inside = np.flatnonzero(item[:last] == item[SEED - 1 :])
    order = inside[np.lexsort((chance[inside], item[inside]))]
    grams = np.diff(items.bounds) - SEED + 1
    rank = np.arange(len(order)) - np.repeat(np.cumsum(grams) - grams, grams)
    chosen = order[(chance[order] <= rare) | (3 * rank < grams[item[order]])]
    hashes = Rolling(items.codes).windows(SEED)[chosen]
    sort = np.argsort(hashes, kind="stable")
    chosen = chosen[sort]
    return Seeds(hashes[sort], item[chosen], chosen - items.bounds[item[chosen]])


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of padded rows of word hashes: 1 a match, -1 a mismatch or gap; 0 pads."""
    places = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(passages), len(places)), dtype=np.int32)
    best = np.zeros(len(passages), dtype=np.int32)
    for column in items.T:
        equal = np.where((passages == column[:, None]) & (column[:, None] != 0), 1, -1)
        step = np.maximum(row - 1, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + equal)
        row = np.maximum.accumulate(step + places, axis=1) - places
        best = np.maximum(best, row.max(axis=1))
    return best


def _padded(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(int((ends - starts).max()))
    return np.where(at < ends[:, None], codes[np.minimum(at, len(codes) - 1)], np.uint64(0))


def _findings(items: Items, seeds: Seeds, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, item and alignment score of every pair that shares a seed."""
    grams = Rolling(codes).windows(SEED)
    first, last = (np.searchsorted(seeds.grams, grams, side) for side in ("left", "right"))
    hits = np.repeat(np.arange(len(grams)), last - first)
    seed = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange(len(hits))
    document = np.searchsorted(bounds, hits, side="right") - 1
    inside = hits + SEED <= bounds[document + 1]
    hits, seed, document = hits[inside], seed[inside], document[inside]
    item = seeds.items[seed]
    length = np.diff(items.bounds)[item]
    slack = length // 4 + 2
    shift = (hits - seeds.places[seed]) // slack
    _, chosen = np.unique(np.stack([document, item, shift]), axis=1, return_index=True)
    chosen = chosen[np.argsort(length[chosen], kind="stable")]
    document, item, length, slack, shift = (x[chosen] for x in (document, item, length, slack, shift))
    scores = np.zeros(len(chosen))
    at = 0
    while at < len(chosen):
        rows = slice(at, at + max(1, min(512, 2_000_000 // int(length[min(at + 511, len(length) - 1)] * 2 + 8))))
        starts = np.maximum((shift[rows] - 1) * slack[rows], bounds[document[rows]])
        ends = np.minimum((shift[rows] + 2) * slack[rows] + length[rows], bounds[document[rows] + 1])
        own = items.bounds[item[rows]]
        scores[rows] = align(_padded(items.codes, own, own + length[rows]), _padded(codes, starts, ends)) / length[rows]
        at = rows.stop
    return document, item, scores


def _search(items: Items, seeds: Seeds, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text")):
                found, codes = _codes(texts)
                document, item, scores = _findings(items, seeds, codes, found.bounds)
                good = scores >= np.maximum(similarity, np.minimum(LEAST / np.diff(items.bounds)[item], 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts.first + document[good])), pa.array(items.ids[item[good]], pa.int64()), pa.array(scores[good])],
                    ["doc_id", "item_id", "similarity"],
                )

    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity)`` for every document that contains an item of ``items (item_id, text)``.

    ``similarity`` is the best local alignment's score over the item's number
    of words: 1 for a full copy. An item of up to eight words has to be copied
    whole, and one of fewer than three has no seed and is never found. Null texts, null ids and repeated rows add nothing.
    """
    source = docs.select("doc_id", F.lower("text").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    parts = [
        source.mapInArrow(_search(block, rare_seeds(block, source), similarity), "doc_id long, item_id long, similarity double")
        for block in item_blocks(items)
    ]
    if not parts:
        return source.selectExpr("doc_id", "CAST(NULL AS LONG) item_id", "CAST(NULL AS DOUBLE) similarity").where("false")
    return reduce(DataFrame.unionAll, parts).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
