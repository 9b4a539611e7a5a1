"""Stupid-backoff scores of documents under a language model of the rest of the corpus.

Word pairs and words are counted in tables spread by their hash and joined to
the pairs of each document. A document's own pairs, and all its own uses of
their words, are taken off the counts, so a text is never its own evidence.

A pair is one number: the 32-bit hash of its first word, then that of its
second. So a row carries no more than the pair, its document and three counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.rolling import chunks, mix, word_hashes, words
from berthline.llm.rows import saved

#: The factor for each step back to a shorter gram.
BACKOFF = 0.4


def _shared_count(keys: np.ndarray, document: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each row the sum of ``n`` over all rows of its document with its key."""
    order = np.lexsort((keys, document))
    keys, document = keys[order], document[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (document[1:] != document[:-1]))[: len(keys)]
    sums = np.zeros(len(keys), dtype=np.int64)
    if len(keys):
        sums[order] = np.add.reduceat(n[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return sums


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct word pairs with their number in it, and how many of its pairs begin and end alike."""
    for batch in batches:
        for texts in chunks(batch.column("text")):
            found = words(texts)
            codes, document = mix(word_hashes(texts, found, lower=True)) >> np.uint64(32), found.documents()
            if len(codes) < 2:
                continue
            inside = np.flatnonzero(document[1:] == document[:-1])
            pair, document = (codes[:-1] << np.uint64(32) | codes[1:])[inside], document[inside]
            order = np.lexsort((pair, document))
            pair, document = pair[order], document[order]
            new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (document[1:] != document[:-1]))[: len(pair)])
            n = np.diff(np.append(new, len(pair)))
            pair, document = pair[new], document[new]
            alike = (_shared_count(word, document, n) for word in (pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)))
            ids = batch.column("doc_id").take(pa.array(texts.first + document))
            numbers = [pa.array(x.astype(np.int32)) for x in (n, *alike)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(pair.view(np.int64)), *numbers], ["doc_id", "pair", "n", "first_n", "second_n"])


def score_documents(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_pairs`` and ``mean_log_score`` for every document with two words or more.

    A pair that other documents hold scores its share among their pairs that
    begin alike; another one scores ``backoff`` times their uses of its second
    word, counted at least once, as a share of all second words. A-Z count as a-z. Rows without
    an id are counted but not scored; repeated rows count each time.
    """
    pairs = docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(_pairs, "doc_id long, pair long, n int, first_n int, second_n int")
    counts = saved(pairs.groupBy("pair").agg(F.sum("n").alias("pair_n"), (F.count("*") > 1).alias("shared")), "pair-counts")

    # A pair that several documents hold is weighed by its first word's count, any other one by its second's.
    first, second = F.shiftrightunsigned("pair", 32), -1 - F.col("pair").bitwiseAND(0xFFFFFFFF)
    of_word = counts.select(F.explode(F.array(first, second)).alias("word"), "pair_n").groupBy("word").agg(F.sum("pair_n").alias("word_n"))
    weighed = counts.withColumn("word", F.when(F.col("shared"), first).otherwise(second)).join(of_word, "word").drop("word")
    total = counts.agg(F.sum("pair_n").alias("total"))

    joined = pairs.where("doc_id IS NOT NULL").join(weighed, "pair").join(F.broadcast(total))
    others, rest = F.col("pair_n") - F.col("n"), F.col("word_n") - F.when(F.col("shared"), F.col("first_n")).otherwise(F.col("second_n"))
    share = F.when(F.col("shared"), others / rest).otherwise(backoff * F.greatest(rest, F.lit(1)) / F.col("total"))
    return joined.groupBy("doc_id").agg(
        F.sum("n").alias("n_pairs"), (F.sum(F.col("n") * F.log(share)) / F.sum("n")).alias("mean_log_score")
    )
