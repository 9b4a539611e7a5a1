"""Word shingles of documents and their min-max signatures."""

from __future__ import annotations

import numpy as np

from berthline.llm.rolling import Rolling, Texts, mix, word_hashes, words


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct ``size``-word shingles as sorted hashes, and where each document's begin.

    A-Z count as a-z. A document with fewer words has its whole sequence as
    its one shingle; one without words has none.
    """
    found = words(texts)
    rolling = Rolling(word_hashes(texts, found, lower=True))
    counts = np.diff(found.bounds)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    document = np.repeat(np.arange(len(texts)), own)
    at = np.repeat(found.bounds[:-1] - (np.cumsum(own) - own), own) + np.arange(own.sum())
    hashes = rolling.spans(at, np.minimum(at + size, found.bounds[1:][document]))
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(texts) + 1))


def minmax_bands(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes of every non-empty set: ``bands`` columns over ``rows`` signature values each.

    One multiplication permutes all hashes, and both the least and the
    greatest permuted value of a set enter its signature, so ``bands * rows``
    values take half as many passes. Two sets agree in each value with the
    probability of their similarity.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    factors = mix(np.arange(1, bands * rows // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    signature = np.empty((len(starts), 2 * len(factors)), dtype=np.uint64)
    for i, factor in enumerate(factors):
        permuted = (hashes ^ (factor >> np.uint64(7))) * factor
        signature[:, i] = np.minimum.reduceat(permuted, starts)
        signature[:, i + len(factors)] = np.maximum.reduceat(permuted, starts)
    keys = np.zeros((len(starts), bands), dtype=np.uint64)
    for j in range(rows):
        keys = mix(keys + signature[:, j * bands : (j + 1) * bands] * np.uint64(2 * j + 3))
    return mix(keys + np.arange(bands, dtype=np.uint64))
