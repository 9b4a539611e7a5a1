"""Documents packed into training sequences of a fixed number of tokens.

Best-fit packing needs only how many pieces there are of each length, a table
of at most ``CAPACITY`` rows. The plan says for each range of ranks within a
length which sequences take them and where; every piece then finds its place
by its rank.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.llm.byte_pairs import LONG, Pairs, merge_rows
from berthline.llm.rolling import CODES, SPACE, Rolling, Texts, Words, chunks
from berthline.llm.rows import saved

CAPACITY = 4096
#: The id that ends every document.
END = 1
#: Tokens in pieces of one length that are ranked together.
RANKED = 25_000_000
#: Distinct words whose ids a task remembers.
REMEMBERED = 200_000
#: Words encoded in one call; the tokenizer's own record of a word is far larger than its ids.
TOGETHER = 4_000
#: Text bytes tokenized at once; one longer document is taken alone.
CHUNK_BYTES = 250_000

ALPHABET = np.zeros(256, dtype=bool)
ALPHABET[65:91] = ALPHABET[97:123] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[48:58] = LETTER[65:91] = LETTER[97:123] = True
#: Symbols that always part from a letter beside them; not those of contractions and special tokens.
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[c for c in range(33, 127) if chr(c) not in "'<|>" and not chr(c).isalnum()]] = True


def _units(texts: Texts) -> Words:
    """Spans that the tokenizer never joins, so that each can be encoded alone."""
    letter, symbol, gap = (table[texts.data] for table in (LETTER, SYMBOL, SPACE))
    begins = ~gap
    begins[1:] &= gap[:-1] | (letter[:-1] & symbol[1:]) | (symbol[:-1] & letter[1:])
    edges = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    begins[edges] = ~gap[edges]
    starts = np.flatnonzero(begins)
    stops = begins | gap
    stops[edges] = True
    stops = np.append(np.flatnonzero(stops), len(gap))
    return Words(starts, stops[np.searchsorted(stops, starts, side="right")], np.searchsorted(starts, texts.offsets))


class Tokenizer:
    """A lower-casing BPE tokenizer with word ends; words of a-z are merged here, many at once."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer as Library

        self.library = Library.from_str(content)
        config = json.loads(content)
        model, end = config["model"], config["model"].get("end_of_word_suffix")
        if not end or '"Lowercase"' not in json.dumps(config["normalizer"]):
            raise ValueError("the tokenizer must lower-case words and mark their ends")
        ids = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = Pairs({(ids[a], ids[b]): rank for rank, (a, b) in reversed(list(enumerate(merges)))})
        self.made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.letters, self.last = np.zeros((2, 256), dtype=np.int64)
        for code in range(97, 123):
            self.letters[[code, code - 32]], self.last[[code, code - 32]] = ids[chr(code)], ids[chr(code) + end]

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[starts[i]:ends[i]]``, one after the other, and how many each has."""
        sizes, others = ends - starts, np.concatenate([[0], np.cumsum(~ALPHABET[data])])
        plain = (others[ends] == others[starts]) & (sizes <= LONG)
        found = []
        groups = np.where(plain, np.frexp(sizes - 0.5)[1], -1)
        for group in np.unique(groups[plain]):
            own = np.flatnonzero(groups == group)
            inside = np.arange(int(sizes[own].max()))
            at = np.minimum(starts[own, None] + inside, len(data) - 1)
            ids = np.where(inside < sizes[own, None], self.letters[data[at]], -1)
            ids[np.arange(len(own)), sizes[own] - 1] = self.last[data[ends[own] - 1]]
            found += [(own[rows], merged) for rows, merged in merge_rows(ids, self.pairs, self.made)]
        rest, text, others_ids = np.flatnonzero(~plain), data.tobytes(), []
        for i in range(0, len(rest), TOGETHER):
            some = rest[i : i + TOGETHER]
            spans = [text[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            others_ids += [word.ids for word in self.library.encode_batch_fast(spans, add_special_tokens=False)]
        counts = np.zeros(len(starts), dtype=np.int64)
        counts[rest] = np.fromiter(map(len, others_ids), np.int64, len(rest))
        for own, ids in found:
            counts[own] = ids.shape[1]
        begins, flat = np.cumsum(counts) - counts, np.zeros(counts.sum(), dtype=np.uint32)
        for own, ids in found:
            flat[begins[own, None] + np.arange(ids.shape[1])] = ids
        flat[np.repeat(~plain, counts)] = np.fromiter(chain.from_iterable(others_ids), np.uint32)
        return flat, counts


@lru_cache(maxsize=2)
def tokenizer_of(content: str) -> Tokenizer:
    """The tokenizer of a file's content, made once for all tasks of a worker."""
    return Tokenizer(content)


class Encoder:
    """Token ids of whole chunks of texts; each distinct word is encoded once while it is remembered."""

    def __init__(self, content: str):
        self.tokenizer = tokenizer_of(content)
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, each with its end, and where each document's begin."""
        if len(self.known) > REMEMBERED:
            self.forget()
        units = _units(texts)
        hashes, first, inverse = np.unique(Rolling(CODES[texts.data]).spans(units.starts, units.ends), return_index=True, return_inverse=True)
        new = self._missing(hashes)
        if len(new):
            ids, counts = self.tokenizer.words(texts.data, units.starts[first[new]], units.ends[first[new]])
            where = np.searchsorted(self.known, hashes[new])
            self.places = np.insert(self.places, where, len(self.known) + np.arange(len(new)))
            self.known = np.insert(self.known, where, hashes[new])
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        places = self.places[np.searchsorted(self.known, hashes)][inverse]
        starts, counts = self.ends[places], self.ends[places + 1] - self.ends[places]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(starts - total[:-1], counts) + np.arange(total[-1])
        bounds = total[units.bounds] + np.arange(len(texts) + 1)
        ids = np.full(bounds[-1], END, dtype=np.uint32)
        own = np.ones(len(ids), dtype=bool)
        own[bounds[1:] - 1] = False
        ids[own] = self.ids[at]
        return ids, bounds


def _pieces(tokenizer: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for texts in chunks(batch.column("text"), CHUNK_BYTES):
                ids, bounds = encoder.encode(texts)
                pieces = -(-np.diff(bounds) // CAPACITY)
                document = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = bounds[document] + piece * CAPACITY
                ends = np.minimum(starts + CAPACITY, bounds[document + 1])
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(texts.first + document)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(piece * CAPACITY),
                    "length": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.append(starts, len(ids)).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Each row ``(length, rank, each, sequence, offset)`` sends the pieces from
    ``rank`` on, ``each`` to a sequence, to ``sequence`` and those after it.
    """
    rows, spaces, made = [], [], 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(space: int, first: int, n: int) -> None:
        if space and n:
            if not free[space]:
                insort(spaces, space)
            free[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = free[space].pop()
                if not free[space]:
                    spaces.pop(at)
            else:
                space = capacity
                first, n = made, -(-left // (space // length))
                made += n
            each = space // length
            for n_now, per in ((min(n, left // each), each), (1, left % each)):
                if n and n_now and per and per <= left:
                    rows.append((length, rank, per, first, capacity - space))
                    put(space - per * length, first, n_now)
                    rank, left, first, n = rank + n_now * per, left - n_now * per, first + n_now, n - n_now
            put(space, first, n)
    return rows


def _placed(rows: list[tuple[int, int, int, int, int]]):
    length, rank, each, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 5)[np.lexsort(([r[1] for r in rows], [r[0] for r in rows]))].T
    keys = (length << 48) + rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, place = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (own << 48) + place, side="right") - 1
            after = place - rank[at]
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "rank"]
            columns += [pa.array(sequence[at] + after // each[at]), pa.array(offset[at] + after % each[at] * own)]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "rank"] + ["sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Each piece of ``docs (doc_id, text)`` with its tokens and its place in a sequence.

    ``tokenizer`` is the content of a tokenizers JSON file whose pre-tokenizer
    splits at white space and between letters and symbols. A document is its ids and an end id; only one
    longer than a sequence is cut. Returns ``doc_id``, ``piece``, ``start``
    and ``length`` in the document, ``ids_crc32``, ``ids`` if asked for,
    ``sequence_id`` and ``offset``. A null or empty text is an end id alone.
    Repeated rows and rows without an id are packed like all others.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = saved(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, with_ids), schema), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")

    parts = docs.sparkSession.createDataFrame([(n, -(-c * n // RANKED)) for n, c in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")).drop("parts")
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order)).join(before, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") - 1 + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_placed(plan(counts)), f"{schema}, sequence_id long, offset long")
