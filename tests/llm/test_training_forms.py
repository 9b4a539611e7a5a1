import base64
import hashlib
import math
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from berthline.llm import boundaries, queries
from berthline.llm.boundaries import PositionSet, fill_in_middle
from berthline.llm.byte_pairs import LONG, PATTERN, Encoder, decode_ids, encode_texts
from berthline.llm.importance import draw_like_target, plane_sums
from berthline.llm.packing import pack_documents

#: Texts made up for the tests: empty, null, blank, marks, signs of several bytes, repeated rows and long ones.
TEXTS = [None, "", " ", "\n \t", "a", " a", "a ", "one two  three\n", "un café, s'il vous plaît", "好的 再见。", "x<S>y", "<P", "😀 😀 😀", "it's 42 'll"]
TEXTS += ["word " * 3000, "ab" * 5000, "a b c d e f g " * 9000, "P> <S S> <M M>"]


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_are_those_of_the_tokenizer_library(spark, table, ranks, library):
    docs = [(i, text) for i, text in enumerate(TEXTS + TEXTS[-4:])] + [(None, "no id"), (None, "no id")]
    rows = decode_ids(encode_texts(table(docs), ranks), ranks).collect()
    assert len(rows) == len(docs)
    texts = {i: text or "" for i, text in docs}
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids) and bytes(row.text_bytes).decode() == texts[row.doc_id] and row.id == "x"


def test_long_words_are_merged_like_short_ones(ranks, library):
    chance = random.Random(5)
    words = ["".join(chance.choices("abeth", k=chance.randint(LONG - 20, LONG + 20))) for _ in range(60)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(ranks).encode(words)]
    assert found == [library.encode_ordinary(word) for word in words]


@pytest.mark.parametrize("members", ["sparse", "dense", "runs", "none"])
def test_position_sets_select_and_rank(members):
    chance = np.random.default_rng(3)
    held = {
        "sparse": chance.random(200_000) < 0.01,
        "dense": chance.random(200_000) < 0.5,
        "runs": np.arange(200_000) % 9000 < 7000,
        "none": np.zeros(200_000, dtype=bool),
    }[members]
    blocks = [np.flatnonzero(held[at : at + boundaries.BLOCK]) for at in range(0, len(held), boundaries.BLOCK)]
    found, positions = PositionSet(blocks), chance.integers(0, 200_001, 500)
    kinds = {"sparse": boundaries.Array, "dense": boundaries.Bitmap, "runs": boundaries.Runs, "none": boundaries.Array}
    assert isinstance(found.containers[0], kinds[members])
    assert (found.rank(positions) == np.concatenate([[0], np.cumsum(held)])[positions]).all()
    all_members = np.flatnonzero(held)
    ranks = chance.integers(0, max(1, len(all_members)), 500)[: len(all_members)]
    assert (found.select(ranks) == all_members[ranks]).all()


def moved(doc_id, text):
    """One document's row, cut with a regular expression over characters."""
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, text, "plain", len(tokens), None, None
    spm = d % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, output, "spm" if spm else "psm", len(tokens), len(prefix), len(middle)


def test_middles_move_at_token_ends(spark, table):
    docs = list(enumerate(TEXTS * 12)) + [(3, " "), (None, "a text without an id")]
    rows = fill_in_middle(table(docs)).select("doc_id", "text", "form", "n_tokens", "prefix_chars", "middle_chars", "id").collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted((moved(*d) + ("x",) for d in docs), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_moved_texts_are_restored(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in queries.middles_moved(spark, small_dir).collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(moved(row.doc_id, texts[row.doc_id])[1].encode()).hexdigest()


def drawn(docs, target, least, percent):
    """Weights, scores and ranks of all documents, feature by feature."""
    fold = lambda text: [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    source, wanted = (np.bincount([b for text in texts for b in fold(text)], minlength=10000) for texts in ([t for _, t in docs], target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.sum() + 10000) / ((source[b] + 1) * (wanted.sum() + 10000))))
    rows = []
    for doc_id, text in docs:
        found = fold(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0, -r[1]))
    ranks = {r: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return [(*r, ranks.get(r)) for r in rows]


@pytest.mark.parametrize("percent", [0, 10, 55, 100])
def test_documents_are_drawn_like_the_target(spark, table, percent):
    chance = random.Random(percent)
    words = ["Alpha", "beta", "γάμμα", "delta's", "42nd", "epsilon", "zeta", "x"]
    docs = [(i, " ".join(chance.choices(words, k=chance.randint(0, 40)))) for i in range(300)]
    docs += list(enumerate(TEXTS, 300)) + [(None, "no id " * 20)]
    target = ["beta beta zeta", None, "42ND alpha"]
    found = draw_like_target(table(docs), table(list(enumerate(target))), percent)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(drawn(docs, target, 20, percent), key=repr)


def test_plane_sums_are_exact():
    chance = np.random.default_rng(1)
    counts, gains = chance.integers(0, 3000, (5, 10_000)), chance.integers(-9000, 4000, 10_000)
    assert (plane_sums(counts, gains) == counts @ gains).all()


def test_empty_tables(spark, table, ranks):
    none = table([])
    assert not decode_ids(encode_texts(none, ranks), ranks).count()
    assert not fill_in_middle(none).count()
    assert not draw_like_target(none, none).count()


def test_packed_ids_are_those_of_whole_texts(spark, table):
    content = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    docs = list(enumerate([*TEXTS, "Don't STOP, I'll see: x" * 9, "A" * 700, "snake_case <|endoftext|> 3.14"]))
    pieces = {}
    for row in sorted(pack_documents(table(docs), content).collect(), key=lambda r: r.piece):
        assert row.start == len(pieces.setdefault(row.doc_id, [])) and row.length == len(row.ids) <= 4096
        pieces[row.doc_id] += row.ids
    assert pieces == {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text in docs}
