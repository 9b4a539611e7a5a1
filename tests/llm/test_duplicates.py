"""Deduplication against brute force, over texts made up for the tests: copies, edits, nulls, blanks and repeated rows."""

from random import Random

import pyarrow as pa

from berthline.llm.near_duplicates import _signatures, near_duplicates
from berthline.llm.passages import drop_repeated_passages
from berthline.llm.suffixes import drop_repeated_strings

WORDS = [f"w{i}" for i in range(900)]


def texts():
    random = Random(5)
    shared = random.choices(WORDS, k=70)
    out = []
    for i in range(24):
        own = random.choices(WORDS, k=120)
        out.append((i, " ".join(own[:60] + shared[i % 5 :] + own[60:] if i % 3 == 0 else own)))
    out += [(30, out[1][1]), (31, out[1][1].replace(" ", " \t", 3)), (32, None), (33, ""), (34, " \n "), (35, "one"), (36, "ab " * 400)]
    return out + [out[2], (None, out[3][1])]


def test_passages(table):
    rows = texts()
    got = drop_repeated_passages(table(rows)).collect()
    assert len(got) == len(rows) and got[0].id == "x"
    first = {}
    for i, t in sorted((i, t or "") for i, t in rows if i is not None):
        w = t.split()
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for r in got:
        source = next(t or "" for i, t in rows if i == r.doc_id).split()
        gone = [False] * len(source)
        for k in range(len(source) - 49 if r.doc_id is not None else 0):
            if first[tuple(source[k : k + 50])] < r.doc_id:
                gone[k : k + 50] = [True] * 50
        assert (r.passage_words, r.passage_removed) == (len(source), sum(gone))
        assert (r.text or "").split() == [w for w, g in zip(source, gone) if not g]


def test_strings(table):
    rows = texts()
    got = drop_repeated_strings(table(rows)).collect()
    counts = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 199 if i is not None else 0):
            counts[b[k : k + 200]] = counts.get(b[k : k + 200], 0) + 1
    assert len(got) == len(rows)
    for r in got:
        b = (next(t for i, t in rows if i == r.doc_id) or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 199 if r.doc_id is not None else 0):
            if counts[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        assert bytes(r.kept_bytes) == bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(b), sum(gone))


def test_first_copies_of_strings_stay(table):
    rows = [*texts(), (37, "ab " * 100 + texts()[6][1]), (38, texts()[6][1][100:]), (39, "cd " * 90 + "e" + "cd " * 90)]
    seen, gone = set(), {}
    for i, t in sorted({(i, t or "") for i, t in rows if i is not None}):
        b = t.encode()
        gone[i] = bytearray(len(b))
        for k in range(len(b) - 199):
            if b[k : k + 200] in seen:
                gone[i][k : k + 200] = b"\1" * 200
            seen.add(b[k : k + 200])
    got = drop_repeated_strings(table(rows), keep_first=True).collect()
    assert len(got) == len(rows) and sum(r.n_removed > 0 for r in got) > 8
    for r in got:
        b = (next(t for i, t in rows if i == r.doc_id) or "").encode()
        assert bytes(r.kept_bytes) == bytes(x for x, g in zip(b, gone.get(r.doc_id, bytes(len(b)))) if not g)


def test_ids_of_different_texts_stay_whole(table):
    long, other = texts()[0][1], texts()[4][1]
    rows = [(1, long), (2, long), (2, "short"), (2, None), (3, long), (4, other), (4, other)]
    strings = drop_repeated_strings(table(rows)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in strings) == sorted((i, len(t or "") if i != 2 else 0) for i, t in rows)
    passages = drop_repeated_passages(table(rows)).collect()
    assert sorted((r.doc_id, r.passage_removed) for r in passages) == sorted((i, len((t or "").split()) if i == 3 else 0) for i, t in rows)


def test_near_duplicates(table):
    edited = texts()[4][1].split()
    edited[50] = "other"
    rows = [*texts(), (40, " ".join(edited))]
    got = {r.doc_id: r for r in near_duplicates(table(rows), shingle=3, similarity=85).collect()}
    assert got[30].component_id == got[31].component_id == 1 and not got[30].kept and got[1].kept
    assert got[40].component_id == 4
    assert all(got[i].kept for i in (32, 33, 34, 35, 36, None)) and got[35].n_shingles == 1 and got[33].n_shingles == 0


def test_groups_of_near_copies_against_all_pairs(table):
    """Made-up copies with one to twelve changed words, some of them copies of copies."""
    random = Random(11)
    rows = []
    for i in range(160):
        words = random.choice(rows)[1].split() if i % 4 and rows else random.choices(WORDS, k=random.randint(3, 90))
        for _ in range(random.randint(0, 4)):
            words[random.randrange(len(words))] = random.choice(WORDS)
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} for i, t in rows for w in [t.split()]}
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates(table(rows), shingle=3, similarity=85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (c, len(sets[i])) for i, c in component.items()}
    assert 1 < len(set(component.values())) < len(rows)


def test_empty_table(table):
    none = table([])
    assert drop_repeated_passages(none).count() == drop_repeated_strings(none).count() == near_duplicates(none).count() == 0


def test_digests_do_not_depend_on_other_texts():
    """Copies are found by the digest of their shingles, wherever they lie in a batch."""
    rows = [t for _, t in texts()]
    batch = lambda found: pa.RecordBatch.from_arrays([pa.array(range(len(found))), pa.array(found, pa.string())], ["id", "text"])
    digests = lambda found: [d for b in _signatures(3)(iter([batch(found)])) for d in b.column("digest").to_pylist()]
    assert digests(rows) == [digests([t])[0] for t in rows]
