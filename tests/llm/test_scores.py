"""Classifiers, packing, scores and filters on small texts made up for the tests."""

import math
import os
from collections import Counter
from itertools import product
from pathlib import Path

from berthline.llm.benchmark_leaks import benchmark_leaks
from berthline.llm.language_model import score_documents
from berthline.llm.licenses import find_licenses, fit_licenses, read_paragraphs
from berthline.llm.packing import pack_documents, plan
from berthline.llm.quality_model import fit_quality, score_quality
from berthline.llm.quality_rules import posteriors, rate_quality
from berthline.llm.url_filter import judge_urls

ODD = [(90, None), (91, ""), (92, " \n"), (93, "word"), (93, "word"), (None, "no id here")]
ITEM = "the quick brown fox jumps over a very lazy dog beside one quiet river bank"


def test_scores_follow_counts(table):
    texts = [(1, "a b c"), (2, "a b d"), (3, "A b")]
    got = {r.doc_id: r.mean_log_score for r in score_documents(table(texts + ODD)).collect()}
    assert set(got) == {1, 2, 3}
    pairs = Counter({("a", "b"): 3, ("b", "c"): 1, ("b", "d"): 1, ("no", "id"): 1, ("id", "here"): 1})
    assert math.isclose(got[3], math.log(2 / 2))
    assert math.isclose(got[1], (math.log(2 / 2) + math.log(0.4 * 1 / sum(pairs.values()))) / 2)


def test_own_words_are_no_evidence(table):
    alone = " ".join(f"x{i} own" for i in range(50))
    got = {r.doc_id: r.mean_log_score for r in score_documents(table([(1, alone), (2, "a b a c a d"), (3, "a b")])).collect()}
    total = 99 + 5 + 1
    assert math.isclose(got[1], math.log(0.4 / total))
    assert math.isclose(got[2], (math.log(1 / 1) + 4 * math.log(0.4 / total)) / 5)
    assert math.isclose(got[3], math.log(1 / 3))


def test_benchmark_copies_and_edits(spark, table):
    filler = " ".join(f"x{i}" for i in range(40))
    edited = ITEM.replace("brown", "red").replace("lazy ", "")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "two words")], "item_id long, text string")
    docs = table([(1, f"{filler} {ITEM.title()}! {filler}"), (2, f"{filler} {edited}"), (3, filler), *ODD])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == {(1, 1), (2, 1)}
    assert benchmark_leaks(docs, items.where("false")).count() == 0


def test_packing_keeps_every_token(table):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    rows = pack_documents(table([(1, "don't <|endoftext|> stop!! " * 2000), *ODD]), tokenizer).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == r.length
    for used in places.values():
        assert [o for o, _ in sorted(used)] == [sum(n for _, n in sorted(used)[:i]) for i in range(len(used))]
        assert sum(n for _, n in used) <= 4096
    assert sum(r.doc_id != 1 or r.doc_id is None for r in rows) == len(ODD)


def test_plan_is_tight():
    assert len({r[3] for r in plan({60: 1, 40: 1, 50: 2}, 100)}) == 2


def test_quality(spark, table):
    good = [(i, f"plain words tell story number {i} and go on calmly to the end") for i in range(40)]
    bad = [(i, "buy$$$ now### " * 9) for i in range(40, 80)]
    docs = table(good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert min(scores[i] for i in range(40)) > 0.7 and max(scores[i] for i in range(40, 80)) < 0.3
    assert 0 <= scores[90] <= 1 and scores[90] == scores[91]
    rated = {r.doc_id: r for r in rate_quality(docs).collect()}
    assert rated[1].quality > 0.5 > rated[41].quality and rated[90].n_words == 0
    assert set(r.quality_score for r in score_quality(docs, fit_quality(docs, labels.where("false"))).collect()) == {0.5}


def test_common_faults_stay_bad(table):
    plain = [(i, f"plain words tell story number {i} and go on calmly to the end") for i in range(60)]
    spam = [(i, f"plain words # tell | story * number {i} and go on calmly to the end") for i in range(60, 90)]
    rated = {r.doc_id: r.quality for r in rate_quality(table(plain + spam)).collect()}
    assert min(rated[i] for i in range(60)) > 0.5 > max(rated[i] for i in range(60, 90))
    for share in (1, 10, 30, 60, 90):
        for others in ({}, {"-bb---": 20}, {"----bb": 20}):
            found = posteriors({"----gg": 100 - share, "b---gg": share} | others)
            assert found["----gg"] > 0.5 > found["b---gg"]


def test_signs_weigh_what_their_agreement_shows():
    often = posteriors({"----gg": 900, "---bgg": 20, "b--bgg": 100})
    never = posteriors({"----gg": 900, "---bgg": 20, "b---gg": 100})
    assert often["---bgg"] < 0.1 and never["---bgg"] > 0.8
    assert max(often["b--bgg"], never["b---gg"]) < 0.5


def test_urls(spark):
    pages = [(1, "https://freebets.example.com/en/1", "free bets"), (2, "http://Quiet.example.com/a?b", "quiet"), (3, None, None), (4, "x", ""), (5, "http://a.net/x", None)]
    pages += [(i, f"https://{name}bets.example.com/en/{i}", "win big") for i, name in enumerate(("win", "big", "free"), 6)]
    pages += [(i, f"http://site{'abcdefgh'[i % 8]}.example.com/en/{i}", "free text") for i in range(10, 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(table, [("block", "net/")]).collect()}
    assert (got[1].verdict, got[2].verdict, got[5].verdict, got[5].rule) == ("block", "allow", "block", "net/")
    assert (got[2].host, got[2].path, got[3].host, got[4].path) == ("quiet.example.com", "/a", "", "")


def test_rare_words_stay_whole(spark):
    # Made up for the test: a page of 65,536 words that are all more frequent than "sorbets".
    many = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    pages = [(1, "http://sorbets.example.com/en/1", "sorbets"), (2, "http://x.example.com/en/2", f"{many} {many} {'sor ' * 50}")]
    pages += [(i, f"http://{name}bets.example.com/en/{i}", "win big free " * 9) for i, name in enumerate(("win", "big", "free"), 3)]
    pages += [(i, f"http://site{'abcdefgh'[i % 8]}.example.com/en/{i}", "site") for i in range(10, 60)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), []).collect()}
    assert [got[i] for i in (1, 3, 4, 5, 10)] == ["allow", "block", "block", "block", "allow"]


def test_licenses(table):
    texts = [(1, "Some text.\nReleased under the MIT License."), (2, "He lost his driving licence on a cold day in spring."), *ODD]
    got = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in find_licenses(table(texts)).collect()}
    assert got == {(1, 1): ("mit", True), (2, 0): ("unknown", False)}


def test_wrapped_and_unusual_notices(table):
    bsd = "Copyright (c) 2020 Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    texts = [(1, bsd), (2, "Distributed under the GNU GPL, version 2 or later."), (3, "They walked to the old harbour\nand watched the ships of the line.")]
    got = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in find_licenses(table(texts)).collect()}
    assert got == {(1, 2): ("bsd", True), (2, 0): ("gpl", True)}


def test_neighbouring_families_are_told_apart(table):
    notices = {
        "lgpl": "This library is licensed under the GNU Lesser General Public License, version 3.",
        "agpl": "Licensed under the GNU Affero General Public License, version 3.",
        "gpl": "This program is licensed under the GNU General Public License, version 3.",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "mpl": "Licensed under the Mozilla Public License, Version 2.0.",
        "epl": "Licensed under the Eclipse Public License, Version 2.0.",
        "apache": "Licensed under the Apache License, Version 2.0.",
    }
    texts = [*enumerate(notices.values()), (90, "Licensed under the Academic Free License, Version 2.0."), (91, None), (None, "A plain text.")]
    texts += [(i, f"Plain words tell story number {i} and go on to the end.") for i in range(100, 150)]
    got = {r.doc_id: (r.family, r.confirmed) for r in find_licenses(table(texts)).collect()}
    assert [got[i] for i in range(len(notices))] == [(family, True) for family in notices]
    assert not got[90][1] and set(got) == {*range(len(notices)), 90}


def test_licenses_of_tables_without_ordinary_text(table):
    assert find_licenses(table([])).count() == 0
    assert [r.family for r in find_licenses(table([(1, "Released under the MIT License.")])).collect()] == ["mit"]


def test_every_ordinary_paragraph_counts(table):
    # Made up for the test: more paragraphs than weigh in full, and two in a hundred that look much like a notice.
    plain = [(i, f"Plain words tell story {i}.") for i in range(4_900)]
    close = [(i, "Released under the Open.") for i in range(5_000, 5_100)]
    *_, usual = fit_licenses(read_paragraphs(table(plain)))
    model, classes, bound = fit_licenses(read_paragraphs(table(plain + close)))
    rows = model.transform(read_paragraphs(table(close[:1]))).first()
    assert usual == 0.5 and bound >= 1 - rows.probability[classes.index("unknown")]
