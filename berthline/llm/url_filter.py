"""Judgement of page addresses by rules, and by the words in them where no rule applies.

Names that run words together are split by a unigram Viterbi search over all
words of the pages: each host is joined to the counts of those it can hold. A
multinomial naive Bayes model over the words of host and path then tells
addresses like those with blocked words from all others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthline.llm.rows import saved

#: Words whose presence in a host marks the addresses that the model learns to block.
BLOCKED = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")
#: How often a blocked word counts at least when names are split.
BLOCKED_COUNT = 1000
#: The most letters of a word that names are split into.
LONGEST = 24
#: The model's table of words, shared by hash, so that its size doesn't grow with the addresses.
SLOTS = 1 << 16


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` with A-Z in lower case, and from there up to ``?`` or ``#``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits ``host`` or a parent domain and starts ``path``."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, _, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(own & F.col("path").startswith(f"/{path}"), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def split_name(name: str, costs: dict[str, float], total: float) -> list[str]:
    """The words whose product of frequencies is greatest; an unknown word costs more for each letter."""
    best, cuts = [0.0], [0]
    for end in range(1, len(name) + 1):
        ways = (
            (best[start] + costs.get(name[start:end], total + math.log(10) * (end - start)), start) for start in range(max(0, end - LONGEST), end)
        )
        cost, cut = min(ways)
        best.append(cost)
        cuts.append(cut)
    words, end = [], len(name)
    while end:
        words.append(name[cuts[end] : end])
        end = cuts[end]
    return words[::-1]


def _pieces(name: Column) -> Column:
    """All substrings of two to ``LONGEST`` letters of a name of two letters or more."""
    size = F.length(name)
    ends = lambda start: F.sequence(F.lit(2), F.least(F.lit(LONGEST), size - start + 1))
    return F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda start: F.transform(ends(start), lambda n: name.substr(start, n))))


def split_hosts(hosts: DataFrame, counts: DataFrame, blocked: tuple[str, ...]) -> DataFrame:
    """Each distinct ``host`` with the ``words`` of its names, by the ``counts (word, n)`` of all words."""
    usual = {r.word: r.n for r in counts.where(F.col("word").isin(list(blocked))).collect()}
    raised = {w: max(usual.get(w, 0), BLOCKED_COUNT) for w in blocked}
    total = math.log(max(1, (counts.agg(F.sum("n")).first()[0] or 0) - sum(usual.values()) + sum(raised.values())))

    hosts = hosts.select("host").distinct()
    names = F.regexp_extract_all("host", F.lit("[a-z]{2,}"), F.lit(0))
    pieces = hosts.select("host", F.explode(F.array_distinct(F.flatten(F.transform(names, _pieces)))).alias("word"))
    known = pieces.join(counts, "word").groupBy("host").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, known, n in zip(*(batch.column(c).to_pylist() for c in ("host", "known", "n"))):
                costs = {w: total - math.log(k) for w, k in (dict(zip(known or (), n or ())) | raised).items()}
                found.append([word for name in re.findall("[a-z]+", host) for word in split_name(name, costs, total)])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.string()))], ["host", "words"])

    return hosts.join(known, "host", "left").select("host", "known", "n").mapInArrow(run, "host string, words array<string>")


def _words(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """For each address the words of its host and, each after a slash, those of its path."""
    for of_host, path in zip(batch.column("words").to_pylist(), batch.column("path").to_pylist()):
        yield of_host + [f"/{word}" for word in re.findall("[a-z]+", path.lower())]


def _slot(word: str) -> int:
    return crc32(word.encode()) % SLOTS


def word_odds(addresses: DataFrame, blocked: tuple[str, ...]) -> tuple[dict[int, float], float]:
    """For each slot how much its words speak for blocking, in log odds, and the odds without any word.

    Each task sends at most two counts a slot, so frequent words meet no single task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for words in _words(batch):
                bad = not set(words).isdisjoint(blocked)
                counts.update((_slot(word), bad) for word in words)
                counts[-1, bad] += bool(words)
        slots, bad = zip(*counts) if counts else ([], [])
        columns = [pa.array(slots, pa.int32()), pa.array(bad, pa.bool_()), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "bad", "n"])

    totals = addresses.mapInArrow(run, "slot int, bad boolean, n long").groupBy("slot", "bad").agg(F.sum("n").alias("n"))
    counts = Counter({(r.slot, r.bad): r.n for r in totals.collect()})
    slots = {slot for slot, _ in counts} - {-1}
    sums = {bad: sum(counts[slot, bad] for slot in slots) + len(slots) for bad in (True, False)}
    odds = {s: math.log((counts[s, True] + 1) / sums[True] * sums[False] / (counts[s, False] + 1)) for s in slots}
    return odds, math.log((counts[-1, True] + 1) / (counts[-1, False] + 1))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked: tuple[str, ...] = BLOCKED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages (page_id, url, html)``.

    The longest fitting rule decides, otherwise the model. An address without
    ``://`` has an empty host and path, and one without words is allowed.
    Rows that repeat an address get the same verdict.
    """
    text = F.lower(F.regexp_replace("html", "(?s)<[^>]*>", " "))
    found = F.explode(F.regexp_extract_all(text, F.lit(f"[a-z]{{2,{LONGEST}}}"), F.lit(0)))
    counts = saved(pages.select(found.alias("word")).groupBy("word").agg(F.count("*").alias("n")), "page-words")

    host, path = host_and_path("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.join(saved(split_hosts(parts, counts, blocked), "host-words"), "host").select("page_id", "host", "path", "words")
    odds, prior = word_odds(parts.select("path", "words"), blocked)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = [bool(words) and prior + sum(odds[_slot(word)] for word in words) > 0 for words in _words(batch)]
            kept = ["page_id", "host", "path"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(block, pa.bool_())], [*kept, "block"])

    judged = parts.mapInArrow(judge, f"page_id {parts.schema['page_id'].dataType.simpleString()}, host string, path string, block boolean")
    found = judged.withColumn("found", longest_rule(rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("block"), "block").otherwise("allow"))
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
