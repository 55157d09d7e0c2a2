"""Benchmark passages in documents, found by greedy string tiling, which also
catches passages whose parts were put in another order."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers, texts

SEED_WORDS = 5
COVERAGE = 0.8
BLOCK_CHARS = 20_000_000
_WORDS = re.compile(r"\w+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _windows(words: list, size: int, marked: list[bool]) -> Iterator[tuple[int, int]]:
    """(start, rolling hash) of each run of ``size`` words without a marked one."""
    top, value, run = pow(_BASE, size, _PRIME), 0, 0
    for i, word in enumerate(words):
        if marked[i]:
            value = run = 0
            continue
        value, run = (value * _BASE + hash(word)) % _PRIME, run + 1
        if run > size:
            value = (value - hash(words[i - size]) * top) % _PRIME
        if run >= size:
            yield i - size + 1, value


def tile(doc: list, item: list, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of at least ``least`` words, as (start in
    ``doc``, start in ``item``, words), longest first.

    Running Karp-Rabin: hashes of one length find equal runs, which are
    extended; the longest are marked first, so a shorter match never breaks a
    longer one.  The length then halves until ``least``."""
    in_doc, in_item = [False] * len(doc), [False] * len(item)
    size, tiles = max(least, len(item)), []
    while True:
        at: dict[int, list[int]] = {}
        for j, value in _windows(item, size, in_item):
            at.setdefault(value, []).append(j)
        found = []
        for i, value in _windows(doc, size, in_doc) if at else ():
            for j in at.get(value, ()):
                if i and j and doc[i - 1] == item[j - 1] and not in_doc[i - 1] and not in_item[j - 1]:
                    continue  # part of the match that began one word earlier
                n = 0
                while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                       and not in_doc[i + n] and not in_item[j + n]):
                    n += 1
                if n >= size:
                    found.append((n, i, j))
        again = False
        for n, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if not any(in_doc[i:i + n]) and not any(in_item[j:j + n]):
                in_doc[i:i + n], in_item[j:j + n] = [True] * n, [True] * n
                tiles.append((i, j, n))
            else:
                again = True  # what is left of it may still be long enough
        if not again:
            if size == least:
                return tiles
            size = max(least, size // 2)


class Benchmark:
    """Items of one block with the places of their seeds."""

    def __init__(self, items: list[tuple[int, str]], least: int) -> None:
        self.least = least
        self.items = [(key, words) for key, text in items if (words := words_of(text))]
        self.seeds: dict[tuple, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self.items):
            for j in range(max(1, len(words) - least + 1)):
                self.seeds.setdefault(tuple(words[j:j + least]), []).append((k, j))
        self.short = sorted({len(s) for s in self.seeds if len(s) < least})

    def matches(self, text: str, coverage: float) -> Iterator[tuple]:
        """(item, share of its words that are tiled, tiles) for items that ``text`` holds."""
        doc, seeds = words_of(text), self.seeds
        hits: dict[int, list[tuple[int, int]]] = {}
        for size in [*self.short, self.least]:
            for i, seed in enumerate(zip(*(doc[k:] for k in range(size)))):
                if seed in seeds:
                    for k, j in seeds[seed]:
                        hits.setdefault(k, []).append((i, j))
        for k, places in sorted(hits.items()):
            key, item = self.items[k]
            least = min(self.least, len(item))
            # A tile consists of seeds, so the words that seeds cover bound what tiles can.
            if len({j + n for _, j in places for n in range(least)}) < coverage * len(item):
                continue
            near = sorted({i + n for i, _ in places for n in range(least)})
            # Only runs with seeds can be tiled; None keeps separate runs apart.
            part: list = []
            origin: list[int] = []
            for at in near:
                if origin and origin[-1] != at - 1:
                    part.append(None)
                    origin.append(-1)
                part.append(doc[at])
                origin.append(at)
            tiles = tile(part, item, least)
            share = sum(n for _, _, n in tiles) / len(item)
            if share >= coverage:
                yield key, share, [(origin[i], j, n) for i, j, n in tiles]


def _blocks(benchmark: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``chars`` characters; a longer item is a block of its own."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        if block and size + len(row.text) > chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


FOUND = ("doc_id {id}, item_id {item}, coverage double, "
         "tiles array<struct<doc_word:int,item_word:int,words:int>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, least: int = SEED_WORDS,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for each document and benchmark item
    of which it holds at least ``coverage`` in runs of ``least`` words or more,
    in any order.

    The whole benchmark is matched with every whole document, a block of
    bounded size at a time; each block travels to the tasks, and documents are
    read where they lie, without a shuffle.  Items shorter than ``least`` words
    must occur whole.  Null texts, and items or documents without words, match
    nothing.  An item listed twice is reported once."""
    rows = texts(docs)
    items = texts(benchmark, "item_id").select(F.col("doc_id").alias("item_id"), "text").where("text <> ''").distinct()
    schema = FOUND.format(id=rows.schema["doc_id"].dataType.simpleString(),
                          item=items.schema["item_id"].dataType.simpleString())
    context = docs.sparkSession.sparkContext
    ready_workers()

    def against(block: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast(block)

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = Benchmark(shared.value, least)
            for b in batches:
                out = [(d, *m) for d, t in zip(b["doc_id"], b["text"]) for m in known.matches(t, coverage)]
                found = pd.DataFrame(out, columns=["doc_id", "item_id", "coverage", "tiles"])
                if len(found):
                    found["tiles"] = [[{"doc_word": i, "item_word": j, "words": n} for i, j, n in t] for t in found["tiles"]]
                    yield found

        return rows.mapInPandas(match, schema)

    parts = [against(block) for block in _blocks(items, block_chars)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share found."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
