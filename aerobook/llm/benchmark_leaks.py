"""Finds passages of test sets in a corpus, small edits included.

A passage with at most k edits leaves one of k + 1 pieces of the test item untouched. So the pieces
are searched exactly, all at once, and only the surroundings of a hit are compared in full with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from aerobook.llm.common import arrow_schema

CHARACTERS_PER_EDIT = 20
ITEMS_IN_BLOCK = 20_000  # test items searched in one pass over the corpus


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """(fewest edits, end) of a passage of ``text`` within ``most`` edits of ``pattern``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, edits, best = full, 0, size, None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


class Matcher:
    """Searches texts for a block of test items."""

    def __init__(self, items: list[tuple]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            parts = len(text) // CHARACTERS_PER_EDIT + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple]:
        """(item, fewest edits) of each test item in the text."""
        best: dict[int, int] = {}
        seen: dict[int, int] = {}  # of each item, where the last compared stretch begins
        for at, places in self.automaton.iter(text):
            for number, end in places:
                item = self.items[number][1]
                most = len(item) // CHARACTERS_PER_EDIT
                begin = at + 1 - end
                if best.get(number) == 0 or abs(begin - seen.get(number, -1 << 40)) <= most // 2:
                    continue
                seen[number] = begin
                found = best_match(item, text[max(0, begin - 2 * most):begin + len(item) + 2 * most], most)
                if found and found[0] < best.get(number, most + 1):
                    best[number] = found[0]
        for number, edits in best.items():
            yield self.items[number][0], edits


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a test item that it contains: id_col, item_col and edits.

    Case and white space do not count; one edit is allowed per 20 characters of the item. Null and
    empty texts match nothing. Repeated documents give repeated pairs; repeated items count once.
    Test items are searched in blocks of bounded size, each in one pass over the whole corpus.
    """
    spark = docs.sparkSession
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    ddl = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits int"
    schema = arrow_schema(spark, ddl)

    def search(block) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value)
            for batch in batches:
                out = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for hit in matcher.find(plain(text))]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

        return docs.select(id_col, text_col).mapInArrow(find, ddl)

    found, block = spark.createDataFrame([], ddl), []
    for row in benchmark.select(item_col, item_text_col).distinct().orderBy(item_col, item_text_col).toLocalIterator():
        if text := plain(row[1]):
            block.append((row[0], text))
        if len(block) == ITEMS_IN_BLOCK:
            found, block = found.unionByName(search(block)), []
    return found.unionByName(search(block)) if block else found
