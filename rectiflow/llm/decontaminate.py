"""Benchmark decontamination by Wu-Manber search over words.

Every run of ``window`` words of a test item is a pattern; an item with fewer
words is one pattern as a whole.  Documents are scanned left to right: the last
two words under the scan position look up how far no pattern can end, and the
scan jumps that far, up to ``window - 1`` words at a time.  Where the jump is
zero, the patterns ending in those two words are compared with the text.

Texts count as words of ASCII letters and digits and any non-ASCII characters,
with A-Z in lower case.  Null and empty texts have no words, and items without
words have no patterns.  Repeated or null item ids are allowed; an item without
an id marks words but is not listed.  Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rectiflow.llm.text import map_arrow, slices

WINDOW = 10
# Item text held by one scan; larger item sets take several scans in a row.
BLOCK_BYTES = 16 * 1024 * 1024
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def search_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES).split() if text else []


class WuManber:
    """Patterns of equal length in words, each with the ids that own it."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = defaultdict(dict)
        for pattern, owners in patterns.items():
            for end in range(self.block, self.length + 1):
                words = pattern[end - self.block:end]
                left = self.length - end
                self.shift[words] = min(left, self.shift.get(words, left))
            self.ending[pattern[-self.block:]][pattern] = owners

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and owners of every occurrence."""
        length, block = self.length, self.block
        shift, jump = self.shift.get, length - block + 1
        end, last = length, len(words)
        while end <= last:
            tail = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift(tail, jump)
            if step:
                end += step
                continue
            owners = self.ending[tail].get(tuple(words[end - length:end]))
            if owners is not None:
                yield end - length, owners
            end += 1


def build_searchers(items: Iterable[tuple], window: int = WINDOW) -> list[WuManber]:
    """One searcher per pattern length found in ``(item_id, text)`` pairs."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(dict)
    for item_id, text in items:
        words = search_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length].setdefault(tuple(words[start:start + length]), set()).add(item_id)
    return [WuManber(patterns) for patterns in by_length.values()]


def hit_spans(words: list[bytes], searchers: list[WuManber]) -> tuple[list[list[int]], set]:
    """Merged ``[start, end)`` word ranges of all occurrences, and their items."""
    found: list[tuple[int, int]] = []
    items: set = set()
    for searcher in searchers:
        for start, owners in searcher.find(words):
            found.append((start, start + searcher.length))
            items |= owners
    return merge_spans(found), items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in lists of at most ``block_bytes`` of text (or one item)."""
    block: list[tuple] = []
    size = 0
    for item_id, text in items.toLocalIterator():
        text = text or ""
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word ranges that occur in test
    items) and ``hit_items`` (ids of those items, as sorted strings) added.

    Columns of ``docs`` named like the added ones are replaced.
    """
    added = ["n_words", "hit_spans", "hit_items"]
    types = {"n_words": "bigint", "hit_spans": "array<struct<start:int,end:int>>", "hit_items": "array<string>"}
    result = docs.drop(*added)
    for name in added:
        result = result.withColumn(name, F.lit(None).cast(types[name]))
    schema, names = result.schema, result.columns
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan_for(block: list[tuple]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searchers = build_searchers(block, window)
            text_at, spans_at, items_at = (names.index(c) for c in (text_column, "hit_spans", "hit_items"))
            for batch in slices(batches):
                counts, spans, owners = [], [], []
                for text, before, had in zip(batch.column(text_at).to_pylist(), batch.column(spans_at).to_pylist(),
                                             batch.column(items_at).to_pylist(), strict=True):
                    words = search_words(text)
                    found, ids = hit_spans(words, searchers)
                    if before:
                        found = merge_spans([(s["start"], s["end"]) for s in before] + [tuple(s) for s in found])
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in found])
                    owners.append(sorted({str(i) for i in ids if i is not None}.union(had or ())))
                columns = batch.columns[:len(names) - 3] + [
                    pa.array(counts, pa.int64()), pa.array(spans, span_type), pa.array(owners, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names)
        return scan

    for block in _item_blocks(items.select(item_id, item_text), block_bytes):
        result = map_arrow(result, scan_for(block), schema)
    return result


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, and a digest of the items that occur."""
    found = find_contamination(docs.select("doc_id", "text"), items, window)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
