"""Removal of passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Every word goes that lies in a window
which also stands in a document with a smaller ``doc_id``.

1. Each window chooses a lead: of its runs of ``LEAD`` words, the one with the least
   hash.  Up to ten windows in a row with one lead form a segment.  Equal windows choose
   equal leads, so only segments with equal leads need comparing.
2. Equal segments are summed up to the first document that holds them.  In any other
   document, the whole segment goes.
3. The first holder of a segment whose lead occurs in several documents may still lose
   some of its windows to another segment.  Those segments are dealt out by lead and
   packed into shards, each with a compressed FM-index (``rectiflow.llm.fmindex``).
   Their words are streamed through it by backward search, which gives for every window
   the range of places that share it, and so the first document with it.

A lead in a large share of the documents would fill one task.  Such leads are found in a
sample of documents, and each of their windows becomes a segment with a lead of its own.
The sample decides only how work is dealt out, never a result.

Words are runs of characters other than space and tab to carriage return.  Windows are
compared by hashes of their words: 64 bits a window, or 32 bits a word in the index.
Rows with equal ids count as one document, and each gives a row.  Rows without an id are
kept whole and remove nothing.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rectiflow.llm.fmindex import FMIndex
from rectiflow.llm.sketch import MULTIPLIER, mix
from rectiflow.llm.text import map_arrow, slices
from rectiflow.llm.words import Words, hashed_words
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

WINDOW = 13
LEAD = 4
# Runs of LEAD words in a window, and so the most windows in a segment.
CHOICES = WINDOW - LEAD + 1
SHARD_WORDS = 1 << 21
# One document in SAMPLED is looked at for frequent leads: those in a ten-thousandth of them.
SAMPLED = 64
FREQUENT_SHARE = 1e-4
FREQUENT_LEAST = 16

HELD_SCHEMA = "lead BIGINT, segment BIGINT, first BIGINT, last BIGINT"
PIECE_SCHEMA = "lead BIGINT, doc_id BIGINT, segment BIGINT, words BINARY"
LOST_SCHEMA = "doc_id BIGINT, segment BIGINT, windows INT"
KEPT_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"


class Segments(NamedTuple):
    """Consecutive windows with one lead, over the words of many texts."""

    starts: np.ndarray
    sizes: np.ndarray
    leads: np.ndarray
    ids: np.ndarray
    texts: np.ndarray


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(MULTIPLIER), exponent, 1 << 64))


def segments(words: Words, frequent: np.ndarray) -> Segments:
    hashes, count = words.hashes, len(words.hashes) - WINDOW + 1
    left = np.repeat(words.texts[1:], np.diff(words.texts)) - np.arange(len(hashes))
    windows = np.flatnonzero(left >= WINDOW)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none, none)
    twos = hashes[:-1] * _power(1) + hashes[1:]
    fours = twos[:-2] * _power(2) + twos[2:]
    eights = fours[:-4] * _power(4) + fours[4:]

    def window_hash(at: np.ndarray) -> np.ndarray:
        return mix(eights[at] * _power(5) + fours[at + 8] * _power(1) + hashes[at + 12])

    # The least of ten runs, from the least of two, four and eight.
    runs = mix(fours)
    pairs = np.minimum(runs[:-1], runs[1:])
    least = np.minimum(pairs[:-2], pairs[2:])
    least = np.minimum(least[:-4], least[4:])
    leads = np.minimum(least[:count], pairs[8:8 + count])[windows]

    new = np.append(True, (leads[1:] != leads[:-1]) | (np.diff(windows) != 1))
    if len(frequent):
        alone = np.isin(leads, frequent)
        leads = np.where(alone, window_hash(windows), leads)
        new[1:] |= alone[1:] | alone[:-1]
    number = np.arange(len(windows))
    new |= (number - np.maximum.accumulate(np.where(new, number, 0))) % CHOICES == 0
    first = np.flatnonzero(new)
    starts, sizes = windows[first], np.diff(first, append=len(windows))
    # The first and the last window of a segment hold all its words.
    ids = mix(window_hash(starts) * MULTIPLIER + window_hash(starts + sizes - 1) + sizes.astype(np.uint64))
    texts = np.searchsorted(words.texts, starts, side="right") - 1
    return Segments(starts, sizes, leads[first].view(np.int64), ids.view(np.int64), texts)


def of_text(ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys that tell segments of different texts apart."""
    return mix(ids.view(np.uint64) + (texts.astype(np.uint64) + np.uint64(1)) * MULTIPLIER)


def listed(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of a list column, and the row of each."""
    return column.flatten(), column.value_parent_indices().to_numpy()


def frequent_leads(texts: DataFrame) -> np.ndarray:
    """Leads in a large share of the documents; at most about a million."""

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = segments(hashed_words(batch.column(0)), np.zeros(0, np.uint64))
            _, once = np.unique(of_text(found.leads, found.texts), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.leads[once])], ["lead"])

    sample = texts.where(F.xxhash64("doc_id") % SAMPLED == 0)
    least = max(FREQUENT_LEAST, int(sample.count() * FREQUENT_SHARE))
    counts = map_arrow(sample.select("text"), leads, "lead BIGINT").groupBy("lead").count()
    return np.array([r.lead for r in counts.where(F.col("count") >= least).collect()], np.int64).view(np.uint64)


def first_holders(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: ``alone`` and ``shared``, the segments that no document before it
    holds, ``shared`` if another document has their lead."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for piece in slices(iter([batch])):
                found.append(segments(hashed_words(piece.column(1)), frequent))
                owners.append(piece.column(0).to_numpy()[found[-1].texts])
            if not found:
                continue
            # A row for each segment, however many documents of the batch hold it.
            owner, ids = np.concatenate(owners), np.concatenate([s.ids for s in found])
            leads = np.concatenate([s.leads for s in found])
            order = np.lexsort((owner, ids))
            new = np.diff(ids[order]) != 0
            first, last = order[np.append(True, new)[:len(order)]], order[np.append(new, True)[:len(order)]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (leads[first], ids[first], owner[first], owner[last])],
                                             ["lead", "segment", "first", "last"])

    by_lead = Window.partitionBy("lead")
    shared = F.min("first").over(by_lead) != F.max("last").over(by_lead)
    return (map_arrow(texts, held, HELD_SCHEMA).repartition("lead").groupBy("lead", "segment")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(F.col("first").alias("doc_id"), "segment", shared.alias("shared"))
            .groupBy("doc_id").agg(F.collect_list(F.when(~F.col("shared"), F.col("segment"))).alias("alone"),
                                   F.collect_list(F.when(F.col("shared"), F.col("segment"))).alias("shared")))


def shared_pieces(held: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The words of every shared segment, from its first holder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column(1))
            found, (shared, rows) = segments(words, frequent), listed(batch.column(2))
            keys, places = np.unique(of_text(found.ids, found.texts), return_index=True)
            places = places[np.isin(keys, of_text(shared.to_numpy(), rows))]
            lengths = found.sizes[places] + WINDOW - 1
            ends = np.cumsum(lengths)
            at = np.arange(lengths.sum()) + np.repeat(found.starts[places] - ends + lengths, lengths)
            codes = (words.hashes[at] >> np.uint64(32)).astype(np.uint32)
            offsets = np.append(0, ends * codes.itemsize).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.leads[places]), pa.array(batch.column(0).to_numpy()[found.texts[places]]),
                 pa.array(found.ids[places]),
                 pa.BinaryArray.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])],
                ["lead", "doc_id", "segment", "words"])

    return map_arrow(held.where(F.size("shared") > 0).select("doc_id", "text", "shared"), cut, PIECE_SCHEMA)


def windows_held_before(owners: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For every segment of a shard, the windows that a smaller owner has too, as bits.

    ``words`` holds the codes of all segments, ``lengths`` how many each has."""
    ends = np.cumsum(lengths + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = np.unique(words, return_inverse=True)[1] + 1
    index = FMIndex(text, WINDOW + CHOICES - 1)

    # Sorted places that share a window stand together; each range gets its first owner.
    owner = np.repeat(owners, lengths + 1)[index.places]
    new = np.zeros(len(text), bool)
    new[0] = True
    for ahead in range(WINDOW):
        word = text[np.minimum(index.places + ahead, len(text) - 1)]
        new[1:] |= word[1:] != word[:-1]
    first = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]

    before = np.zeros(len(lengths), np.int32)
    active, places = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    for read in range(1, int(lengths.max()) + 1):
        longer = lengths[active] >= read
        # The index holds these segments too, so the first place of a range is always one of it.
        active, places = active[longer], places[longer]
        places = index.step(text[ends[active] - read], places)
        if read >= WINDOW:
            found = active[first[places] < owners[active]]
            before[found] |= np.left_shift(1, lengths[found] - read).astype(np.int32)
    return before


def lost_windows(pieces: DataFrame) -> DataFrame:
    """Per first holder of a segment, the windows in it that an earlier document has
    in another segment (bit i for the i-th)."""

    def shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        _, offsets, data = rows.column(3).buffers()
        offsets = np.frombuffer(offsets, np.int32)[rows.column(3).offset:][:rows.num_rows + 1]
        owners = rows.column(1).to_numpy()
        lost = windows_held_before(owners, np.diff(offsets).astype(np.int64) // 4,
                                   np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view(np.uint32))
        found = np.flatnonzero(lost)
        return pa.RecordBatch.from_arrays([rows.column(1).take(found), rows.column(2).take(found), pa.array(lost[found])],
                                          ["doc_id", "segment", "windows"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            leads = batch.column(0).to_numpy()
            # Whole leads only: a shard may end before the batch's last lead.
            end = int(np.searchsorted(leads, leads[-1]))
            if size >= SHARD_WORDS and (end or held[-1].column(0)[-1].as_py() != leads[0]):
                yield shard([*held, batch.slice(0, end)])
                held, size, batch = [], 0, batch.slice(end)
            held.append(batch)
            size += batch.column(3).nbytes // 4
        if held:
            yield shard(held)

    return map_arrow(pieces.repartition("lead").sortWithinPartitions("lead"), search, LOST_SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document (``doc_id``, ``text``) without the passages that an earlier one has:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by a space."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "remove_repeats")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    frequent = frequent_leads(named)
    first = read_written(spark, first_holders(named, frequent), f"{folder}/first-holders")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column(1))
            found = segments(words, frequent)
            keys = of_text(found.ids, found.texts)
            own, lost = (listed(batch.column(name)) for name in ("own", "lost"))
            has_id = batch.column(0).is_valid().to_numpy(zero_copy_only=False)[found.texts]
            gone = np.zeros(len(words.hashes) + 1, np.int64)

            def remove_windows(starts: np.ndarray, sizes: np.ndarray | int) -> None:
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + sizes + WINDOW - 1, -1)

            held_before = has_id & ~np.isin(keys, of_text(own[0].to_numpy(), own[1]))
            remove_windows(found.starts[held_before], found.sizes[held_before])
            if len(lost[1]):
                parts = of_text(lost[0].field("segment").to_numpy(), lost[1])
                order = np.argsort(parts)
                place = order[np.minimum(np.searchsorted(parts[order], keys), len(parts) - 1)]
                windows = np.where(parts[place] == keys, lost[0].field("windows").to_numpy()[place], 0)
                for i in range(CHOICES):
                    remove_windows(found.starts[windows >> i & 1 == 1] + i, 1)

            kept = np.cumsum(gone[:-1]) == 0
            before = np.append(0, np.cumsum(~kept))[words.texts]
            n_removed, texts_left = np.diff(before), []
            for text, start, end, removed in zip(batch.column(1), words.texts[:-1].tolist(), words.texts[1:].tolist(),
                                                 n_removed.tolist(), strict=True):
                all_words = (text.as_py() or b"").split()
                texts_left.append(b" ".join(compress(all_words, kept[start:end].tolist()) if removed else all_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.texts)), pa.array(n_removed),
                 pa.array(texts_left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    held = texts.join(first, "doc_id", "left")
    lost = (lost_windows(shared_pieces(held, frequent)).groupBy("doc_id")
            .agg(F.collect_list(F.struct("segment", "windows")).alias("lost")))
    own = F.concat("alone", "shared").alias("own")
    return map_arrow(held.join(lost, "doc_id", "left").select("doc_id", "text", own, "lost"), remove, KEPT_SCHEMA)
