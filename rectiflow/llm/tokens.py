"""Token ids of a corpus in a searchable binary format.

Documents are put in ascending id order, encoded with a public tokenizer and
packed into shards.  A shard is one row of a Parquet table (compressed by it)
whose payload is a wavelet matrix over the ids of whole consecutive documents
(see ``rectiflow.llm.wavelet``), so a shard answers "which id is here", "how
often" and "where" without being unpacked.

Null or empty texts give a document with just the end id.  Documents with
equal or null ids are all kept, nulls first.  A document longer than the shard
size gets a shard of its own.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rectiflow.llm.text import map_arrow, slices
from rectiflow.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = ("part INT, part_offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, "
                "doc_ends ARRAY<BIGINT>, payload BINARY")
INDEX_SCHEMA = "doc_id BIGINT, part INT, part_start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
HIT_SCHEMA = "doc_id BIGINT, token INT, position BIGINT"

# Words kept with their ids by each Python worker; beyond it, it starts afresh.
CACHE_WORDS = 1_000_000
# Marks where a text is cut; texts that have it are cut at single spaces only.
CUT = "\x1f"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Where a line end, full stop or comma may share a piece with what is before it.
UNSAFE = re.compile(r"[\s.,\x1f](?:(?<=\s)(?=\s)|(?<=[.,])(?<![^\W_].)|(?<=\x1f))")
# Latin letters, with at most one space before them, are one word to the tokenizer.
LATIN_WORD = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
# Byte-level vocabularies write printable Latin-1 bytes as themselves and all others, in order, from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHER = sorted(set(range(0x100)) - PRINTABLE)
BYTE_CHARACTERS = "".join(chr(b if b in PRINTABLE else 0x100 + OTHER.index(b)) for b in range(0x100))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachedEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, word by word.

    Such a tokenizer never joins a character with a space after it, nor a letter
    or digit with punctuation, so a text can be cut before single blanks, around
    single line ends, and before full stops and commas that follow a letter or
    digit.  Each piece is encoded once and looked up afterwards.  Words of Latin
    letters go straight to the tokenizer's BPE model, which is much faster.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.depth = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.dtype = np.dtype("<u2" if self.depth <= 16 else "<u4")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if LATIN_WORD.fullmatch(piece):
            word = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found = [token.id for token in self.model.tokenize(word)]
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = self[piece] = struct.pack(f"<{len(found)}{self.dtype.char}", *found)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            # The tokenizer looks for these in whole texts, before it cuts them.
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, self.dtype).tobytes()
        if UNSAFE.search(text):
            first, *others = SINGLE_SPACE.split(text)
            pieces = [first, *[" " + word for word in others]]
        else:
            for mark in " .,":
                text = text.replace(mark, CUT + mark)
            pieces = text.replace("\n", CUT + "\n" + CUT).split(CUT)
        return b"".join(map(self.__getitem__, pieces))


_encoders: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """One encoder per Python worker and tokenizer file."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]


def shard_table(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Shards of encoded documents in ascending id order (``SHARD_SCHEMA``).

    ``part`` numbers the ranges of ids that the tasks packed, in order, and
    ``part_offset`` counts the ids that precede a shard within its part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        width, part, offset = encode.dtype.itemsize, TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ends: list[int] = []
        held: list[bytes] = []

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), encode.dtype)
            payload = WaveletMatrix.build(ids, encode.depth).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([offset], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([payload], pa.binary())],
                ["part", "part_offset", "n_tokens", "doc_ids", "doc_ends", "payload"])

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode.encode(text) + end
                size = len(ids) // width
                if ends and ends[-1] + size > shard_tokens:
                    yield shard()
                    offset += ends[-1]
                    doc_ids, ends, held = [], [], []
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + size)
                held.append(ids)
        if ends:
            yield shard()

    ordered = (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return map_arrow(ordered, pack, SHARD_SCHEMA)


def write_shards(docs: DataFrame, path: str, tokenizer: str, **options) -> str:
    """Write the shards of ``docs`` to ``path``, compressed with Zstandard."""
    (shard_table(docs, tokenizer, **options).write.mode("errorifexists")
     .option("compression", "zstd").parquet(path))
    return path


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        for row in batch.to_pylist():
            ids = WaveletMatrix.from_bytes(row["payload"]).to_array().astype("<u4")
            ends = np.array(row["doc_ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                 pa.array(starts + row["part_offset"]), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def document_index(shards: DataFrame) -> DataFrame:
    """Per document of the shards, decoded: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``.

    Only one total per part meets in a single task, and there are as many
    parts as tasks that wrote the shards.
    """
    order = Window.orderBy("part")
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("part", (F.sum("total").over(order) - F.col("total")).alias("before"))
    return (map_arrow(shards, _index, INDEX_SCHEMA).join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: ``doc_id``, ``token`` and the position in
    the document, looked up in the bit-planes."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_bytes(row["payload"])
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
                ends = np.array(row["doc_ends"], np.int64)
                doc = np.searchsorted(ends, at, side="right")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
                     pa.array(np.full(len(at), token, np.int32)), pa.array(at - starts[doc])],
                    ["doc_id", "token", "position"])

    return map_arrow(shards, look_up, HIT_SCHEMA)
