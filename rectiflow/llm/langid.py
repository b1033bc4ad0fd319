"""Language identification with segmentation-marginalised unigram models.

A language is a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over every way to cut it into pieces, found by
a forward pass over its bytes; a text is the product of its words.  Piece
probabilities are learned by expectation-maximisation, whose expected counts
(forward-backward) are summed over the training rows by Spark.

Words are runs of letters in lower case, so digits, punctuation and markup say
nothing about the language.  Texts that are null or have no letter get ``und``
and a score of 0.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rectiflow.llm.text import map_arrow, slices

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
# Pieces that can lie in a word: it has a leading space and no capitals.
WORD_PIECE = re.compile(rb" ?[a-z\x80-\xFF]*")
# Longer words have probabilities too small for a float, and are rescaled every few bytes.
SAFE_BYTES = 32
RESCALED_BYTES = 8
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
# At most about so many labelled texts of each language train the model.
SAMPLE_DOCS = 2_000
ROUNDS = 2
SMOOTHING = 0.1
CACHE_WORDS = 500_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Pieces:
    """The vocabulary's pieces that can lie in a word, found by hash.

    The vocabulary has every single byte, so any word can be cut into pieces.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
        kept = sorted({p for p in pieces if p and WORD_PIECE.fullmatch(p)} | {bytes([b]) for b in range(256)})
        self.size, self.longest = len(kept), max(map(len, kept))
        hashes, lengths = np.zeros(len(kept), np.uint64), np.array([len(p) for p in kept])
        found = []
        for at in range(self.longest):
            live = np.flatnonzero(lengths > at)
            hashes[live] = extend(hashes[live], np.array([kept[i][at] for i in live], np.uint8))
            # Beginnings of pieces are held too, as no piece, to tell where none goes on.
            found.append((hashes[live], np.where(lengths[live] == at + 1, live, self.size)))
        hashes, numbers = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((numbers, hashes))
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.numbers = numbers[order][first]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, bool]:
        """The piece of each hash, ``size`` where there is none, and whether any
        piece begins like that."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.numbers[at], self.size), bool(known.any())


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of byte strings made one byte longer."""
    mixed = (hashes + following.astype(np.uint64) + np.uint64(1)) * HASH_STEP
    return mixed ^ (mixed >> np.uint64(29))


_pieces: dict[str, Pieces] = {}


def pieces_of(path: str) -> Pieces:
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case; none unless there is a letter."""
    words = WORD.findall(text.lower()) if text else []
    return words if any(c.isalpha() for w in words for c in w) else []


def word_bytes(word: str) -> bytes:
    """A word with its leading space."""
    return b" " + word.encode("utf-8", "surrogatepass")


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, byte matrix) of words of equal length."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), length)


def _occurrences(pieces: Pieces, matrix: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start, end, piece per row) for every substring, by ascending start."""
    length = matrix.shape[1]
    for start in range(length):
        hashes = np.zeros(len(matrix), np.uint64)
        for end in range(start + 1, min(length, start + pieces.longest) + 1):
            hashes = extend(hashes, matrix[:, end - 1])
            found, goes_on = pieces.find(hashes)
            if not goes_on:
                break
            if (found < pieces.size).any():
                yield start, end, found


def _summed(steps: Iterable[tuple[int, int, np.ndarray]], length: int, shape: tuple[int, ...], model: np.ndarray,
            longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Over all ways to get from byte 0 to each byte by ``steps`` (from, to, piece),
    the sum of their probabilities, and the logarithm of the factor it lacks."""
    sums = np.zeros((length + 1, *shape))
    sums[0] = 1
    factors = np.zeros((length + 1 if length > SAFE_BYTES else 1, *shape))
    factor, last, done = np.zeros(shape), -1, 0
    for start, end, found in steps:
        if length > SAFE_BYTES and start > last:
            if start >= done + RESCALED_BYTES:
                # What is already reached ahead gets one factor, and so do all later sums.
                ahead = slice(start, start + longest)
                top = sums[ahead].max(axis=0)
                top[top == 0] = 1
                sums[ahead] /= top
                factor, done = factor + np.log(top), start
            factors[start], last = factor, start
        sums[end] += sums[start] * model[found]
    factors[-1] = factor
    return sums, factors


def log_likelihoods(pieces: Pieces, words: list[bytes], model: np.ndarray) -> np.ndarray:
    """Log probability of each word (rows) under each language (columns).

    ``model`` has a row per piece and a last row of zeros.
    """
    result = np.zeros((len(words), model.shape[1]))
    for at, matrix in _by_length(words):
        sums, factors = _summed(_occurrences(pieces, matrix), matrix.shape[1], (len(at), model.shape[1]), model,
                                pieces.longest)
        result[at] = np.log(np.maximum(sums[-1], 1e-300)) + factors[-1]
    return result


def expected_counts(pieces: Pieces, words: list[bytes], weights: np.ndarray, model: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of weighted words.

    ``model`` holds one probability per piece and a last zero.
    """
    counts = np.zeros(pieces.size + 1)
    for at, matrix in _by_length(words):
        length = matrix.shape[1]
        uses = list(_occurrences(pieces, matrix))
        forward, ahead = _summed(uses, length, (len(at),), model, pieces.longest)
        # Backwards, a step leads from a piece's end to its start; those of one end must follow each other.
        back = sorted(((length - end, length - start, found) for start, end, found in uses), key=lambda step: step[:2])
        backward, behind = _summed(back, length, (len(at),), model, pieces.longest)
        whole = np.log(np.maximum(forward[length], 1e-300)) + ahead[-1]
        for start, end, found in uses:
            factor = np.exp(ahead[start % len(ahead)] + behind[(length - end) % len(behind)] - whole)
            used = forward[start] * backward[length - end] * model[found] * factor * weights[at]
            counts += np.bincount(found, used, pieces.size + 1)
    return counts[:-1]


def training_sample(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(lang, text) of about ``sample_docs`` texts per language, or all it has,
    chosen by a hash of the text."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    buckets = 1_000_000
    return (rows.join(F.broadcast(shares), "lang")
            .where(F.pmod(F.xxhash64("text"), F.lit(buckets)) < F.col("share") * buckets).select("lang", "text"))


def train(labelled: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS,
          rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from (lang, text) rows.

    What reaches the driver is one number per language and piece.
    """
    sample = training_sample(labelled, sample_docs).repartition(
        labelled.sparkSession.sparkContext.defaultParallelism).persist()
    size = pieces_of(vocabulary).size
    languages: list[str] = []
    model = np.zeros((size + 1, 0))
    for round_ in range(rounds):
        known, probabilities = list(languages), model

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = pieces_of(vocabulary)
            words: dict[str, Counter] = {}
            for batch in slices(batches):
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    words.setdefault(lang, Counter()).update(letter_words(text))
                    if len(words[lang]) > CACHE_WORDS:
                        yield counted(pieces, lang, words.pop(lang))
            for lang, seen in words.items():
                yield counted(pieces, lang, seen)

        def counted(pieces: Pieces, lang: str, seen: Counter) -> pa.RecordBatch:
            if lang in known:
                column = probabilities[:, known.index(lang)]
            else:
                column = np.append(np.full(pieces.size, 1 / pieces.size), 0)
            used = expected_counts(pieces, list(map(word_bytes, seen)), np.array(list(seen.values()), float), column)
            at = np.flatnonzero(used)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(used[at])],
                ["lang", "piece", "used"])

        rows = (map_arrow(sample, count, "lang STRING, piece INT, used DOUBLE")
                .groupBy("lang", "piece").agg(F.sum("used")).toArrow())
        found = np.array(rows.column(0).to_pylist(), dtype=object)
        languages = sorted(set(found))
        counts = np.zeros((size, len(languages)))
        column = {lang: i for i, lang in enumerate(languages)}
        counts[rows.column(1).to_numpy(), [column[x] for x in found]] = rows.column(2).to_numpy()
        counts += SMOOTHING
        model = np.vstack([counts / counts.sum(axis=0), np.zeros(len(languages))])
    sample.unpersist()
    return languages, model


class Scorer:
    """Scores texts, keeping the log probabilities of words it has seen."""

    def __init__(self, vocabulary: str, languages: list[str], model: np.ndarray):
        self.pieces, self.languages, self.model = pieces_of(vocabulary), languages, model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if not new:
            return
        scores = log_likelihoods(self.pieces, list(map(word_bytes, new)), self.model)
        start = len(self.known)
        self.known.update(zip(new, range(start, start + len(new)), strict=True))
        if len(self.scores) < len(self.known):
            grown = np.zeros((2 * len(self.known), len(self.languages)))
            grown[:start] = self.scores[:start]
            self.scores = grown
        self.scores[start:len(self.known)] = scores

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, its posterior probability) of each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        if len(self.known) > CACHE_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        words = [letter_words(t) for t in texts]
        self._learn(set().union(*words))
        result = []
        for own in words:
            if not own:
                result.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))].sum(axis=0)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            result.append((self.languages[best], float(odds[best] / odds.sum())))
        return result


def predict_language(docs: DataFrame, languages: list[str], model: np.ndarray, vocabulary: str,
                     text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (or replaced)."""
    result = (docs.drop("lang_pred", "score").withColumn("lang_pred", F.lit(None).cast("string"))
              .withColumn("score", F.lit(None).cast("double")))
    schema, names = result.schema, result.columns
    shared = docs.sparkSession.sparkContext.broadcast((languages, model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(vocabulary, *shared.value)
        for batch in slices(batches):
            found = scorer.predict(batch.column(names.index(text_column)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-2] + [pa.array([f[0] for f in found], pa.string()),
                                      pa.array([f[1] for f in found], pa.float64())], names)

    return map_arrow(result, predict, schema)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, which never train."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Train on the labelled rows of ``docs`` that aren't held out, and predict
    all rows: ``docs`` with ``held_out``, ``lang_pred`` and ``score``."""
    languages, model = train(docs.where(~held_out()), vocabulary, sample_docs)
    return predict_language(docs.withColumn("held_out", held_out()), languages, model, vocabulary)
