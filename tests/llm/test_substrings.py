"""Passage removal against a plain search over all windows."""

import numpy as np
import pyarrow as pa
import pytest

from rectiflow.llm import fmindex, substrings, words


def expected(rows, window=13):
    """Rows with ids that count as one document where equal."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i:i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = {i + j for i in range(len(words) - window + 1) for j in range(window)
                if doc_id is not None and first[tuple(words[i:i + window])] < doc_id}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((doc_id, len(words), len(gone), kept.decode()))
    return result


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: few different words, so that short runs repeat by chance."""
    random = np.random.default_rng(12)

    def draw(n, kinds=30):
        return [f"W{i}" for i in random.integers(0, kinds, n)]

    shared = [draw(n) for n in (13, 14, 25, 60)]
    texts = []
    for i in range(300):
        parts = draw(random.integers(0, 40))
        for _ in range(random.integers(0, 3)):
            copy = list(shared[random.integers(0, 4)])
            if random.random() < 0.3:
                copy[random.integers(0, len(copy))] = "edited"
            parts += copy + draw(random.integers(0, 20))
        texts.append(" ".join(parts))
    texts += ["", None, " \n", "same " * 40, "same " * 200, "Same " * 13, texts[5], texts[5], " ".join(draw(20_000, 9))]
    rows = [(int(i) * 7 - 500, text) for i, text in zip(random.permutation(len(texts)), texts, strict=True)]
    return [*rows, (None, texts[5]), (None, texts[7]), rows[3], (rows[4][0], texts[9])]


@pytest.mark.parametrize("frequent_least, shard_words", [(10 ** 6, 1 << 21), (3, 200)])
def test_removal_matches_all_windows(spark, rows, monkeypatch, frequent_least, shard_words):
    # The second time, many leads count as frequent and shards are small.
    monkeypatch.setattr(substrings, "SAMPLED", 1)
    monkeypatch.setattr(substrings, "FREQUENT_LEAST", frequent_least)
    monkeypatch.setattr(substrings, "SHARD_WORDS", shard_words)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id LONG, text STRING, shared STRING, lost INT")
    found = [tuple(r) for r in substrings.remove_repeats(docs.repartition(5)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected(rows)))


def test_no_documents(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0


def test_hashed_words_match_split():
    """Made-up texts; words and texts longer than a chunk among them."""
    texts = [b"", None, b"a", b"b c", b" \t\n", b"a\x0b\x0cb ", b"c", b"x" * 300_000 + b" a", b"ab " * 100_000, b"ba", "é\x1f中\x00".encode()]
    by_word, whole = {}, pa.array([b"cut off", *texts])
    for column in (whole.slice(1), whole.slice(3, 5)):
        found = words.hashed_words(column)
        split = [(t or b"").split() for t in column.to_pylist()]
        assert np.diff(found.texts).tolist() == [len(own) for own in split]
        for word, value in zip([w for own in split for w in own], found.hashes.tolist(), strict=True):
            assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_index_counts_patterns():
    random = np.random.default_rng(3)
    text = np.append(random.integers(1, 5, 500), 0)
    index = fmindex.FMIndex(text, 8)
    for _ in range(200):
        pattern = random.integers(1, 5, random.integers(1, 9))
        low, high = np.array([0]), np.array([index.size])
        for code in pattern[::-1]:
            low, high = (index.step(np.array([code]), bound) for bound in (low, high))
        places = [i for i in range(500) if (text[i:i + len(pattern)] == pattern[:len(text) - i]).all() and i + len(pattern) <= 500]
        assert sorted(index.places[low[0]:high[0]].tolist()) == places
