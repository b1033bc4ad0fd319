"""Operators that compare documents: brute force over small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rectiflow.llm import mixing, neardup, queries, repeats, search, sketch, tokens

WORDS = [f"w{i}" for i in range(3_000)]


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(2)
    originals = [list(random.choice(WORDS, n)) for n in (80, 200, 400)]
    rows = []
    for words in originals:
        for changes in (0, 0, 1, 2, 3, 5, 8, 13, 20, 40):
            copy = list(words)
            for at in random.integers(0, len(copy), changes):
                copy[at] = "changed"
            rows.append(" ".join(copy))
    shared = " ".join(random.choice(WORDS, 60))
    rows += [" ".join(random.choice(WORDS, 70)) + " " + shared + " " + " ".join(random.choice(WORDS, 30)) for _ in range(5)]
    return [*rows, "", None, " \t", "one two", "one two", "ONE two", shared * 1 + " x" * 5_000]


def groups(sets, percent):
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            common = len(one & other)
            if common and 100 * common >= percent * (len(one) + len(other) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, size, percent):
    # Small blocks make clusters span several units of work.
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 4)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id LONG, text STRING, node INT, bands STRING")
    found = sorted(neardup.near_duplicates(docs, size, percent).collect())
    assert [r.component_id for r in found] == groups(sets, percent)
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert neardup.near_duplicates(nameless, size, percent).where("kept").count() == len(texts)


def test_sketches_merge_and_estimate():
    random = np.random.default_rng(4)
    pool = random.integers(0, 2 ** 63, 3_000, np.uint64)
    one, other = pool[:2_000], pool[500:]
    a, b = sketch.sketch(one, 4_096), sketch.sketch(other, 4_096)
    assert (sketch.merge(a, b) == sketch.sketch(pool, 4_096)).all()
    counts = [np.array([x]) for x in ((a > b).sum(), (a < b).sum(), (a == b).sum(), len(one), len(other))]
    assert abs(sketch.similarity(*counts)[0] - 0.5) < 0.04


def test_repeated_passages_match_all_windows(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])]
    words = {i: (t or "").lower().split() for i, t in enumerate(texts)}
    owners = {}
    for i, own in words.items():
        for s in range(len(own) - 49):
            owners.setdefault(tuple(own[s:s + 50]), set()).add(i)
    expected = {(i, w) for i, own in words.items() for s in range(len(own) - 49)
                if len(owners[tuple(own[s:s + 50])]) > 1 for w in range(s, s + 50)}
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {(r.doc_id, w) for r in found for w in range(r.start_word, r.end_word)} == expected
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0


def test_passages_repeated_many_times_are_found_whole(spark):
    # Made up for the test: runs of numbered words.
    shared, before, line = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("s", 60), ("b", 23), ("l", 27)))
    rows = [(i, " ".join([shared] * 40)) for i in (1, 2)]
    rows += [(i, f"{before} {line} x{i}") for i in (3, 5_000)]
    rows += [(i, " ".join([*(f"y{i}_{j}" for j in range(30)), line, f"z{i}"])) for i in range(100, 1_100)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {tuple(r) for r in found} == {(1, 0, 2_400, 2_400), (2, 0, 2_400, 2_400), (3, 0, 50, 50), (5_000, 0, 50, 50)}


def test_top_k_matches_all_scores(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(400, 20)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1_000, None), (1_050, [1.0, None]), (1_100, [float("nan")] * 20), (1_150, [1.0, 2.0]), (1_200, [3.0, 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = search.top_k(df, F.col("vec_id") % 50 == 0, block_rows=64).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    expected = {(1_150, 1, 1_200, 256 * 256 * 5), (1_200, 1, 1_150, 256 * 256 * 5)}
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected
    assert search.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_queries_of_many_tasks_share_blocks(spark):
    rows = [(i, [float(i), 1.0]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>").repartition(40)
    packed = [np.frombuffer(r.ids, np.int64) for r in search.query_blocks(df.where("vec_id % 5 = 0")).collect()]
    assert [sorted(ids) for ids in packed] == [list(range(0, 400, 5))]
    assert search.query_blocks(df, block_rows=100).count() <= 10


def test_apportionment_is_by_highest_quotients(spark):
    random = np.random.default_rng(8)
    for seats in (0, 7, 100, 1_234):
        claims = [float(c) for c in random.integers(1, 1_000, 12)] + [0.0, 50_000.0]
        won = [0] * len(claims)
        for _ in range(seats):
            won[max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
        df = spark.createDataFrame(list(enumerate(claims)), "name INT, claim DOUBLE")
        found = mixing.apportion(df, F.lit(seats), "claim", ["name"]).orderBy("name").collect()
        assert [r.quota for r in found] == won


def test_mix_meets_targets(spark):
    random = np.random.default_rng(9)
    rows = [(i, f"s{min(i % 40, 9)}", int(n)) for i, n in enumerate(random.integers(0, 900, 4_000))]
    rows += [(None, None, 500), (7, None, 400), (7, None, 400), (8, "tiny", 3), (9, "empty", 0)]
    rows += [(10_000 + n, f"t{n}", n) for n in (20, 33, 50, 77, 150, 200)]
    docs = spark.createDataFrame(rows, "doc_id LONG, source STRING, size LONG")
    mixed = mixing.mix(docs, shard_docs=256).cache()
    assert mixed.count() == len(rows) and mixed.where("taken > 2 * size OR taken < 0").count() == 0
    sources = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                          F.first("source_size").alias("size")).collect()
    assert abs(sum(s.target for s in sources) - 1.5 * sum(r[2] for r in rows)) < 1
    assert all(s.target <= 2 * s.size and abs(s.taken - s.target) <= 0.05 * s.target for s in sources)
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(docs, shard_docs=256).collect(), key=str)


def test_pipeline_stages_take_effect(spark, sf0001):
    folder = sf0001
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, folder).cache()
        assert kept.columns == columns and 0 < kept.count() <= before, name
    assert kept.count() < docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_keep_columns_of_any_name(spark, sf0001):
    names = ["score", "held_out", "lang_pred", "n_words", "hit_spans", "hit_items", "copy", "copies", "kept", "size"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(150)
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names]).cache()
    expected = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf0001).collect()
        assert kept and all(r == expected[r.doc_id] for r in kept)


def test_near_duplicate_stage_keeps_documents_without_an_id(spark):
    # made-up documents: 1 and 2 are copies, 5 stands for two different texts
    copied, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(1, copied), (2, copied), (None, copied), (3, None), (5, other), (5, copied)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.where("doc_id IS NULL OR doc_id != 2").collect()))


def test_cached_encoding_equals_the_tokenizer():
    """Random strings made up for the test, full of blanks, marks and letters
    that the tokenizer treats differently."""
    parts = ["a", "b", "É", " ", "\n", ".", ",", "1", "'s", "'", "_", "-", "\t", "  ", "中", "\x1f", " ", " word",
             "\r\n", "ª", "é", "<|endoftext|>"]
    draw = random.Random(5)
    encode, fresh = tokens.CachedEncoder(tokens.default_tokenizer()), Tokenizer.from_file(tokens.default_tokenizer())
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        expected = fresh.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == expected, repr(text)


def test_files_added_later_belong_to_the_table(spark, tmp_path):
    for name, ids in (("documents", (1, 2)), ("documents-1", (3,))):
        spark.createDataFrame([(i, "some text") for i in ids], "doc_id LONG, text STRING").write.parquet(
            f"{tmp_path}/{name}.parquet")
    assert {r.doc_id for r in queries.read(spark, str(tmp_path), "documents").collect()} == {1, 2, 3}
