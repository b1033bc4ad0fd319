"""Operators on single texts: brute force, round trips and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import math
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest

from rectiflow.llm import decontaminate, langid, licenses, pages, pii, tokens
from rectiflow.llm.wavelet import WaveletMatrix

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, part INT, n_words INT"
LONG = "lorem ipsum dolor " * 20_000
ROWS = [(3, "one two three", "en", "a", 1, 1), (1, None, None, None, None, None), (2, "", "en", "a", 1, 1),
        (3, "one two three", "en", "a", 1, 1), (None, "no id, é 日本  \n x", None, "b", 1, 1), (9, LONG, "la", "b", 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_wavelet_matrix_matches_a_list():
    random = np.random.default_rng(3)
    for length, depth in ((0, 3), (1, 1), (511, 4), (513, 16), (5_000, 6)):
        ids = random.integers(0, 2 ** depth, length).astype(np.uint16)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, depth).to_bytes())
        assert (matrix.to_array() == ids).all()
        for token in {int(i) for i in ids[:20]} | {0, 2 ** depth}:
            at = np.flatnonzero(ids == token)
            assert matrix.rank(token) == len(at)
            assert [matrix.select(token, k) for k in range(len(at))] == at.tolist()
            assert matrix.rank(token, length // 2) == (at < length // 2).sum()
        assert [matrix.access(i) for i in range(min(length, 50))] == ids[:50].tolist()


def test_token_shards_round_trip(spark, docs, tmp_path):
    path = tokens.write_shards(docs, str(tmp_path / "shards"), tokens.default_tokenizer(), shard_tokens=10)
    shards = tokens.read_shards(spark, path)
    found = sorted(tokens.document_index(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3, 9]
    encoder = tokens.encoder(tokens.default_tokenizer()).tokenizer
    texts, start = {r[0]: r[1] or "" for r in ROWS}, 0
    for row in found:
        ids = [*encoder.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    ends = tokens.find_token(shards, 0).collect()
    assert len(ends) >= len(ROWS) and {r.doc_id for r in ends} == {None, 1, 2, 3, 9}
    assert tokens.document_index(tokens.shard_table(docs.limit(0), tokens.default_tokenizer())).count() == 0


def test_pieces_encode_like_whole_texts():
    encode = tokens.encoder(tokens.default_tokenizer())
    for text in ("a,b. c\nd", "a .b", "..", "x  y", " lead", "tail ", "don't\n\n\nstop ,", "1.5,2", "\x1f a", "²."):
        whole = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == whole


def test_contamination_matches_brute_force(spark):
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(list("abcd"), n)) for n in (0, 5, 300, 2_000)] + ["A,b;C d", None, "é a b"]
    items = [(1, " ".join(random.choice(list("abcd"), 10))), (2, texts[2][40:90]), (3, "a b c"), (4, None), (5, "!"),
             (None, "d d"), (2, texts[2][:30]), (11, texts[3][200:240])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    tests = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").lower())
    for size in (decontaminate.BLOCK_BYTES, 40):
        found = {r.doc_id: r for r in decontaminate.find_contamination(docs, tests, block_bytes=size).collect()}
        for i, text in enumerate(texts):
            own, hit, ids = words(text), set(), set()
            for item_id, item in items:
                item = words(item)
                length = min(10, len(item))
                for s in range(len(item) - length + 1 if length else 0):
                    for at in range(len(own) - length + 1):
                        if own[at:at + length] == item[s:s + length]:
                            hit |= set(range(at, at + length))
                            ids.add(str(item_id))
            assert {w for s in found[i].hit_spans for w in range(s.start, s.end)} == hit
            assert found[i].hit_items == sorted(ids - {"None"}) and found[i].n_words == len(own)
    assert decontaminate.contamination_report(docs, tests.limit(0)).where("contaminated").count() == 0


def test_languages_of_held_out_texts(spark):
    # Each made-up language has syllables of its own.
    random = np.random.default_rng(7)
    syllables = {"xx": ["ka", "to", "mi", "re"], "yy": ["sch", "ein", "ung", "ber"]}
    text = lambda lang: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 60)]
    odd = [(900, None, "xx", "s"), (901, "12 ²½ !", "yy", "s"), (902, "", None, "s"), (903, text("xx") * 500, None, "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id BIGINT, text STRING, lang STRING, score STRING")
    found = {r.doc_id: r for r in langid.identify_languages(docs, langid.default_vocabulary()).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and found[903].lang_pred == "xx"
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert langid.identify_languages(docs.limit(0), langid.default_vocabulary()).count() == 0


def test_forward_sums_all_segmentations():
    """Long pieces and words in several scripts, summed plainly with exact numbers."""
    pieces = langid.pieces_of(langid.default_vocabulary())
    model = np.append(np.random.default_rng(1).random(pieces.size) / 1_000, 0)
    with open(langid.default_vocabulary(), "rb") as lines:
        vocabulary = {base64.b64decode(line.split()[0]) for line in lines}
    longest = max((p for p in vocabulary if re.fullmatch(r" \w+", p.decode(errors="replace").lower())), key=len).lower()

    def number(piece: bytes) -> int:
        hashes = np.zeros(1, np.uint64)
        for byte in piece:
            hashes = langid.extend(hashes, np.array([byte], np.uint8))
        return int(pieces.find(hashes)[0][0])

    words = [b" the", b" there", b"x", longest, *[langid.word_bytes(word) for word in (
        "donaudampfschifffahrtsgesellschaft", "достопримечательностями", "語言模型訓練資料" * 9, "σιδηροδρομικώς", "ab" * 700)]]
    for word in words:
        sums, uses = [Fraction(1)], {}
        for end in range(1, len(word) + 1):
            sums.append(Fraction(0))
            for start in range(max(0, end - pieces.longest), end):
                if word[start:end] in vocabulary and (found := number(word[start:end])) < pieces.size:
                    sums[end] += sums[start] * Fraction(float(model[found]))
                    uses[found] = end - start
        exact = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert np.isclose(langid.log_likelihoods(pieces, [word, word], model[:, None])[1, 0], exact)
        counts = langid.expected_counts(pieces, [word], np.array([3.0]), model)
        # However a word is cut, its pieces cover each byte once.
        assert np.isclose(sum(counts[found] * size for found, size in uses.items()), 3 * len(word))


def test_base_spans_match_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda s: re.sub(r"\D", "", s)
    fits = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
            lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), lambda s: 9 <= len(digits(s)) <= 15]
    random = np.random.default_rng(11)
    texts = ["a@b.c@d.e", "@a.b@c.d", "x@y@z.w", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "+1 (202) 555-0188 "]
    texts += ["".join(random.choice(list("ab@..1234 +-(é"), 60)) for _ in range(3_000)]
    for text in texts:
        expected = [(k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text) if fits[k](m[0])]
        assert pii.base_spans(text) == expected, text


def test_personal_data_report(spark, docs):
    # Invented contact details.
    rows = [(i, f"call me at (202) 555-01{i:02d} or write to jo{i}@example.org") for i in range(20)]
    rows += [(50, None), (51, ""), (52, "1" * 200_000), (53, "see version 2.10.3.4")]
    found = {r.doc_id: r for r in pii.personal_data_report(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert all(found[i].n_email == 1 and "phone:" in found[i].spans and found[i].n_phone == 0 for i in range(20))
    assert found[50].spans == found[51].spans == found[52].spans == ""
    assert found[50].base_sha256 == hashlib.sha256(b"").hexdigest() and found[53].n_ip == 1
    assert pii.personal_data_report(docs.limit(0)).count() == 0


def test_licenses_are_found_wherever_they_stand(spark):
    filler = "alpha beta gamma delta epsilon "
    rows = [(i * 100 + at, filler * at + text + " " + filler * 3)
            for i, (_, text) in enumerate(licenses.NOTICES) for at in (0, 1, 7, 40)]
    rows += [(90_001, None), (90_002, ""), (90_003, filler * 2_000), (90_004, "the MIT License"), (None, rows[0][1])]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert {(i * 100 + at, name) for i, (name, _) in enumerate(licenses.NOTICES) for at in (0, 1, 7, 40)} <= found
    assert not {i for i, _ in found if i is not None and i > 90_000} and (None, licenses.NOTICES[0][0]) in found


def test_short_notices_are_found(spark):
    rows = [(1, "Some text.\nAll rights reserved.\nMore text."), (2, "// SPDX-License-Identifier: MIT"),
            (3, "All rights are reserved. SPDX identifier: MIT"), (4, "Free to copy"), (5, "Copyleft"),
            (6, "All rights reserved. Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    reserved = "LicenseRef-All-Rights-Reserved"
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {
        (1, reserved), (2, "MIT"), (6, reserved), (6, "MIT")}
    own = [("free", "free to copy"), ("left", "Copyleft"), ("none", "...")]
    assert {tuple(r) for r in licenses.find_licenses(docs, own).collect()} == {(4, "free", 1.0, 0, 0), (5, "left", 1.0, 0, 0)}


def test_main_text(spark):
    boiler = "<div>Part {} of every page</div>"
    article = "<article class=post><header><h1>T&amp;{0}</h1></header><p>First  <b>bold</b>\n{0}<p>Second<script>x='</p>'</script>" \
              "<div class='share'>Share</div><section id=comments><p>Me too</p></section></article>"
    rows = [(i, "http://a.example/x", "<nav>Menu</nav>" + boiler.format(1) + article.format(i)) for i in range(6)]
    rows += [(10 + i, "http://b.example/x", f"{boiler.format(2)}<p>Own text {i} is the longest here</p><footer>F</footer>")
             for i in range(6)]
    rows += [(20, None, None), (21, "", ""), (22, "x", "<p>a < b <!-- open"), (23, "x", "<div>" * 5_000 + "deep")]
    rows += [(30 + i, f"http://c.example/{i}", "<p>A copied text that is long</p><p>short</p>") for i in range(8)]
    found = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert all(found[i].text == f"T&{i}\nFirst bold {i}\nSecond" for i in range(6))
    assert all(found[10 + i].text == f"Own text {i} is the longest here" for i in range(6))
    assert [found[i].text for i in range(20, 24)] == ["", "", "a < b", "deep"]
    assert all(found[30 + i].text == "A copied text that is long\nshort" for i in range(8))
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_template_text_inside_articles_is_removed(spark):
    """Made-up pages, counted plainly: blocks with attributes go once half of the
    articles have them; plain ones stay, however many have them."""
    shown = {i: [name for name, count in (("often", 80), ("half", 40), ("seldom", 39)) if i < count] for i in range(80)}
    rows = [(i, "http://a.example/x", f"<article><p>The long text of article number {i}</p>"
             + "".join(f"<p>Plain {name}</p><p class=more>Marked {name}</p>" for name in names) + "</article>")
            for i, names in shown.items()]
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows + rows[:1]],
                                 "page_id LONG, url STRING, html STRING, host STRING, row INT")
    found = pages.main_text(docs).collect()
    assert len(found) == 81
    for r in found:
        blocks = [f"The long text of article number {r.page_id}"]
        for name in shown[r.page_id]:
            blocks += [f"Plain {name}"] + ([f"Marked {name}"] if name == "seldom" else [])
        assert r.text == "\n".join(blocks)
    assert pages.main_text(docs.limit(0)).count() == 0
