"""Rearranged documents: each rule stated plainly, and an exact way back."""

import hashlib
import re

from pyspark.sql import functions as F

from rectiflow.llm import infill

# Made up for the test.
TEXTS = ["", None, " ", "one", " one two  three\n", "ä 中文   é\x1fz\t\r\n", "holds <S> itself", "a <", "<P", "P> <M",
         "word " * 30_000, "x" * 100_000, "\n\n\n", "tab\tand\x0bvertical\x0c", "𝄞 four bytes 𝄞"]


def expected(doc_id, text, percent=50, suffix_first=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= percent:
        return text, "plain", len(units), None, None
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if order % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_rearranged_as_stated_and_restored(spark):
    rows = [(i, text, "own") for i, text in enumerate(TEXTS * 8)] * 2
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, output STRING")
    for percent in (50, 100):
        found = infill.rearrange(docs, percent=percent)
        found = found.withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect()
        assert len(found) == len(rows)
        texts = {i: text or "" for i, text, _ in rows}
        for r in found:
            assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id], percent)
            assert r.back == texts[r.doc_id]
            assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c")] * 2, "doc_id LONG, text STRING")
    assert len({tuple(r) for r in infill.rearrange(docs, percent=100).collect()}) == 1
    assert infill.rearrange(docs.limit(0)).count() == 0
