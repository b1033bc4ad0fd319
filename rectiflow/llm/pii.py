"""Personal data found by weak supervision.

Exact patterns give the base spans of four kinds: email, ip, card and phone.
Looser patterns add candidates, such as ``name [at] example [dot] org`` or a
phone number without its country code.  Labelers vote on every span for or
against it being personal data, or abstain:

* pattern: whether an exact pattern matched;
* gazetteer: known top-level domains, card issuers, reserved address ranges and
  calling codes;
* context: words before the span, such as "call" or "version";
* shape: how its parts are grouped.

Expectation-maximisation estimates how reliable each labeler is from how often
votes coincide over all documents, without any labels.  Its posteriors train a
logistic classifier of spans, which decides on the candidates; base spans always
stay.  Only counts of vote patterns, at most a few thousand, reach the driver.

Null and empty texts have no spans.  Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rectiflow.llm.text import map_arrow, slices
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "gazetteer", "context", "shape")
ROUNDS = 50

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits whose start was no match.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

SPELT_EMAIL = re.compile(r"\b[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}){1,4}", re.IGNORECASE)
LOCAL_PHONE = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){2,4}(?![\w-]|\.[0-9])")

TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "int", "mil", "info", "biz", "io", "ai", "app", "dev", "at", "au", "be",
               "br", "ca", "ch", "cn", "cz", "de", "dk", "es", "eu", "fi", "fr", "gr", "hu", "ie", "in", "it", "jp", "kr",
               "mx", "nl", "no", "nz", "pl", "pt", "ro", "ru", "se", "uk", "us", "za"}
CALLING_CODES = ("1", "20", "27", "3", "4", "5", "6", "7", "8", "9")
CARD_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|3[0689]|6(?:011|4|5)|35|62|50|5[6-9]|6")
RESERVED_IP = {0, 127, 255}
FOR = re.compile(r"\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|e-?mail|mail|write|card|visa|mastercard|amex|"
                 r"credit|payment|ip|address|from|login)\b", re.IGNORECASE)
AGAINST = re.compile(r"\b(?:version|release|isbn|issn|order|invoice|section|chapter|page|pages|figure|table|v)\b",
                     re.IGNORECASE)
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: a local part has none."""
    done = 0
    for found in DOMAIN.finditer(text):
        before = text[max(done, text.rfind("@", done, found.start()) + 1):found.start()]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        if length:
            yield found.start() - length, found.end()
            done = found.end()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of exact matches, in order."""
    spans = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for found in CARD.finditer(text):
            digits = digits_of(found[0]) if len(found[0]) >= 13 else ""
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *found.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return spans


def loose_spans(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Further candidates that overlap no base span."""
    found = [(0, *m.span()) for m in SPELT_EMAIL.finditer(text)] if re.search(r"[\[(] ?at ?[\])]", text, re.I) else []
    if DIGIT.search(text):
        found += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    taken = sorted((start, end) for _, start, end in base)
    for kind, start, end in found:
        if not any(a < end and start < b for a, b in taken):
            yield kind, start, end


def votes(text: str, kind: int, start: int, end: int, exact: bool) -> tuple[int, ...]:
    """Each labeler's vote: 0 abstains, 1 is for and 2 against."""
    span, digits = text[start:end], digits_of(text[start:end])
    before = text[max(0, start - CONTEXT_CHARS):start]
    if kind == 0:
        known = re.split(r"[^A-Za-z0-9-]+", span.lower().rstrip(")]"))[-1] in TOP_DOMAINS
        shaped = 1 if 6 <= len(span) <= 80 else 2
    elif kind == 1:
        parts = [int(p[-3:]) for p in span.split(".")]
        known, shaped = parts[0] not in RESERVED_IP and parts[0] < 224, 1 if max(parts) > 20 else 2
    elif kind == 2:
        known, shaped = bool(CARD_ISSUERS.match(digits)), 1 if len(digits) in (15, 16) else 0
    else:
        known = digits.startswith(CALLING_CODES) if span[0] == "+" else len(digits) in (10, 11)
        shaped = 1 if span[0] == "+" or re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else 2
    context = 2 if AGAINST.search(before) else 1 if FOR.search(before) else 0
    return 1 if exact else 0, 1 if known else 2, context, shaped


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all base and candidate spans of each text, with votes."""
    kind_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("base", pa.bool_()), ("votes", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                base = base_spans(text)
                spans = [(*s, True) for s in base] + [(*s, False) for s in loose_spans(text, base)]
                rows.append([{"kind": k, "start": a, "end": b, "base": exact,
                              "votes": sum(v * 3 ** i for i, v in enumerate(votes(text, k, a, b, exact)))}
                             for k, a, b, exact in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind_type)], ["doc_id", "spans"])

    return map_arrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), work,
                     "doc_id BIGINT, spans ARRAY<STRUCT<kind: INT, start: BIGINT, end: BIGINT, base: BOOLEAN, votes: INT>>")


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The chance that each vote pattern is personal data.

    ``patterns`` has a row of votes per pattern.  A labeler votes in its own way
    on either class, independently of the others; how, and how common the class
    is, comes from expectation-maximisation, started at the majority's view.
    """
    balance = (patterns == 1).sum(axis=1) - (patterns == 2).sum(axis=1)
    chance = np.where(balance > 0, 0.9, np.where(balance < 0, 0.1, 0.5))
    for _ in range(rounds):
        logs = []
        for weight in (counts * chance, counts * (1 - chance)):
            total = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in patterns.T:
                rates = np.bincount(column, weight, 3) + 1
                total = total + np.log(rates / rates.sum())[column]
            logs.append(total)
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def features(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    votes_seen = [patterns == v for v in (1, 2)]
    return np.hstack([kinds[:, None] == np.arange(len(KINDS)), *votes_seen]).astype(float)


def train_classifier(inputs: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    share = counts / max(1, counts.sum()) * len(counts)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (share * (guess - chance)) + 0.01 * weights
        curve = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def accepted_patterns(spans: DataFrame) -> list[int]:
    """Codes (votes and kind) of the spans that the classifier takes."""
    seen = (spans.select(F.inline("spans")).groupBy("kind", "votes").agg(F.count("*").alias("seen"))
            .orderBy("kind", "votes").collect())
    if not seen:
        return []
    kinds, codes, counts = (np.array([row[i] for row in seen]) for i in range(3))
    patterns = np.array([[code // 3 ** i % 3 for i in range(len(LABELERS))] for code in codes])
    inputs = features(kinds, patterns)
    weights = train_classifier(inputs, label_model(patterns, counts), counts)
    return [int(c * len(KINDS) + k) for c, k, x in zip(codes, kinds, inputs @ weights, strict=True) if x > 0]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans`` (kind, start, end, base) by
    kind and place: all base spans and the candidates that were accepted."""
    found = read_written(docs.sparkSession, find_spans(docs), run_dir(docs.sparkSession, "personal_data"))
    accepted = accepted_patterns(found)
    code = lambda s: s["votes"] * len(KINDS) + s["kind"]
    return found.withColumn("spans", F.filter("spans", lambda s: s["base"] | code(s).isin(accepted)))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: base spans by kind, a digest of them, and all spans."""
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return personal_data(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                                      joined(F.col("spans")).alias("spans"))
