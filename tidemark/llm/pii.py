"""Find personal data in texts: fixed patterns, and credentials that no single
pattern catches, learned without labels.

Every word with a digit or an at sign is a candidate. Labelers vote on each,
for, against or not at all: patterns (key and hash shapes, the four fixed
kinds), gazetteers (key prefixes; version and licence terms) and the words
before it. Spark counts each combination of votes and features over the whole
corpus; expectation-maximisation on those counts estimates how reliable each
labeler is, and its posteriors train a logistic classifier on the features.
Spans that the classifier accepts are added to those of the fixed kinds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.text import slices
from tidemark.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "secret")
ACCEPT = 0.5
_SPANS = "array<struct<kind:int,start:int,end:int,votes:int,features:int>>"

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# the second branch steps over a run of digits that starts no match
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_REST = re.compile(r"[^\s\"'<>,;]*+")
_KEY_SHAPE = re.compile(r"[A-Z]{3,5}[0-9A-Z]{14,}|[0-9a-f]{16,}|[A-Za-z0-9_+/-]{24,}={0,2}")
# Prefixes that issuers give to access keys and tokens.
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk-", "sk_live_", "AIza", "eyJ")
# Words that announce a credential.
_SECRET_WORDS = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key|credential)\W*$")
# Words that announce a version, licence, date or amount.
_PLAIN_WORDS = re.compile(r"(?i)(?:version|license|licence|cc|by|by-nc|by-sa|by-nd|page|chapter|section|year|copyright|\(c\)|no\.)\W*$")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and _LOCAL_PART.match(text, start - 1, start).end() == start:
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all e-mail addresses, IP addresses, payment card
    and phone numbers, in code points; per kind leftmost and non-overlapping."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[1].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 14 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def _vote(word: str, before: str, fixed: bool) -> tuple[int, int]:
    """Votes in base 3 (0 none, 1 against, 2 for), and binary features."""
    digits = sum(map(str.isdigit, word))
    letters = sum(map(str.isalpha, word))
    value = word.rpartition("=")[2]
    shaped = letters > 0 and _KEY_SHAPE.fullmatch(value) is not None
    votes = (
        2 if fixed or shaped else 1 if len(word) < 8 or not letters else 0,
        2 if value.startswith(_KEY_PREFIXES) else 0,
        2 if _SECRET_WORDS.search(before) or _SECRET_WORDS.search(word[: len(word) - len(value)]) else 0,
        1 if _PLAIN_WORDS.search(before) else 0,
        2 if digits >= 2 and letters >= 3 and len(value) >= 16 else 1 if len(value) < 10 else 0,
    )
    features = (len(word) >= 8, len(value) >= 16, digits >= 3, digits >= 8, letters > 0,
                value.isupper() or value.islower(), "=" in word, votes[2] == 2, votes[3] == 1, fixed, votes[1] == 2)
    return sum(v * 3**i for i, v in enumerate(votes)), sum(int(f) << i for i, f in enumerate(features))


_LABELERS, _FEATURES, _HAS_LETTERS = 5, 11, 4


def candidates(text: str) -> list[dict]:
    """All fixed spans, and every other word with a digit or an at sign as a
    possible secret."""
    mark = _MARK.search(text)
    if mark is None and "@" not in text:
        return []
    fixed = fixed_spans(text)
    covered, next_fixed = 0, 0
    out = [{"kind": k, "start": a, "end": b, **dict(zip(("votes", "features"), _vote(text[a:b], text[max(0, a - 24) : a], True), strict=True))}
           for k, a, b in fixed]
    done = 0
    while mark:
        start = mark.start()
        while start > done and _REST.match(text, start - 1, start).end() == start:
            start -= 1
        end = done = _REST.match(text, mark.start()).end()
        while end > start and text[end - 1] in ".:!?)":
            end -= 1
        while next_fixed < len(fixed) and fixed[next_fixed][1] < end:
            covered = max(covered, fixed[next_fixed][2])
            next_fixed += 1
        if covered <= start < end:
            votes, features = _vote(text[start:end], text[max(0, start - 24) : start], False)
            out.append({"kind": 4, "start": start, "end": end, "votes": votes, "features": features})
        mark = _MARK.search(text, max(done, mark.end()))
    return sorted(out, key=lambda s: (s["start"], s["kind"]))


def with_candidates(docs: DataFrame, text_col: str, out: str, keep: list[str]) -> DataFrame:
    src = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("__text"))
    schema = T.StructType([*src.schema.fields[:-1], T.StructField(out, T._parse_datatype_string(_SPANS))])
    kind = to_arrow_schema(schema).field(out).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            found = [candidates(t) if t else [] for t in part.column("__text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, kind)], names=schema.names)

    return src.mapInArrow(run, schema)


def estimate_labels(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Posterior that each vote pattern marks personal data, by
    expectation-maximisation over the labelers' hit rates. ``votes`` holds one
    row per pattern and one column per labeler, as in ``_vote``."""
    belief = 0.5 + 0.45 * np.sign((votes == 2).sum(1) - (votes == 1).sum(1))
    for _ in range(steps):
        true, false = counts * belief, counts * (1 - belief)
        odds = np.log((true.sum() + 1) / (false.sum() + 1))
        logit = np.full(len(votes), odds)
        for column in votes.T:
            for value, direction in ((1, -1), (2, 1)):
                has = column == value
                hit = (true[has].sum() + 1) / (true.sum() + 3)
                miss = (false[has].sum() + 1) / (false.sum() + 3)
                # a labeler may be useless but not speak for the opposite
                logit[has] += direction * max(0.0, direction * np.log(hit / miss))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - belief).max() < 1e-6:
            break
        belief = new
    return belief


def fit_classifier(features: np.ndarray, counts: np.ndarray, belief: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic model on soft labels (Newton)."""
    x = np.column_stack([np.ones(len(features)), features]).astype(float)
    weight, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (share * (p - belief)) + 1e-4 * weight
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weight -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return weight


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                       out: str = "personal") -> DataFrame:
    """Add ``out``: all spans of personal data as structs ``kind`` (index into
    ``KINDS``), ``start``, ``end`` (code points, end exclusive), by start.

    Spans of the fixed kinds always stay; ``secret`` spans are those that the
    classifier trained on this table accepts; they hold a letter and never
    overlap fixed ones.
    NULL and empty texts have no spans. A table without candidates trains
    nothing and gets none.
    """
    found = cut_lineage(with_candidates(docs, text_col, out, [c for c in (keep or docs.columns) if c != out]))
    # votes and features take at most 3^5 * 2^11 values, whatever the corpus
    patterns = found.select(F.explode(out).alias("c")).groupBy("c.votes", "c.features").count().collect()
    accepted: list[int] = []
    if patterns:
        votes = np.array([[r["votes"] // 3**i % 3 for i in range(_LABELERS)] for r in patterns])
        bits = np.array([[r["features"] >> i & 1 for i in range(_FEATURES)] for r in patterns])
        counts = np.array([r["count"] for r in patterns], float)
        weight = fit_classifier(bits, counts, estimate_labels(votes, counts))
        chance = 1 / (1 + np.exp(-np.clip(weight[0] + bits @ weight[1:], -30, 30)))
        accepted = sorted({r["features"] for r, p in zip(patterns, chance, strict=True)
                           if p > ACCEPT and r["features"] >> _HAS_LETTERS & 1})
    keeps = lambda c: (c["kind"] < 4) | (c["features"].isin(accepted) if accepted else F.lit(False))
    return found.withColumn(out, F.transform(F.filter(out, keeps), lambda c: F.struct(c["kind"], c["start"], c["end"])))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in
    angle brackets; of overlapping spans the first is named. Texts without
    such spans, NULL ones included, stay as they are."""
    found = find_personal_data(docs, text_col, out="__personal")
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.col(text_col)
    cut = F.aggregate("__personal", state, lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                     F.element_at(names, s["kind"] + 1)).alias("text"))),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("__personal") > 0, cut).otherwise(text)).drop("__personal")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, keep=["doc_id"])
    count = lambda k: F.size(F.filter("personal", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(_listed(F.filter("personal", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        _listed(F.col("personal")).alias("spans"))
