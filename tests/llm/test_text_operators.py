"""Text-corpus operators against brute force on small invented rows, with
NULLs, empty texts, repeated rows, extra columns and empty tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard, language, language_model, packing, pii, repeats, toxicity, vector_topk, warc

SCHEMA = "doc_id long, text string, kind string, id string, row int"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts, near copies, a shared passage, a periodic text and odd rows."""
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(12)]
    near = [t.replace(t.split()[60], "changed", 1) for t in base[:4]]
    passage = words(rng, 90)
    shared = [f"{words(rng, 20)} {passage} {words(rng, 20)}" for _ in range(3)]
    return [*base, *near, *shared, base[0], "again and " * 120, "", None, "two words", "...", "é" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeats_equal_brute_force(docs, nothing, most):
    size = 100
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    places = Counter(t[i : i + size] for _, t in rows for i in range(len(t) - size + 1))
    expected = []
    for key, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if places[text[i : i + size]] > 1:
                gone[i : i + size] = True
        expected.append((key, bytes(b for b, g in zip(text, gone) if not g)))
    found = [(r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs, min_bytes=size, max_pieces=most).collect()]
    order = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert repeats.remove_repeats(nothing).count() == 0


def test_jaccard_classes_equal_brute_force(docs, nothing):
    rows = docs.collect()

    def grams(text):
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(r.text) for r in rows]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    for tile in (512, 2):
        found = jaccard.similarity_classes(docs, tile=tile).collect()
        assert Counter((r.id, r.n_links) for r in found) == Counter((r.doc_id, n) for r, n in zip(rows, links))
        group = {r.id: r.class_id for r in found}
        assert all(group[12 + i] == i for i in range(4)) and group[19] == 0 and group[7] == 7
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({*group.values()})
    assert jaccard.similarity_classes(nothing).count() == 0


def test_benchmark_passages(spark, docs, texts, nothing, monkeypatch):
    part = " ".join(texts[5].split()[10:30]).upper()
    items = spark.createDataFrame([(1, part), (2, "Two, words!"), (3, None), (4, "never seen anywhere"), (None, "no id here"), (1, part)],
                                  "item_id long, text string")
    for block in (decontaminate.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = {r.doc_id: r.passages for r in decontaminate.find_passages(docs, items).collect()}
        assert [tuple(s) for s in found[5].spans] == [(10, 30)] and found[5].items == ["1"] and found[5].n_words == 120
        assert found[23].n_words == 2 and found[23].items == ["2"] and found[22].n_words == 0
        assert found[None].spans and found[None].items == []
        assert sum(bool(p.spans) for p in found.values()) == 3
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert decontaminate.drop_contaminated(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()
    assert decontaminate.find_passages(nothing, items).count() == 0


def test_word_model_and_filter(docs, nothing):
    grams = np.random.default_rng(0).integers(1, 1 << 63, 5000).astype(np.uint64)
    counts = np.arange(5000) % 40 + 1
    held = language_model.CountFilter.of([language_model.filter_part(grams, counts)])
    level = held.levels(grams)
    assert (level >= np.frexp(counts.astype(float))[1]).all() and (level == np.frexp(counts.astype(float))[1]).mean() > 0.95
    assert (held.levels(grams + np.uint64(1)) > 0).mean() < 0.05
    train = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    split = lambda t: [*re.findall(r"[^ \t-\r]+", (t or "").lower()), None]
    rows = docs.collect()
    seen = Counter(w for r in rows if r.doc_id is None or r.doc_id % 3 for w in split(r.text))
    norm = sum(seen.values()) + len(seen) + 1
    for r in language_model.score_texts(docs, train).collect():
        tokens = split(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), sum(seen.values()))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / norm) for w in tokens))
        assert r.score <= 0
    assert language_model.score_texts(docs, F.lit(False)).first().n_known == 0
    assert language_model.score_texts(nothing, train).count() == 0


def test_scores_do_not_depend_on_the_number_of_blocks(docs):
    few, many = (sorted(r.score for r in language_model.score_texts(docs, F.lit(True), block_bytes=size).collect())
                 for size in (language_model.BLOCK_BYTES, 100))
    assert few == pytest.approx(many, rel=0.01)


def test_pairs_seen_once_count(spark):
    rng = random.Random(8)
    passage = words(rng, 200, 2000)  # shared by all, so that pairs are worth heeding
    rows = [(i, f"{words(rng, 200, 2000)} {passage}") for i in range(60)]
    once = rows[7][1].split()[50:90]
    mixed = rng.sample(once, len(once))
    df = spark.createDataFrame([*rows, (100, " ".join(once)), (101, " ".join(mixed))], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(df, F.col("doc_id") < 100).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 10


def test_mixture_weights_heed_all_training_texts(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 150, 300)) for i in range(40)]
    df = spark.createDataFrame([*rows, *[(100 + i, "copy of one text") for i in range(900)]], "doc_id long, text string")
    split = [[*t.split(), None] for (t,) in df.select("text").collect()]
    single, double = Counter(w for t in split for w in t), Counter(p for t in split for p in zip([None, *t], t))
    level = lambda n: int(n).bit_length()
    codes = Counter((level(single[a]) * language_model.LEVELS + level(double[a, b])) * language_model.LEVELS + level(single[b])
                    for t in split for a, b in zip([None, *t], t))
    model = language_model.PairModel(sum(single.values()), len(single), np.full(language_model.LEVELS, 0.3))
    model.fit_weights(np.array([*codes]), np.array([*codes.values()]))
    for r in language_model.score_texts(df, F.lit(True)).filter("doc_id < 40").collect():
        t = [*r.text.split(), None]
        of = [(level(single[a]) * language_model.LEVELS + level(double[a, b])) * language_model.LEVELS + level(single[b])
              for a, b in zip([None, *t], t)]
        assert r.score == pytest.approx(model(np.array(of)).sum(), rel=0.02)


def test_top_k_with_ties(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_topk.top_k(df, F.col("vec_id") % 50 == 0)
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = {(q, rank, i, s) for q in range(0, 300, 50) for rank, (s, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_language_and_toxicity_learn(spark, nothing):
    rng = random.Random(3)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(i, make("abcde" if i % 2 else "vwxyz", 30), "one" if i % 2 else "two") for i in range(120)]
    df = spark.createDataFrame([*rows, (500, None, "one"), (501, "12 34", None), (502, "", "two")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(df, F.col("doc_id") < 80).collect()}
    right = [found[i].language.lang == lang for i, _, lang in rows[80:]]
    assert np.mean(right) > 0.95 and all(found[i].language.lang == "und" for i in (500, 501, 502))
    unlabelled = nothing.withColumn("lang", F.lit(None).cast("string"))
    assert language.identify_languages(unlabelled, F.lit(True)).count() == 0
    # invented insults: "zonk" marks a text only beside "grelb"
    texts = [(i, f"{make('abcde', 20)} {'zonk' if i % 2 else ''} {'grelb' if i % 4 > 1 else ''}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert np.mean([(score[i] >= 0.3) == (i % 4 == 3) for i in range(400, 600)]) > 0.95 and 0 <= score[900] < 0.3
    assert 0 <= toxicity.score_toxicity(docs, labels.limit(0), F.lit(True)).first().toxicity <= 1


def test_archives_round_trip(spark, tmp_path):
    long = "line\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://www.b.org/x", long), (2, "https://a.b.org/#f", long), (3, None, "é"), (4, "http://b.org/x", None), (5, "http://b.org/x", "")]
    pages = spark.createDataFrame([(*r, f"2024-01-0{9 - r[0]}T00:00:00Z") for r in rows], "page_id long, url string, html string, captured_at string")
    warc.write_archives(pages, str(tmp_path / "out"))
    found = warc.read_archives(spark, str(tmp_path / "out"))
    read = {r.page_id: r for r in found.collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert read[page].payload_digest == hashlib.sha1(payload).hexdigest() and read[page].payload_bytes == len(payload)
        assert bytes(read[page].payload) == (b"" if page == 1 else payload)
    assert (read[1].record_type, read[1].refers_to, read[2].record_type) == ("revisit", 2, "response")
    order = [(r.url_key, r.captured_at, r.page_id) for r in warc.merge_index(found).collect()]
    assert order == sorted(order) and len(order) == 5
    runs = [sorted(random.Random(i).choices(range(99), k=i * 3)) for i in range(7)]
    assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_personal_data(spark, nothing):
    # invented addresses, numbers and credentials
    text = "Mail a.b@mail.example.com, 10.0.0.1 or 300.1.1.1, +1 (555) 555-0100, card 4111 1111 1111 1111, token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\" v4.0."
    found = pii.fixed_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in found] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111")]
    assert len(pii.candidates("1" * 200_000 + "@" * 1000)) <= 1001
    rows = [(i, text if i % 2 else "Under version 4.0. and 3. of 2024", 1) for i in range(40)] + [(90, None, 1), (91, "", 1)]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()}
    assert masked[1] == "Mail <email>, <ip> or 300.1.1.1, <phone>, card <card>, token = \"<secret>\" v4.0."
    assert masked[0] == rows[0][1] and masked[90] is None and masked[91] == ""
    assert pii.mask_personal_data(nothing).count() == 0


def test_packing_keeps_every_token(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    sizes = Counter((r.doc_id, len(Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids) + 1) for r in docs.collect())
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    assert sum(r.length for r in rows) == sum(n * c for (_, n), c in sizes.items())
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= len(packing.best_fit([r.length for r in rows], 256)) + 1
    assert packing.best_fit([5, 5, 3, 7, 10, 2], 10) == [[4], [3, 2], [0, 1], [5]]
    assert packing.pack_documents(nothing, path).count() == 0
