"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import math
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, embeddings, language, language_model, pieces, quality, queries, sharding, simhash, texts, toxicity, url_filter
from clickpulse.llm.components import connected_components

RNG = np.random.default_rng(1)
WORDS = [a + b for a in ("ba", "do", "ki", "mu", "re") for b in ("lan", "ters", "vo", "xi", "on", "st")]
DOCS = "doc_id long, text string, lang string, score double, fp string"  # the last two clash with results


def words(n):
    return " ".join(RNG.choice(WORDS, n))


BASE = words(300)
LONG = words(30_000)
TEXTS = [
    None, "", " \n\t", "one", BASE, BASE, BASE.replace("balan", "balan,", 1), BASE.upper(), LONG, "Ünïcode ▁ 日本 🎉  two  spaces ",
    *(words(60) for _ in range(30)), "!!! ... 123",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", 0.5, "z") for i, t in enumerate(TEXTS)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def groups(n, linked):
    """Smallest index that each of n items reaches."""
    label = list(range(n))
    for _ in range(n):
        new = [min([label[i], *(label[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == label:
            return label
        label = new


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)]
    edges = [*chain, *chain, *((100, i) for i in range(101, 130)), (7, 7), (None, 3), (500, 501)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 501: 500}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_near_duplicates_equal_brute_force(docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [int(np.int64(rows[i].fp).view(np.uint64)) for i in range(len(TEXTS))]
    assert [rows[i].component_id for i in range(len(TEXTS))] == groups(len(TEXTS), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert prints[0] == prints[1] == prints[2] == 0 and prints[4] == prints[7]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in rows.values()})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    own, other, lone = (" ".join(np.random.default_rng(k).choice(WORDS, 300)) for k in (11, 12, 13))
    bits = lambda text: (simhash.text_fingerprint(lone.encode()) ^ simhash.text_fingerprint(text.encode())).bit_count()
    near = next(text for text in (f"{lone} {w}" for w in WORDS) if 0 < bits(text) <= 4)
    rows = [(1, BASE), (5, own), (5, BASE), (6, other), (6, other), (None, BASE), (None, lone), (None, lone), (None, near), (7, LONG)]
    frame = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, fp string").repartition(3)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(frame).collect()]
    assert {(i, lone if t == near else t) for i, t in kept} == {(1, BASE), (5, own), (6, other), (None, lone), (7, LONG)} and len(kept) == 5


def test_every_plan_finds_all_close_fingerprints(spark):
    """Unequal thresholds, tiles and stars lose no link, whatever the plan."""
    centre = RNG.integers(0, 1 << 63, 12)
    near = [int(c) ^ sum(1 << int(b) for b in RNG.choice(63, k, replace=False)) for c in centre for k in (0, 1, 2, 3, 4, 5, 6)]
    frame = spark.createDataFrame([(v, i) for i, v in enumerate(near)], "fp long, rep long")
    expected = groups(len(near), lambda i, j: (near[i] ^ near[j]).bit_count() <= 4)
    bits = list(range(64))
    for plan in ([(bits[:32], 2), (bits[32:], 1)], [(bits[:21], 1), (bits[21:42], 1), (bits[42:], 0)], [(bits[k::5], 0) for k in range(5)]):
        links = {r.node: r.component for r in connected_components(simhash.close_pairs(frame, plan, 4)).collect()}
        assert [links.get(i, i) for i in range(len(near))] == expected
    for n in (10, 10**5, 10**10):
        plan = simhash.plan_parts(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4, 4)
        assert sum(t + 1 for _, t in plan) == 5


def test_encoding_equals_the_library_and_decodes_back(docs, no_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.token_ids == library.encode(text) and r.n_tokens == len(r.token_ids)
        assert r.text == text.replace("▁", " ")
    assert len(rows) == len(TEXTS) and pieces.encode_texts(no_docs, model).count() == 0


def test_leaks_equal_exact_containment(spark, docs, no_docs):
    items = [words(40) for _ in range(6)] + ["too short", None, ""]
    tokens = items[0].split()
    rows = [
        (0, LONG + " " + items[0].upper() + " " + LONG), (1, " ".join(tokens[:36])), (2, " ".join(tokens[:30])),
        (3, None), (4, ""), (5, items[3].replace(" ", ",\n")), (6, words(500)), (7, "too short"), (7, items[4]),
    ]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))

    def shingles(text):
        tokens = (text or "").lower().replace(",", " ").split()
        return set(zip(*(tokens[k:] for k in range(5))))

    expected = {(d, i) for d, t in rows for i, item in enumerate(items) if shingles(item) and len(shingles(t) & shingles(item)) >= 0.8 * len(shingles(item))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected >= {(0, 0), (1, 0), (5, 3), (7, 4)}
    assert decontamination.drop_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(TEXTS)
    assert decontamination.find_leaks(no_docs, spark.createDataFrame([(1, BASE)], "item_id long, text string")).count() == 0


def test_leaks_in_documents_without_id(spark):
    item, clean = LONG[:400], "none of the words of an item is in here"
    frame = spark.createDataFrame([(None, item), (None, clean), (1, clean), (2, item)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert sorted(r.doc_id or 0 for r in decontamination.find_leaks(frame, items).collect()) == [0, 2]
    assert sorted((r.doc_id or 0, r.text) for r in decontamination.drop_leaks(frame, items).collect()) == [(0, clean), (1, clean)]


def test_rows_with_a_repeated_id_are_judged_one_by_one(spark):
    item, clean = LONG[:400], "none of the words of an item is in here"
    half = len(item) // 2
    frame = spark.createDataFrame([(5, item), (5, clean), (6, item[:half]), (6, item[half:]), (7, item), (7, item)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.drop_leaks(frame, items).collect()) == sorted([(5, clean), (6, item[:half]), (6, item[half:])])
    assert sorted(r.doc_id for r in decontamination.find_leaks(frame, items).collect()) == [5, 7]


def test_shards_are_even_gapless_and_move_little(spark, docs, no_docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ü"), (F.col("id") % 97).cast("int")).alias("text"))
    path = tempfile.mkdtemp(prefix="slots-") + "/map"
    first = {r.doc_id: r for r in sharding.shard_documents(many, 10, path).collect()}
    grown = {r.doc_id: r for r in sharding.shard_documents(many, 11, path).collect()}
    for rows, n in ((first, 10), (grown, 11)):
        loads, places = Counter(), {}
        for r in rows.values():
            loads[r.shard] += r.size
            places.setdefault(r.shard, []).append(r.position)
        assert len(loads) == n and max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values()) / n
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert first[5].size == 26 and first[5].text_crc32 == zlib.crc32("üüüüü".encode()) and grown[5].map_version == 2
    moved = sum(first[i].size for i in first if first[i].shard != grown[i].shard)
    assert moved < 0.12 * sum(r.size for r in first.values())  # one part in eleven has to
    assert sharding.shard_documents(docs, 3, path + "2").count() == len(TEXTS)
    assert sharding.shard_documents(no_docs, 3, path + "3").count() == 0


def test_url_rules_and_aliases(spark):
    link = '<LINK href="{}" rel="canonical">'
    refresh = "<meta http-equiv='refresh' content='0; URL={}'>"
    pages = [
        (1, "http://Bad.example/x?utm_source=a#f", None, "block"), (2, "https://mirror.test/1", link.format("http://bad.example/x"), "block"),
        (3, "http://far.test/a/b", refresh.format("//mirror.test/1"), "block"), (4, "http://good.example/y", link.format("http://c.test/"), "allow"),
        (5, "http://c.test", refresh.format("http://bad.example/z"), "allow"), (6, None, None, "allow"), (7, "no address", "", "allow"),
        (8, "http://bad.example/z", "", "block"), (9, "http://sub.bad.example/open/1", "", "allow"), (1, "http://Bad.example/x?utm_source=a#f", None, "block"),
    ]
    rules = [("bad.example", "/", "block"), ("good.example", "/", "allow"), ("bad.example", "/open/", "allow")]
    frame = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").withColumn("verdict", F.lit("x"))
    found = sorted((r.page_id, r.verdict) for r in url_filter.judge_pages(frame, rules).collect())
    assert found == sorted((p[0], p[3]) for p in pages)
    row = url_filter.judge_pages(frame, rules).where("page_id = 9").first()
    assert (row.host, row.path, row.rule) == ("sub.bad.example", "/open/1", "bad.example/open/")
    assert url_filter.judge_pages(frame.limit(0), rules).count() == 0


def test_embedding_links_equal_brute_force(spark):
    centres = RNG.normal(size=(20, 40))
    vectors = [(c + RNG.normal(size=40) * s).tolist() for c in centres for s in (0, 0.05, 0.2, 0.24, 0.3, 0.5)]
    vectors += [vectors[0], vectors[0], [3 * x for x in vectors[1]], None, [], [0.0] * 40, [math.nan] * 40, [None] * 40, [math.inf] * 40]
    vectors += [[1.0, 2.0], [1.0, 2.01], vectors[0][:30], vectors[0] + [0.0]]  # other lengths
    rows = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    unit = [np.array(v) / np.linalg.norm(v) if v and all(x is not None and math.isfinite(x) for x in v) and any(v) else None for v in vectors]
    linked = lambda i, j: i != j and unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95
    n = len(vectors)
    assert [rows[i].n_links for i in range(n)] == [sum(linked(i, j) for j in range(n)) for i in range(n)]
    assert [rows[i].component_id for i in range(n)] == groups(n, linked)
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).first().kept


def test_text_probability(docs, no_docs, model):
    held_out = F.col("doc_id") % 5 == 0
    rows = {r.doc_id: r for r in language_model.score_probability(docs, held_out, model).collect()}
    cut = [(t or "").encode().lower().split() for t in TEXTS]
    counts = Counter(w for i, ws in enumerate(cut) if i % 5 for w in ws)
    ends = sum(i % 5 != 0 for i in range(len(cut)))
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for i, ws in enumerate(cut):
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in [*(counts[w] for w in ws), ends])
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(ws) + 1 and rows[i].train_tokens == total
        assert -math.inf < rows[i].score < 0
    assert language_model.score_probability(no_docs, held_out, model).count() == 0


def test_lattice_adds_up_all_segmentations():
    weights = {p: math.log(w) for p, w in {"▁": 0.1, "a": 0.2, "b": 0.1, "▁a": 0.2, "ab": 0.15, "▁ab": 0.05, "ba": 0.1}.items()}
    weights |= {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}

    def brute(word):
        return 1.0 if not word else sum(math.exp(weights[word[:n]]) * brute(word[n:]) for n in range(1, len(word) + 1) if word[:n] in weights)

    lattice = language_model.Lattice(weights)
    for word in ("▁a", "▁ab", "▁abab", "▁abba", "▁b"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(brute(word))
    assert lattice.log_probability("▁é") == pytest.approx(math.log(0.1) + 2 * math.log(1e-4))


# Made-up languages, junk and insults for the classifiers.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "nh", "que", "os"]}


def sentence(lang, n=80):
    return " ".join("".join(RNG.choice(SYLLABLES[lang], RNG.integers(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(docs, no_docs):
    samples = [(sentence(lang).encode()[:256], lang) for _ in range(60) for lang in SYLLABLES]
    fitted = language.train_language_model(samples)
    unseen = [(sentence(lang, 300).encode(), lang) for _ in range(20) for lang in SYLLABLES]
    assert np.mean([a == b for a, (_, b) in zip(fitted.predict([t for t, _ in unseen])[0], unseen)]) > 0.95
    rows = {r.doc_id: r for r in language.identify_languages(docs, fitted).collect()}
    assert all((rows[i].lang_pred == "und") == (i in (0, 1, 2, len(TEXTS) - 1)) and 0 <= rows[i].score <= 1 for i in rows)
    kept = language.keep_identified(docs, fitted, 0.0)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 4
    assert language.identify_languages(no_docs, fitted).count() == 0
    assert fitted.predict(["½ ² 12 _".encode(), "½ a".encode()])[0][0] == "und"
    assert language.train_language_model([]).predict([b"text"])[0] == ["und"]


def test_every_language_is_sampled(spark):
    lang = F.when(F.col("id") % 25_000 == 7, "rare").when(F.col("id") % 100 == 1, "some").otherwise("main")
    frame = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), lang.alias("lang"))
    assert Counter(lang for _, lang in language.sample_windows(frame, 2000)) == {"rare": 4, "some": 300, "main": 1696}
    assert set(lang for _, lang in language.sample_windows(frame, 3)) == {"rare", "some", "main"}
    assert language.sample_windows(frame.limit(0)) == []


def test_quality_of_unseen_texts(docs, no_docs):
    junk = lambda: " ".join(w + "$$$" for w in sentence("aa").split())
    fitted = quality.train_quality_model([(f().encode(), y) for _ in range(80) for f, y in ((lambda: sentence("aa"), 1), (junk, 0))])
    scores = fitted.scores([sentence("aa").encode() for _ in range(20)] + [junk().encode() for _ in range(20)])
    assert (scores[:20] >= 0.5).mean() > 0.9 and (scores[20:] < 0.5).mean() > 0.9
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, fitted).collect())
    assert quality.keep_good(docs, fitted, 0.0).count() == len(TEXTS) and quality.score_quality(no_docs, fitted).count() == 0


def test_toxic_spans_of_unseen_texts(docs, no_docs):
    insult = lambda: f"{sentence('aa', 20)} grobwort {sentence('aa', 20)} Grobworts, {sentence('aa', 9)}"
    fitted = toxicity.fit_to_texts([(f().encode(), y) for _ in range(60) for f, y in ((lambda: sentence("aa", 50), 0), (insult, 1))])
    text = insult().encode()
    scores, spans = fitted.score([text, sentence("aa", 200).encode(), None, b" "])
    assert scores[0] >= 0.5 > scores[1] and scores[2] == scores[3] == 0
    assert [text[s["start"] : s["end"]] for s in spans[0]] == [b"grobwort", b"Grobworts,"]
    assert toxicity.tag_toxic(docs, fitted).count() == len(TEXTS) and toxicity.tag_toxic(no_docs, fitted).count() == 0


def test_rare_toxic_labels_are_learned(spark):
    """Made-up texts, one in 3,000 with an insult; an even sample would have one of them or none."""
    rng = np.random.default_rng(4)
    text = lambda i: " ".join(rng.choice(WORDS, 12)) + (" grobwort" if i % 3000 == 0 else "")
    rows = [(i, text(i), int(i % 3000 == 0)) for i in range(30_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = texts.labelled_sample(frame, frame, "toxic", toxicity.SAMPLE_TEXTS, toxicity.LEAST_TEXTS)
    assert len(sample) <= toxicity.SAMPLE_TEXTS and sum(y for _, y in sample) == 10
    scores = queries.fit_toxicity(frame, frame).score([b"balan grobwort kivo", b"balan muvo kivo"])[0]
    assert scores[0] >= 0.5 > scores[1]


def test_marginals_equal_enumeration():
    odds, chain = RNG.normal(size=7), np.array([0.0, -1.0, 0.7])
    sizes, at = np.array([3, 0, 4]), 0
    found = toxicity.forward_backward(odds, sizes, chain)[0]
    for size in sizes:
        total, toxic = 0.0, np.zeros(size)
        for code in range(2**size):
            tags = np.array([code >> k & 1 for k in range(size)])
            weight = math.exp(tags @ odds[at : at + size] + sum(chain[1 + a] * b for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * tags
        assert found[at : at + size] == pytest.approx(toxic / total)
        at += size


def test_labelled_samples_are_bounded_and_skip_nulls(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))] + [(3, None), (None, 1)], "doc_id long, quality int")
    assert len(texts.labelled_sample(docs, labels, "quality", 10)) <= 10
    assert len(texts.labelled_sample(docs, labels, "quality", 1000)) == len(TEXTS) - 1
