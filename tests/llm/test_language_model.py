import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import language_model as lm

SCHEMA = "doc_id long, text string, lang string"
#: Made-up texts: two languages without a common word, some with marks, one text of no known language.
TEXTS = [
    ("The owl sees, the owl flies...", "en"), ("the mouse flies", "en"), ("The owl eats the mouse!!!!", "en"), ("an owl an owl", "en"),
    ("die eule sieht, die maus flieht.", "de"), ("die maus schläft", "de"), ("... ! die", None), (None, "en"), ("", None),
    ("the owl. the owl sleeps 日本", "en"), ("die eule, die katze?", None), ("...", "de"),
]
HELD_OUT = range(9, 12)


def split(word):
    """Stem and up to three marks behind it."""
    end = len(word)
    while end > 1 and len(word) - end < 3 and word[end - 1] in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
        end -= 1
    return word[:end], word[end:]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_scores_equal_a_plain_walk_over_the_tokens(spark, model):
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(TEXTS)], SCHEMA).repartition(3)
    held_out = F.col("doc_id") >= HELD_OUT[0]
    scores = {r.doc_id: r.score for r in lm.score_probability(docs, held_out, model, F.col("lang")).collect()}

    languages = [None, "en", "de"]
    cut = [(t or "").lower().split() + [""] for t, _ in TEXTS]  # the empty token ends a text
    per = {k: Counter(w for i, ws in enumerate(cut) if i not in HELD_OUT and TEXTS[i][1] == k for w in ws) for k in languages}
    every = sum(per.values(), Counter())
    forms, marks = (Counter(split(w)[part] for w in every if w) for part in (0, 1))
    words, tokens = len(every) - 1, every.total()
    coded = lm.code_texts(docs, held_out, F.col("lang"), languages[1:])
    weights, end = lm.piece_weights(lm.count_words(coded, 3), model)
    less = lambda n: max(n - lm.DISCOUNT, 0)

    def overall(word):
        if not word:
            return less(every[""]) / (tokens + 1)
        stem, behind = split(word)
        spelled = math.exp(lm.Lattice(weights).log_probability("▁" + stem) + end)
        of_stem = (less(forms[stem]) + (lm.DISCOUNT * len(forms) + 1) * spelled) / (words + 1)
        of_marks = (marks[behind] + 0.1) / (words + 0.1 * lm.MOST_MARKS)
        return (less(every[word]) + (lm.DISCOUNT * len(every) + 1) * of_stem * of_marks) / (tokens + 1)

    def chance(word, k):
        return (less(per[k][word]) + (lm.DISCOUNT * len(per[k]) + 1) * overall(word)) / (per[k].total() + 1)

    for i, ws in enumerate(cut):
        total = 0
        for k in languages:
            p, seen = (per[k][""] + 1) / (every[""] + 3), defaultdict(int)
            for at, w in enumerate(ws):
                p *= (seen[w] + lm.CORPUS_TOKENS * chance(w, k)) / (at + lm.CORPUS_TOKENS)
                seen[w] += 1
            total += p
        assert scores[i] == pytest.approx(math.log10(total), rel=1e-5)


def test_texts_of_a_learned_language_are_likelier_than_under_word_counts(spark, model):
    rng = random.Random(3)
    words = {k: ["".join(rng.choices(letters, k=5)) for _ in range(300)] for k, letters in (("a", "abcdefgh"), ("b", "mnopqrst"))}
    rows = [(i, " ".join(rng.choices(words["ab"[i % 2]], k=200)), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = lm.score_probability(docs, F.col("doc_id") >= 50, model, F.col("lang")).where("held_out").collect()
    assert len(found) == 10
    assert all(r.score > r.base_score + 0.2 * r.n_tokens for r in found)


def test_rows_without_ids_and_more_languages_than_are_told_apart(spark, model):
    rows = [(None if i % 3 else i, f"text {i} in l{i}", f"l{i}") for i in range(lm.MOST_LANGUAGES + 5)]
    found = lm.score_probability(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 2 == 0, model, F.col("lang")).collect()
    assert len(found) == len(rows) and all(-math.inf < r.score < 0 and r.held_out is not None for r in found)
