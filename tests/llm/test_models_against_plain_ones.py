"""The language models, the block labeller and the pipeline's mix against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import resource
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm.language_id import ALPHABET, DISCOUNT, build_models, count_grams, frequent_grams, identify
from quarry.llm.page_text import INPUT, BlockFeatures, BlockLabeller, extract_main_text, page_blocks

TEXTS = [("en", "the house and the garden with all the people"), ("en", "the theatre then"), ("de", "das haus und der garten"), ("zh", "漢字 漢")]


def plain_cost(texts, word):
    """Interpolated Kneser-Ney, straight from its definition."""
    counts = [None, *(Counter() for _ in range(4))]
    for text in texts:
        for w in text.split():
            letters = "\0\0\0" + w + " "
            counts[4].update(letters[i:i + 4] for i in range(len(w) + 1))
    for n in (3, 2, 1):
        counts[n].update(g[1:] for g in counts[n + 1])
    after = [None, *(defaultdict(Counter) for _ in range(4))]
    for n in range(1, 5):
        for gram, uses in counts[n].items():
            after[n][gram[:-1]][gram[-1]] += uses

    def chance(context, letter):
        here, lower = after[len(context) + 1][context], chance(context[1:], letter) if context else 1 / ALPHABET
        total = sum(here.values())
        return (max(here[letter] - DISCOUNT, 0) + DISCOUNT * len(here) * lower) / total if total else lower

    letters = "\0\0\0" + word + " "
    return -sum(math.log(chance(letters[i:i + 3], letters[i + 3])) for i in range(len(word) + 1))


def test_language_models_equal_plain_ones(spark):
    models = build_models(count_grams(spark.createDataFrame(TEXTS, "lang string, text string")))
    words = ["the", "garten", "people", "xyz", "漢", "house"]
    expected = [[plain_cost([t for lang, t in TEXTS if lang == language], w) for language in models.languages] for w in words]
    assert models.word_costs(words) == pytest.approx(np.array(expected))
    for keeps, passes in models.tables:
        assert keeps.values.max() < 1 and 0 < passes.values.min() and passes.values.max() <= 1


def test_rare_grams_go_first(spark):
    rows = [("a", i, n) for i, n in enumerate([9, 7, 7, 5, 1, 1, 1])] + [("b", 0, 1)]
    grams = spark.createDataFrame(rows, "lang string, gram long, n long")
    assert sorted(r["n"] for r in frequent_grams(grams, 12).collect()) == [1, 5, 7, 7, 9]
    assert frequent_grams(grams, 100).count() == 8


def test_signs_are_no_letters(spark):
    models = build_models(count_grams(spark.createDataFrame(TEXTS, "lang string, text string")))
    signs = spark.createDataFrame([(i, t) for i, t in enumerate(["½", "²", "①", "Ⅷ", "½ the½house"])], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify(signs, models).orderBy("doc_id").collect()] == ["und"] * 4 + ["en"]


def test_labeller_gradients_equal_numeric_ones():
    rng = np.random.default_rng(1)
    model = BlockLabeller.fresh(rng)
    model.weights["out"] = rng.normal(0, 0.3, model.weights["out"].shape)
    x, real = rng.random((3, 5, INPUT)), np.array([[1] * 5, [1] * 3 + [0] * 2, [1] + [0] * 4], bool)
    truth = rng.integers(0, 2, real.shape)

    def loss():
        chance = model.forward(x, real)[0]
        return -np.where(real, np.where(truth == 1, np.log(chance), np.log(1 - chance)), 0).sum() / real.sum()

    for name, slopes in model.gradients(x, real, truth).items():
        for at in [tuple(rng.integers(0, n) for n in slopes.shape) for _ in range(4)]:
            was, values = model.weights[name][at], []
            for step in (1e-5, -1e-5):
                model.weights[name][at] = was + step
                values.append(loss())
            model.weights[name][at] = was
            assert slopes[at] == pytest.approx((values[0] - values[1]) / 2e-5, abs=1e-7)
    pages = [x[0], x[1, :3], x[2, :1]]
    for got, expected, n in zip(model.probabilities(pages), model.forward(x, real)[0], (5, 3, 1), strict=True):
        assert got == pytest.approx(expected[:n], abs=1e-5)


def test_pages_with_very_many_blocks_or_tags_stay_small():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    model = BlockLabeller.fresh(np.random.default_rng(1))
    for html in ("<p>x" * 100_000, "<div class=a>x" * 20_000 + "</b></section>" * 20_000):
        blocks = page_blocks(html)
        assert len(model.probabilities([BlockFeatures()(blocks), BlockFeatures()(blocks[:3])])[0]) == len(blocks)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000


def test_odd_pages(spark):
    assert [b.text for b in page_blocks("<template>a<template>b</template>c</template>d")] == ["d"]
    pages = spark.createDataFrame([(1, "u", "<p>One two.", "x"), (1, "u", "<p>One two.", "x"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    got = extract_main_text(pages, BlockLabeller.fresh(np.random.default_rng(1))).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in got) == [(0, "", 0), (1, "One two.", 8), (1, "One two.", 8)]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_mix_of_repeated_ids(spark):
    docs = spark.createDataFrame([(1, f"text {i} of three", "a") for i in range(3)] + [(2, "b c", "b"), (3, None, None)],
                                 "doc_id long, text string, source string")
    from quarry.llm.source_mixing import mix_sources

    wanted = Counter()
    for r in mix_sources(docs).collect():
        wanted[r["doc_id"]] += r["copies"]
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +wanted
