"""The training-data operators on small made-up documents, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.digest_index import PerfectHash, build_index, exact_duplicates, lookup, text_digests
from quarry.llm.language_id import build_models, count_grams, identify, learn_languages
from quarry.llm.ordinal_quality import BUCKETS, TextFeatures, fit_quality, grade_texts
from quarry.llm.page_text import extract_main_text, page_blocks
from quarry.llm.sequence_packing import pack_documents, packing_plan
from quarry.llm.simhash import near_duplicates, run_links
from quarry.llm.source_mixing import mix_sources
from quarry.llm.spotsigs import fingerprint, likeness, similar_documents, spot_signatures
from quarry.llm.token_store import EliasFano, read_token_store, write_token_store
from quarry.llm.tokens import TextEncoder
from quarry.llm.toxicity import ToxicityModel

SCHEMA = "doc_id long, text string, lang string, source string, part string, copies string, fingerprint string"
LONG = "the river and the stone keep a quiet record of every summer " * 3000


def rows():
    """Null, empty, blank and very long texts, copies, repeated rows, null ids, and columns named like the operators' own."""
    words = "the garden of an old house was full of light and the people who lived there spoke about it for years".split()
    texts = [None, "", " \n\t ", "!", "x", LONG, LONG, LONG + "end", "Ünïcode — 漢字 and é", "<|endoftext|> is text", "a\x00b  c \n d"]
    texts += [" ".join(words[i % 7:] + words[:i % 5]) + f" number{i // 3}" for i in range(60)]
    out = [(i, t, ["en", None][i % 2], [None, "b", "a", ""][i % 4], "p", "c", "f") for i, t in enumerate(texts)]
    return [*out, out[-1], out[-1], (None, "no id", "en", "a", "p", "c", "f"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for top in (1, 3, 1000, 1 << 40):
        values = np.sort(rng.integers(0, top, 700))
        packed = EliasFano(EliasFano.encode(values).packed)
        assert packed.values().tolist() == values.tolist()
        assert [packed.select(i) for i in (0, 255, 256, 699)] == values[[0, 255, 256, 699]].tolist()
    assert len(EliasFano.encode(np.array([], int)).values()) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_added_tokens_keep_their_ids(name):
    # Made-up texts with token names in them.
    texts = ["foo <|endoftext|> bar", "<|endoftext|>", "a<|endoftext|><|endoftext|> b  c ", "<|startoftext|>One two<|endoftext|>\n",
             "<|ENDOFTEXT|> <|endoftext| >", "no token", "", None]
    plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    got = [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_store_round_trip(spark, docs, nothing, tmp_dir):
    file = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    write_token_store(docs, f"{tmp_dir}/ids", file, end_id=1)
    got = sorted(read_token_store(spark, f"{tmp_dir}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows()), key=lambda i: (i is not None, i))
    texts = defaultdict(list)
    for r in rows():
        texts[r[0]].append(plain.encode(r[1] or "", add_special_tokens=False).ids + [1])
    at = 0
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids in texts[r["doc_id"]] and (r["start"], r["n_tokens"]) == (at, len(ids))
        at += len(ids)
    write_token_store(nothing, f"{tmp_dir}/none", file, end_id=1)
    assert read_token_store(spark, f"{tmp_dir}/none").count() == 0


def test_perfect_hash_has_no_gaps():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), "S32")
    assert sorted(PerfectHash(PerfectHash.build(digests).packed).slots(digests)) == list(range(5000))


def test_exact_duplicates(spark, docs, nothing):
    groups = defaultdict(list)
    for r in rows():
        groups[hashlib.sha256((r[1] or "").encode()).hexdigest()].append(r[0])
    keep = {h: max((i for i in ids if i is not None), default=None) for h, ids in groups.items()}
    want = sorted((str(i), str(keep[h]), len(ids), i == keep[h], h) for h, ids in groups.items() for i in ids)
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in exact_duplicates(docs).collect()) == want
    assert exact_duplicates(nothing).count() == 0


def test_the_largest_id_stays_across_a_history_and_new_texts(spark, docs):
    history = build_index(text_digests(docs.where("doc_id BETWEEN 3 AND 19")))
    new = spark.createDataFrame([(100, "x"), (1, "!"), (None, "!"), (101, "new"), (102, "new")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(new, history).collect()}
    assert got == {100: (100, 2, True), 1: (3, 3, False), None: (3, 3, False), 101: (102, 2, False), 102: (102, 2, True)}


def test_many_new_texts_meet_a_small_history_in_several_tasks(spark):
    texts = spark.range(400).selectExpr("id AS doc_id", "concat('made up text ', id % 200) AS text")
    index = build_index(text_digests(texts.where("doc_id < 50")))
    found = lookup(index, text_digests(texts), per_task=40)
    got = found.collect()
    assert sorted(r["keep_id"] for r in got) == list(range(50)) and {r["copies"] for r in got} == {1}
    # The small result would otherwise be read by a single task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = lookup(index, text_digests(texts), per_task=40).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 1


def test_mix_meets_its_targets(docs, nothing):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows())
    taken, largest, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        targets[r["source"]] = r["target"]
        assert r["target"] <= 2 * r["source_size"]
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in got)) < 1e-3
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in targets)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(nothing).count() == 0


def test_packing_puts_each_token_in_one_piece(docs, nothing):
    file = tokenizer_file("byte_bpe_50k.json")
    pieces, sequences, tokens = defaultdict(int), defaultdict(list), 0
    for p in pack_documents(docs, file, end_id=0).collect():
        pieces[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        tokens += p["length"]
    plain = Tokenizer.from_file(file)
    want = defaultdict(int)
    for r in rows():
        want[r[0]] += len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1
    assert pieces == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) == -(-tokens // 1024)
    assert pack_documents(nothing, file, end_id=0).count() == 0


def test_plan_deals_out_every_rest_once():
    rng = np.random.default_rng(2)
    histogram = {int(x): int(n) for x, n in zip(rng.choice(1023, 300, replace=False) + 1, rng.integers(1, 50, 300))}
    plan, sequences = packing_plan(histogram)
    for length, part in plan.sort_values("first").groupby("length"):
        assert part["first"].tolist() == [0, *part["end"].tolist()[:-1]] and part["end"].iloc[-1] == histogram[length]
    assert sequences <= sum(k * n for k, n in histogram.items()) / 1024 + 2


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, distance):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(docs, nothing):
    known = [r for r in rows() if r[0] is not None]
    codes = [simhash(r[1]) for r in known]
    group = components(codes, 2)
    want = sorted((r[0], f"{c:016x}", known[g][0]) for r, c, g in zip(known, codes, group, strict=True))
    assert sorted(tuple(r) for r in near_duplicates(docs.where("doc_id IS NOT NULL")).collect()) == want
    assert near_duplicates(docs).count() == len(rows())
    assert near_duplicates(nothing).count() == 0


def test_gray_index_links_like_brute_force():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64) << np.uint64(30))
    high, low = run_links(codes, 2)
    place = {c: i for i, c in enumerate(codes.tolist())}
    root = list(range(len(codes)))
    for a, b in zip(high.tolist(), low.tolist(), strict=True):
        assert (root[place[a]], root[place[b]]) != (root[place[b]], root[place[a]])
        old, new = root[place[a]], root[place[b]]
        root = [new if r == old else r for r in root]
    want = components(codes.tolist(), 2)
    assert len(set(zip(root, want, strict=True))) == len(set(root)) == len(set(want))


def test_spot_signatures(docs):
    sets = docs.select("doc_id", "text", spot_signatures(docs["text"]).alias("s"))
    got = sets.select("text", fingerprint(sets["s"]).alias("f"), likeness(sets["s"], sets["s"]).alias("same")).collect()
    by_text = defaultdict(set)
    for r in got:
        by_text[r["text"] or ""].add(r["f"])
        assert r["same"] == 1.0
    assert all(len(f) == 1 for f in by_text.values())
    assert by_text["x"] != by_text[LONG] and by_text["x"] != {""}


def test_similar_documents(spark, docs, nothing):
    # Made-up texts in families of edited copies, with a passage that all of them share.
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of", "and", "to"] * 40
    passage = list(rng.choice(vocabulary, 40))
    texts = []
    for _ in range(12):
        words = list(rng.choice(vocabulary, int(rng.integers(30, 300)))) + passage
        for _ in range(12):
            copy = words.copy()
            for at in rng.integers(0, len(copy), int(rng.integers(0, 9))):
                copy[at] = str(rng.choice(vocabulary))
            texts.append((len(texts), " ".join(copy)))
    made_up = spark.createDataFrame(texts, "doc_id long, text string")
    for table in (made_up, docs):
        known = table.where("doc_id IS NOT NULL").select("doc_id", spot_signatures(F.col("text")).alias("s")).orderBy("doc_id").collect()
        ids, sets = [r["doc_id"] for r in known], [set(r["s"]) for r in known]
        group = ids.copy()
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if (not a and not b or len(a & b) >= 0.8 * len(a | b) > 0) and group[i] != group[j]:
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        got = similar_documents(table).collect()
        assert sorted(tuple(r) for r in got if r["doc_id"] is not None) == sorted(zip(ids, group, strict=True))
        assert len(got) == table.count() and len(set(group)) < len(group)
    assert similar_documents(nothing).count() == 0


def test_texts_that_share_only_a_passage_stay_apart(spark):
    # Made-up texts: 300 with one passage in common, and every tenth of them once more with another last word.
    passage = " ".join(f"the shared{i} passage{i}" for i in range(12))
    texts = [f"{passage} " + " ".join(f"the own{i}x{k} word{i}x{k}" for k in range(12)) for i in range(300)]
    texts += [f"{text} and end{i}" for i, text in enumerate(texts[::10])]
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i if i < 300 else (i - 300) * 10 for i in range(330)}


def test_languages(spark, docs, nothing):
    known = spark.createDataFrame([("en", "the house and the garden with all the people"), ("de", "das haus und der garten mit allen leuten")], "lang string, text string")
    models = build_models(count_grams(known))
    new = spark.createDataFrame([(1, "THE people with the garden"), (2, "und das haus der leute"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(new, models).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and got[3][1] == 0 and 0.5 < got[1][1] <= 1
    assert identify(docs, models).count() == len(rows())
    assert {r["lang_pred"] for r in identify(docs, build_models(count_grams(nothing))).collect()} == {"und"}
    every_letter = models.word_costs(["a"])
    assert np.isfinite(every_letter).all()


def test_languages_with_letters_above_16_bits(spark):
    rare = "\U00020000\U00020001 \U00010000"
    known = spark.createDataFrame([("en", "the house and the garden"), ("zh", rare)], "lang string, text string")
    new = spark.createDataFrame([(1, "the garden"), (2, rare), (3, "a\U00030000b")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify(new, build_models(count_grams(known))).collect()}
    assert (got[1], got[2]) == ("en", "zh") and 3 in got


def test_every_known_document_teaches_its_language(spark):
    # Made-up texts: each document outside the held-out fold has a language of its own.
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5]
    known = spark.createDataFrame([(i, "abcdefghij"[i % 10] * 3, f"l{i}") for i in ids], "doc_id long, text string, lang string")
    assert learn_languages(known).languages == sorted(f"l{i}" for i in ids)


def graded(spark, n=400):
    """Made-up texts: grade 0 shouts, grade 1 insults, grade 2 does neither."""
    rng = np.random.default_rng(4)
    words = "river stone light garden people summer house road letter window".split()
    out = []
    for i in range(n):
        text = [words[k] for k in rng.integers(0, 10, 30)]
        if i % 3 == 0:
            text = [w.upper() + "!!" for w in text]
        elif i % 3 == 1:
            text[5:7] = ["you", "zlorp" + "abc"[i % 2]]
        out.append((i, " ".join(text), i % 3))
    return spark.createDataFrame(out, "doc_id long, text string, grade int")


def test_the_end_of_a_long_word_reaches_its_shape():
    start = "漢字、" * 40
    shapes = [TextFeatures()(start + end)[BUCKETS // 2 - 2:-2].argmax() for end in ("1", "字", "!!")]
    assert len(set(shapes)) == 3


def test_quality_grades(spark, docs, nothing):
    rated = graded(spark)
    got = grade_texts(rated, fit_quality(rated, rated, 3)).join(rated, "doc_id").collect()
    assert all(r["tails"][0] >= r["tails"][1] for r in got)
    means = [np.mean([r["expected_grade"] for r in got if r["grade"] == g]) for g in range(3)]
    assert means[0] < means[1] < means[2]
    assert grade_texts(docs, fit_quality(rated, rated, 3)).count() == len(rows())
    assert fit_quality(nothing, rated, 3) is None and grade_texts(docs, None).count() == len(rows())


def test_toxicity_learns_unknown_words(spark, docs, nothing):
    rated = graded(spark, 900)
    model = ToxicityModel(rated, rated.selectExpr("doc_id", "CAST(grade = 1 AS INT) AS toxic"))
    got = model.score(rated).join(rated, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["grade"] == 1) for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in model.score(docs).collect())
    unlabelled = ToxicityModel(nothing, rated.selectExpr("doc_id", "1 AS toxic").limit(0))
    assert {r["score"] for r in unlabelled.score(docs).collect()} == {0.0}


def test_page_text(spark):
    # Made-up pages in layouts that differ from one another.
    prose = ["The river kept a record of each summer, and people read it.", "Nobody in the house had opened that window for years &amp; years."]
    pages = [
        f"<html><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav><article><h1>River</h1><p>{prose[0]}</p><p>{prose[1]}<br>Next\n line</article><footer>(c) Example</footer>",
        f"<div class='cookie-banner'>We use cookies.</div><main><h1>River</h1><p>{prose[0]}</p><p>{prose[1]}</p></main><section id='comments'><p>I liked this.</p></section><script>var p='<p>x</p>'</script>",
        None, "", "<p"]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(
        [(i, f"u{i}", h) for i, h in enumerate(pages)], "page_id long, url string, html string")).collect()}
    tail = "Nobody in the house had opened that window for years & years."
    assert got[0] == f"River\n{prose[0]}\n{tail} Next line"
    assert got[1] == f"River\n{prose[0]}\n{tail}"
    assert got[2] == got[3] == ""
    assert [b.text for b in page_blocks("<p>a <b>b</b>c<p> d&nbsp;e")] == ["a bc", "d e"]
