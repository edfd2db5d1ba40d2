"""Conversation repair, hard negatives and the backoff model against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import katz
from quarry.llm.conversation_repair import conversation_digests, repair_conversations
from quarry.llm.hard_negatives import field_bytes, mine_hard_negatives, pack_candidates, packed_scores

FOLLOWING = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Least (cost, letters) over all edits, by trying every one from every position."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda a: (a[0] is not None, a[0] or 0, a[1].encode(), a[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        content = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not content else "d" if (role, text) in seen else "." if content[-1] in ".!?" else "t")
        seen.add((role, text))

    @cache
    def best(i, last, added):
        ways = [(0, "", None)] if i == len(rows) and last in ("", "a") else []
        then = FOLLOWING[last]
        if added < 2:
            cost, letters, rest = best(i, then, added + 1)
            ways.append((cost + 3, "I" + letters, ((NAMES[then], ""), rest)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, rest = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + letters, rest))
            if faults[i] in ".t":
                extra = 3 * (faults[i] == "t")
                if role[:1] == then or (role[:1] == "s" and last == ""):
                    cost, letters, rest = best(i + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + letters, ((role, text), rest)))
                cost, letters, rest = best(i + 1, then, 0)
                ways.append((cost + extra + 3, "R" + letters, ((NAMES[then], text), rest)))
        return min(ways, key=lambda w: w[:2]) if ways else (math.inf, "~", None)

    for i in range(len(rows), -1, -1):  # from the end, so that calls do not nest deeply
        for last in FOLLOWING:
            best(i, last, 0)
    cost, letters, chain = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    lines = []
    while chain:
        lines.append(":".join(chain[0]))
        chain = chain[1]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, "bdt"), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_even_across_stretches(spark):
    rng = random.Random(5)
    talks = {i: [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
                  rng.choice(["Yes.", "No!", "so", " \n", "", None, "漢字。", f"{k}?"])) for k in range(rng.randrange(1, 9))] for i in range(150)}
    # Longer than two stretches, with a system turn far from the start.
    talks[900] = [(k, rng.choice(["user", "assistant"]), f"turn {k}{rng.choice('.!?x')}") for k in range(300)] + [(400, "system", "Late.")]
    talks[901] = [(k, "system", "") for k in range(260)]
    rows = [(c, t, r, x, "other") for c, talk in talks.items() for t, r, x in talk] + [(None, 1, "user", "No talk.", "")]
    repaired, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string"))
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"],
                          digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    assert got == {c: plain_repair(talk) for c, talk in talks.items()}


def test_no_conversations(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.isEmpty() and repaired.isEmpty() and conversation_digests(repaired).isEmpty()


@pytest.mark.parametrize("largest", [3, 200, 1 << 27])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(2)
    candidates, anchors = (rng.integers(-largest, largest, (n, 9), endpoint=True) for n in (50, 7))
    width = field_bytes(largest, 9)
    got = list(packed_scores(pack_candidates(candidates, largest, width), 50, anchors, largest, width))
    assert np.array_equal(got, anchors @ candidates.T)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 3), [float(x) for x in rng.choice([-0.5, 0.1, 0.25, 0.7], 4 if i % 5 else 3)], "x") for i in range(90)]
    odd = [(200, None, [1.0], ""), (201, 1, None, ""), (202, 1, [float("nan")], ""), (203, 1, [None, 1.0], ""), (204, 1, [float("inf")], ""), (None, 1, [1.0], "")]
    frame = spark.createDataFrame([*rows, rows[4], *odd], "vec_id long, label int, embedding array<double>, rank string")
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4).collect()))
    vectors = np.array([[math.floor(256 * x) for x in r[2] + [0.0] * (4 - len(r[2]))] for r in rows])
    expected = []
    for a in range(0, 90, 10):
        scores = (vectors @ vectors[a]).tolist()
        order = sorted(range(90), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:3]:
            near = [i for i in order if i % 3 != a % 3 and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:4]
            expected += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(near)]
    assert got == sorted(expected) and got
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).isEmpty()


def test_hard_negatives_are_paired_without_a_broadcast(spark):
    # Pairs of anchors and blocks grow with the square of the vectors, too fast for one process to hold them.
    frame = spark.range(40).selectExpr("id AS vec_id", "id % 2 AS label", "array(id / 40, 0.5D) AS embedding")
    assert "Broadcast" not in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()


def test_discounts():
    # Katz's formula by hand: r* = (r + 1) n(r + 1) / n(r), less what counts above the limit keep.
    n = [0, 1000, 400, 220, 140, 98, 70]
    top = 6 * n[6] / n[1]
    assert katz.discounts(n[1:])[1:] == pytest.approx([((r + 1) * n[r + 1] / n[r] / r - top) / (1 - top) for r in range(1, 6)])
    assert katz.discounts([0] * 6)[1:] == pytest.approx([(r - 0.5) / r for r in range(1, 6)])


def test_backoff_model_equals_a_plain_one_and_adds_up(spark):
    rng = random.Random(7)
    words = ["the", "Stone", "river", "é", "漢字", "keeps", "\x85", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(0, 40))) for _ in range(120)]
    texts += [None, "", " \t\n ", "never heard of it", "THE the " * 5000]
    rows = [(i, t, i % 4 != 0, "x") for i, t in enumerate(texts)] + [(None, "the river", False, ""), (1, texts[1], True, "")]
    got = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(3), F.col("learn"))

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = [[*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(lower)), "\n"] for r in rows]
    uses = Counter(w for r, ws in zip(rows, cut, strict=True) if r[2] for w in ws)
    pairs = Counter(p for r, ws in zip(rows, cut, strict=True) if r[2] for p in zip(["start", *ws], ws, strict=False))
    total, slots = sum(uses.values()), sum(uses.values()) + len(uses) + 1
    shares = katz.discounts([sum(c == r for c in pairs.values()) for r in range(1, 7)])
    freed, after = defaultdict(float), Counter()
    for (head, word), n in pairs.items():
        freed[head] += (1 - shares[n]) * n if n <= 5 else 0
        after[head] += uses[word] + 1

    def probability(head, word):
        alone, n = (uses[word] + 1) / slots, pairs[head, word]
        heads = uses["\n"] if head == "start" else uses[head]
        if not heads:
            return alone
        heads, left = (heads, freed[head]) if freed[head] else (heads + 1, 1)
        return (shares[n] if n <= 5 else 1) * n / heads if n else left / heads * alone / (1 - after[head] / slots)

    for head in ["start", *uses]:
        assert head == "\n" or sum(probability(head, w) for w in [*uses, "unheard"]) == pytest.approx(1)
    expected = [(r[0], len(ws), sum(w in uses for w in ws), total, sum(math.log10((uses[w] + 1) / slots) for w in ws),
                 sum(math.log10(probability(h, w)) for h, w in zip(["start", *ws], ws, strict=False))) for r, ws in zip(rows, cut, strict=True)]

    def order(r):
        return (r[0] is None, r[0] or 0)

    for a, b in zip(sorted(map(tuple, got.collect()), key=order), sorted(expected, key=order), strict=True):
        assert a == pytest.approx(b)
    assert katz.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).isEmpty()
