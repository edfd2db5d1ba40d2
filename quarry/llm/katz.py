"""Probability of texts under a Katz backoff model of word pairs that is learned from the same collection.

The probability of a word after another one is its Good-Turing discounted share where the pair was
seen in training; else it is the word's own probability, scaled by the weight that makes all
probabilities after that word add up to 1.

Texts are read once, into blocks of numbered words. A block asks about each of its distinct words and
pairs once. The counts lie in tables that are cut by hash into parts: each part adds up what all blocks
report, keeps the totals and answers every block. Weights are worked out in the same way, by the word
that stands first. Words are known by 64-bit hashes. Nothing that grows with the collection
passes through the driver or one task, and a frequent word is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import stored

BLOCK_BYTES = 3 << 20
TOKENS_A_PART = 2_000_000
#: Counts up to this one are discounted; higher ones are reliable.
RELIABLE = 5
END, START = "\n", "\n\n"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, like bytes together so that they compress well."""
    planes = np.asarray(values).astype("<u8").view(np.uint8).reshape(-1, 8)
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + planes[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The values that ``packed`` took."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8").ravel().astype(np.int64)


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as packed differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(np.uint64), dtype=np.uint64)


def slices(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where the keys of each part lie among ascending ``keys``; every part covers an equal range of hashes."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    held, starts = np.unique(part, return_index=True)
    for p, a, b in zip(held.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
        yield p, slice(a, b)


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Share that remains of a count r, for r from 0 to ``RELIABLE``, by Good-Turing with Katz's correction.

    Where the counts of counts are too few or too uneven for that, half an occurrence is taken off.
    """
    n = [0, *counts_of_counts]
    shares = np.ones(RELIABLE + 1)
    top = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        shares[r] = share if 0 < share < 1 else (r - 0.5) / r
    return shares


class TextBlock:
    """Texts as numbered words, and the distinct words and pairs among them."""

    def __init__(self, tokens: np.ndarray, training: np.ndarray, codes: np.ndarray, words: np.ndarray):
        """``tokens``: per text, its end included; ``codes``: which of the hashed ``words`` each token is, the last but one being
        the end of a text and the last one its start."""
        self.words, self.codes = words, codes.astype(np.int32)
        self.text = np.repeat(np.arange(len(tokens), dtype=np.int32), tokens)
        both = np.concatenate([[0], codes[:-1]])
        both[np.cumsum(tokens) - tokens] = len(words) - 1
        both *= len(words)
        both += codes
        del codes
        order = np.argsort(both)
        both = both[order]
        new = np.concatenate([[True], both[1:] != both[:-1]])
        self.pair = np.empty(len(both), np.int32)
        self.pair[order] = np.cumsum(new, dtype=np.int32) - 1
        pairs = both[new]
        del both, order
        self.first, self.second = pairs // len(words), pairs % len(words)
        learned = training[self.text]
        uses = np.concatenate([np.bincount(self.codes[learned], minlength=len(words)),
                               np.bincount(self.pair[learned], minlength=len(pairs))])
        # Even keys are words, odd ones pairs.
        mixed = (words[self.first] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[self.second] >> np.uint64(29)) ^ (words[self.second] * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([words & ~np.uint64(1), (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys, self.uses = keys[self.order], uses[self.order]

    @classmethod
    def of(cls, row) -> TextBlock:
        return cls(np.array(row.tokens, np.int64), np.array(row.training, bool), unpacked(row.codes), np.frombuffer(row.words, "<u8"))

    def own(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Answers about all keys, for words and for pairs."""
        values = np.empty(len(answers), np.int64)
        values[self.order] = answers
        return values[:len(self.words)], values[len(self.words):]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``BLOCK_BYTES`` of text."""
    held: list[pa.RecordBatch] = []
    number = TaskContext.get().partitionId() << 33

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        texts = pc.fill_null(table["text"].cast(pa.large_string()), "").combine_chunks()
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words, text = split.flatten(), pc.list_parent_indices(split)
        real = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(real).dictionary_encode()
        counts = np.bincount(text.filter(real).to_numpy(), minlength=len(texts))
        names = [*coded.dictionary.cast(pa.large_binary()).to_pylist(), END.encode(), START.encode()]
        codes = np.full(len(coded) + len(texts), len(names) - 2, np.int64)
        inside = np.ones(len(codes), bool)
        inside[np.cumsum(counts + 1) - 1] = False
        codes[inside] = coded.indices.to_numpy()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), "<u8", len(names))
        return pa.RecordBatch.from_pydict({
            "block": [number], "doc_ids": [table["doc_id"].to_pylist()], "tokens": [(counts + 1).tolist()],
            "training": [table["training"].to_pylist()], "codes": [packed(codes)], "words": [hashes.tobytes()]})

    size = 0
    for batch in batches:
        for start in range(0, len(batch), 500):
            held.append(batch.slice(start, 500))
            size += pc.sum(pc.binary_length(held[-1]["text"])).as_py() or 0
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if sum(map(len, held)):
        yield block()


def _ask(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            block = TextBlock.of(row)
            yield pd.DataFrame([(p, row.block, packed_keys(block.keys[s]), packed(block.uses[s])) for p, s in slices(block.keys, parts)],
                               columns=["part", "block", "keys", "uses"])


def _merged(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all blocks, where each first stands, which of them each entry is, and the ends of the blocks."""
    keys = [unpacked_keys(k) for k in asked["keys"]]
    return *np.unique(np.concatenate(keys), return_index=True, return_inverse=True), np.cumsum([len(k) for k in keys])[:-1]


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    """Total uses of each key, doubled, plus 1 for the one block that speaks for it; and what the part holds."""
    asked = asked.sort_values("block")
    keys, first, which, ends = _merged(asked)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, which, np.concatenate([unpacked(u) for u in asked["uses"]]))
    answers = 2 * totals[which]
    answers[first] += 1
    pair = keys & np.uint64(1) == 1
    words = totals[~pair]
    held = [int((words > 0).sum()), int(words.sum()), *[int((totals[pair] == r).sum()) for r in range(1, RELIABLE + 2)]]
    return pd.DataFrame({"part": asked["part"], "block": asked["block"], "answers": [packed(a) for a in np.split(answers, ends)],
                         "held": [held] + [None] * (len(asked) - 1)})


def _score_seen(block: pd.DataFrame, answers: pd.DataFrame, known: int, total: int, shares: np.ndarray, parts: int) -> pd.DataFrame:
    """Scores as far as counts give them (one row without a part), and a row for each part that knows about first words.

    Open are tokens whose pair was never seen, and those after a word of which this block knows no
    discounted pair: they wait for what all blocks together know about the first word.
    """
    row = block.iloc[0]
    b = TextBlock.of(row)
    got = np.concatenate([unpacked(a) for a in answers.sort_values("part")["answers"]])
    words, pairs = b.own(got >> 1)
    speaks = b.own(got & 1)[1] == 1
    words[-1] = words[-2]
    base = np.log10((words + 1) / (total + known + 1))
    heads, seen = words[b.first], pairs > 0
    share = np.where(pairs <= RELIABLE, shares[np.minimum(pairs, RELIABLE)], 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        pair_score = np.where(seen, np.log10(share * pairs / heads), base[b.second])
    discounted = np.bincount(b.first[seen & (pairs <= RELIABLE)], minlength=len(words)) > 0
    is_open = (heads > 0) & (~seen | ~discounted[b.first])
    asked = np.bincount(b.first[is_open], minlength=len(words)) > 0

    texts = len(row["tokens"])
    open_tokens = np.flatnonzero(is_open[b.pair])

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(b.text, values, texts)

    hashes = np.argsort(b.words)
    place = np.cumsum(asked[hashes]) - 1
    at = np.empty(len(words), np.int64)
    at[hashes] = place
    open_pairs = b.pair[open_tokens]
    scored = pd.DataFrame({
        "block": [row["block"]], "doc_ids": [row["doc_ids"]], "tokens": [row["tokens"]], "known": [per_text(words[b.codes] > 0).astype(int)],
        "base": [per_text(base[b.codes])], "score": [per_text(pair_score[b.pair])], "open_text": [packed(b.text[open_tokens])],
        "open_word": [packed(2 * at[b.first[open_pairs]] + seen[open_pairs])], "heads": [packed(words[hashes][asked[hashes]])]})

    told = seen & speaks
    facts = [np.bincount(b.first[told], words[b.second[told]] + 1, len(words))]
    facts += [np.bincount(b.first[told & (pairs == r)], minlength=len(words)) for r in range(1, RELIABLE + 1)]
    facts = np.array(facts, np.int64)
    some = hashes[(facts[0] > 0)[hashes] | asked[hashes]]
    rows = [(row["block"], p, packed_keys(b.words[some[s]]), packed(asked[some[s]]), [packed(f) for f in facts[:, some[s]]])
            for p, s in slices(b.words[some], parts)]
    out = pd.concat([scored, pd.DataFrame(rows, columns=["block", "part", "keys", "asked", "facts"])]).astype(object)
    return out.where(out.notna(), None)


def _weigh(told: pd.DataFrame, shares: np.ndarray) -> pd.DataFrame:
    """Per asked first word: the uses taken off its pairs, and the summed uses (plus 1 each) of the words seen after it."""
    told = told.sort_values("block")
    keys, _, which, ends = _merged(told)
    facts = np.zeros((RELIABLE + 1, len(keys)), np.int64)
    for i in range(RELIABLE + 1):
        np.add.at(facts[i], which, np.concatenate([unpacked(f[i]) for f in told["facts"]]))
    freed = sum((1 - shares[r]) * r * facts[r] for r in range(1, RELIABLE + 1))
    wanted = [w[unpacked(a) == 1] for w, a in zip(np.split(which, ends), told["asked"], strict=True)]
    return pd.DataFrame({"part": told["part"], "block": told["block"], "freed": [freed[w].tobytes() for w in wanted],
                         "after": [packed(facts[0][w]) for w in wanted]})


def _close(scored: pd.DataFrame, answers: pd.DataFrame, known: int, total: int) -> pd.DataFrame:
    """Whole scores: open tokens gain the weight of the first word, or the share that a word without discounted pairs gives up."""
    row, answers = scored.iloc[0], answers.sort_values("part")
    score = np.array(row["score"])
    if len(answers):
        freed = np.concatenate([np.frombuffer(f) for f in answers["freed"]])
        after = np.concatenate([unpacked(a) for a in answers["after"]])
        heads, word = unpacked(row["heads"]), unpacked(row["open_word"])
        none = freed <= 0
        left = np.where(none, 1 / (heads + 1), freed / heads)
        weight = np.log10(left) - np.log10((total + known + 1 - after) / (total + known + 1))
        less = np.where(none, np.log10(heads / (heads + 1)), 0.0)
        score += np.bincount(unpacked(row["open_text"]), np.where(word & 1, less[word >> 1], weight[word >> 1]), len(score))
    return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), "n_tokens": row["tokens"], "n_known": row["known"],
                         "train_tokens": total, "base_score": row["base"], "score": score})


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each of ``docs`` (doc_id, text).

    The model learns from the rows where ``training`` holds. Tokens are words in lower case (A-Z only)
    between blanks, and one end for each text. ``score`` is the log10 probability of the whole text;
    ``base_score`` is that of its words alone, each counted once more than it was seen. ``n_known`` counts
    tokens seen in training, which has ``train_tokens`` of them. Null texts count as empty. Repeated rows
    and rows without an id are texts like all others; other columns are ignored. No rows give no result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    blocks = stored(texts.mapInArrow(_read, "block long, doc_ids array<long>, tokens array<long>, training array<boolean>, "
                                            "codes binary, words binary"), "text-blocks")
    tokens = blocks.agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tokens // TOKENS_A_PART))

    asked = blocks.select("block", "tokens", "training", "codes", "words").mapInPandas(
        lambda batches: _ask(batches, parts), "part long, block long, keys binary, uses binary")
    counts = stored(asked.groupBy("part").applyInPandas(_count, "part long, block long, answers binary, held array<long>"), "ngram-counts")
    held = counts.where("held IS NOT NULL").agg(*[F.sum(F.col("held")[i]) for i in range(RELIABLE + 3)]).first()
    known, total, *counts_of_counts = [n or 0 for n in held]
    shares = discounts(counts_of_counts)

    scored = stored(blocks.groupBy("block").cogroup(counts.drop("held").groupBy("block")).applyInPandas(
        lambda block, answers: _score_seen(block, answers, known, total, shares, parts),
        "block long, doc_ids array<long>, tokens array<long>, known array<long>, base array<double>, score array<double>, "
        "open_text binary, open_word binary, heads binary, part long, keys binary, asked binary, facts array<binary>"), "seen-pairs")
    weights = scored.where("part IS NOT NULL").select("part", "block", "keys", "asked", "facts").groupBy("part").applyInPandas(
        lambda told: _weigh(told, shares), "part long, block long, freed binary, after binary")
    rows = scored.where("part IS NULL").drop("part", "keys", "asked", "facts")
    return rows.groupBy("block").cogroup(weights.groupBy("block")).applyInPandas(
        lambda row, answers: _close(row, answers, known, total),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
