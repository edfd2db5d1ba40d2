"""Language identification with interpolated Kneser-Ney character models, one per language.

A model predicts each letter of a word from the three before it. Its tables are sorted arrays of
letter groups, each packed into one 64-bit number, so no two groups are ever mixed up. All models together
know at most ``MOST_GRAMS`` groups, the most frequent ones of each language. The
language with the lowest cross-entropy per letter wins. A text that fits the best language worse
than nearly all documents of known language do is marked as rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ordinal_quality import sampled
from quarry.llm.work import HELD_OUT_FOLDS, held_out, stored

ORDER = 4
MOST_GRAMS = 4_000_000
DISCOUNT = 0.75
ALPHABET = 1 << 16
#: Surrogates and private characters.
NO_LETTERS = range(0xD800, 0xF900)
CALIBRATION_ROWS = 3_000
ACCEPTED = 0.995
CACHED = 400_000
#: Also finds fractions and circled digits, which are no letters.
LETTERS = re.compile(r"[^\W\d_]+")


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of ``ORDER`` letters of the words, 16 bits a letter, and the word each belongs to.

    Zeros stand before the first letter, and a blank closes the word. Letters above 16 bits share the codes
    ``NO_LETTERS``, which no other letter has.
    """
    spaced = ("\0" * (ORDER - 1)).join(["", *(w + " " for w in words)])
    letters = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letters = np.where(letters < ALPHABET, letters, NO_LETTERS.start + letters % len(NO_LETTERS))
    grams = np.zeros(max(0, len(letters) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        grams = (grams << np.uint64(16)) | letters[i:len(grams) + i]
    real = letters[ORDER - 1:] != 0
    return grams[real].view(np.int64), np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])


def _letter_runs(text: str | None) -> list[str]:
    runs = LETTERS.findall((text or "").lower().replace("\0", " "))
    if not runs or "".join(runs).isalpha():
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language uses each gram, over all of ``docs`` (lang, text): lang, gram, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                words: Counter[str] = Counter()
                for text in rows["text"]:
                    words.update(_letter_runs(text))
                grams, word = _grams(list(words))
                distinct, at = np.unique(grams, return_inverse=True)
                uses = np.fromiter(words.values(), np.int64, len(words))[word]
                yield pd.DataFrame({"lang": lang, "gram": distinct, "n": np.bincount(at, uses, len(distinct)).astype(np.int64)})

    partial = docs.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class GramTable:
    """A value for some languages of each of the ascending ``grams``; the languages of gram i start at ``starts[i]``."""

    grams: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame, value: str, languages: list[str]) -> GramTable:
        rows = rows.sort_values("gram")
        grams, starts = np.unique(rows["gram"].to_numpy(np.int64), return_index=True)
        place = pd.Categorical(rows["lang"], languages).codes.astype(np.int32)
        return cls(grams, np.append(starts, len(rows)), place, rows[value].to_numpy(float))

    def find(self, wanted: np.ndarray, languages: int, missing: float) -> np.ndarray:
        """The value of each wanted gram in each language."""
        out = np.full((len(wanted), languages), float(missing))
        at = np.minimum(np.searchsorted(self.grams, wanted), len(self.grams) - 1)
        known = np.flatnonzero(self.grams[at] == wanted)
        first, counts = self.starts[at[known]], np.diff(self.starts)[at[known]]
        entry = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        out[np.repeat(known, counts), self.languages[entry]] = self.values[entry]
        return out


@dataclass(frozen=True)
class LanguageModels:
    """For each gram length: what each gram keeps for its last letter, and what its context passes on to shorter grams."""

    languages: list[str]
    tables: list[tuple[GramTable, GramTable]]
    limit: float = np.inf

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Nats that each language needs for each word, its end included."""
        grams, word = _grams(words)
        n = len(self.languages)
        chance = np.full((len(grams), n), 1 / ALPHABET)
        for length, (keeps, passes) in enumerate(self.tables, 1):
            gram = grams & ((1 << 16 * length) - 1) if length < ORDER else grams
            context = (grams >> 16) & ((1 << 16 * (length - 1)) - 1)
            chance = keeps.find(gram, n, 0) + passes.find(context, n, 1) * chance
        cost = -np.log(chance)
        return np.column_stack([np.bincount(word, cost[:, k], len(words)) for k in range(n)])


def frequent_grams(grams: DataFrame, most: int = MOST_GRAMS) -> DataFrame:
    """The most frequent ``grams`` of each language; each may have an equal share of ``most``. Equal counts stay or go together."""
    share = most // max(1, grams.select("lang").distinct().count())
    falling = Window.partitionBy("lang").orderBy(F.col("n").desc())
    least = grams.groupBy("lang", "n").agg(F.count("*").alias("kinds")).withColumn("sum", F.sum("kinds").over(falling)).where(
        F.col("sum") <= share).groupBy("lang").agg(F.min("n").alias("least"))
    return grams.join(F.broadcast(least), "lang").where("n >= least").drop("least")


def build_models(grams: DataFrame) -> LanguageModels:
    """Kneser-Ney tables from the counts of ``count_grams``.

    The longest grams use their counts; a shorter one counts the letters that stand before it. After each context,
    what its grams keep and what it passes on add up to 1.
    """
    tables, languages = [], []
    counts = frequent_grams(grams)
    for length in range(ORDER, 0, -1):
        uses = counts.select("lang", "gram", "n").toPandas()
        uses["context"] = (uses["gram"].to_numpy(np.int64) >> 16) & ((1 << 16 * (length - 1)) - 1)
        languages = languages or sorted(uses["lang"].unique())
        totals = uses.groupby(["lang", "context"], as_index=False).agg(total=("n", "sum"), kinds=("n", "size"))
        uses = uses.merge(totals, on=["lang", "context"])
        uses["keep"] = (uses["n"] - DISCOUNT) / uses["total"]
        totals["pass"] = DISCOUNT * totals["kinds"] / totals["total"]
        if len(uses):
            tables.insert(0, (GramTable.of(uses, "keep", languages), GramTable.of(totals.rename(columns={"context": "gram"}), "pass", languages)))
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
    return LanguageModels(languages, tables)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of each of ``docs`` (doc_id, text): doc_id, lang_pred, score, cross_entropy, rejected.

    ``score`` is the share of the best language when languages are weighed by the likelihood of an
    average word of the text, from 0 to 1. Null texts and texts without letters, and all texts if there are no models,
    get ``und`` with score 0. Equal costs go to the first language by name. Repeated rows and rows without an id are
    texts like all others, and other columns are ignored.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place: dict[str, int] = {}
        costs = np.zeros((0, len(models.languages)))
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.iloc[i:i + 512]
                counts = [Counter(_letter_runs(t)) for t in part["text"]]
                if len(place) > CACHED:
                    place, costs = {}, costs[:0]
                fresh = [w for w in set().union(*counts) if w not in place]
                if fresh and models.languages:
                    place.update(zip(fresh, range(len(place), len(place) + len(fresh)), strict=True))
                    costs = np.concatenate([costs, models.word_costs(fresh)])
                rows = []
                for count in counts:
                    if not count or not models.languages:
                        rows.append(("und", 0.0, None, True))
                        continue
                    uses = np.fromiter(count.values(), float, len(count))
                    total = uses @ costs[[place[w] for w in count]]
                    letters = sum((len(w) + 1) * n for w, n in count.items())
                    best = int(total.argmin())
                    odds = np.exp((total[best] - total) / uses.sum())
                    rows.append((models.languages[best], 1 / odds.sum(), total[best] / letters, total[best] / letters > models.limit))
                frame = pd.DataFrame(rows, columns=["lang_pred", "score", "cross_entropy", "rejected"])
                yield frame.assign(doc_id=part["doc_id"].astype("Int64").to_numpy())[["doc_id", *frame.columns]]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        find, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean")


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Models from all of ``docs`` (doc_id, text, lang) outside the held-out fold.

    The cross-entropy above which a text is rejected comes from about ``CALIBRATION_ROWS`` documents of another
    fold. They are tried on models that do not know them, and then counted like all others.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    ids = F.broadcast(stored(sampled(known.where(fold == 1).select("doc_id"), CALIBRATION_ROWS), "calibration-ids"))
    aside = known.join(ids, "doc_id", "left_semi")
    grams = stored(count_grams(known.join(ids, "doc_id", "left_anti")), "grams")
    fits = identify(aside, build_models(grams)).where("cross_entropy IS NOT NULL")
    limit = fits.agg(F.percentile("cross_entropy", F.lit(ACCEPTED))).first()[0]
    every = grams.unionByName(count_grams(aside)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = build_models(stored(every, "all-grams"))
    return LanguageModels(models.languages, models.tables, np.inf if limit is None else limit)
