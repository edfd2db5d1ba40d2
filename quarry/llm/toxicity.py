"""Toxicity of texts: boosted trees over a few dense features, with calibrated probabilities.

The features are how densely words from two lexicons stand in a text, how near they are to a second
person, and the rates of capitals, exclamation marks and disguised words. One lexicon is given;
the other one is learned from half of the labelled documents and holds beginnings of words that
toxic documents use far more often than chance allows. The other half trains the trees and the
calibration, so the learned lexicon is judged on texts that it has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordinal_quality import sampled
from quarry.llm.work import held_out, stored

SAMPLE_ROWS = 20_000
STEMS = range(3, 9)
MOST_TERMS = 2_000
NEAR = 4
CACHED = 400_000
#: Common insults in English, German, French and Spanish.
INSULTS = frozenset((
    "idiot idiots moron morons stupid dumb fool loser losers scum trash garbage worthless pathetic disgusting clown clowns "
    "imbecile jerk creep freak pig filth vermin "
    "dumm dummkopf trottel vollidiot abschaum versager widerlich erbärmlich wertlos dreckig "
    "imbécile crétin débile abruti ordure minable dégoûtant connard salaud "
    "idiota estúpido estúpida imbécil tonto basura escoria asqueroso patético inútil").split())
SECOND_PERSON = frozenset("you your yours yourself ur u du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú usted vosotros".split())
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGES = re.compile(r"^[^\w@$]+|[^\w@$!*]+$")
DISGUISED = re.compile(r"(?i)^[a-z]+[0-9@$!*]+[a-z]+$")
FEATURES = ["words", "insults", "learned", "learned_kinds", "strongest", "near_person", "capitals", "shouts", "disguised"]


def _terms(word: str) -> set[str]:
    """A word and its beginnings."""
    return {word[:n] for n in STEMS if n <= len(word)} | {word + "."}


def _plain(token: str) -> str:
    return EDGES.sub("", token).lower()


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Terms that tell toxic from other documents in ``texts`` (text, toxic), with the share of toxic ones among users.

    A term counts if its evidence, in nats, exceeds the logarithm of the number of terms tried. At
    most the ``MOST_TERMS`` with most evidence are kept.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {_plain(t) for t in set((text or "").split())} - {""}
                uses[int(toxic)].update(set().union(*map(_terms, words)) if words else ())
        yield pd.DataFrame([(t, uses[1][t], uses[0][t]) for t in uses[0].keys() | uses[1].keys()], columns=["term", "bad", "good"])

    classes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return {}
    base = classes[1] / sum(classes.values())
    terms = stored(texts.select("text", "toxic").mapInPandas(count, "term string, bad long, good long")
                   .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad + good > 2"), "terms")
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    evidence = (F.col("bad") * F.log(share / base) +
                F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    tried = terms.count()
    best = (terms.where((F.col("bad") > 0) & (share > (1 + base) / 2)).withColumn("evidence", evidence)
            .where(F.col("evidence") > float(np.log(tried + 1))).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS))
    return {r["term"]: r["bad"] / (r["bad"] + r["good"] + 1) for r in best.collect()}


def text_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The columns of ``docs`` but text, with ``FEATURES``. Null text counts as empty; its features are zero."""
    others = [c for c in docs.columns if c != "text"]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple] = {}

        def judge(token: str) -> tuple:
            word = _plain(token)
            plain = word.translate(DISGUISES).replace("*", "") if DISGUISED.match(word) else word
            weight = max((lexicon.get(t, 0.0) for t in _terms(plain)), default=0.0) if plain else 0.0
            return (word in INSULTS or plain in INSULTS, weight > 0, weight, token.isupper() and len(token) > 2,
                    "!" in token or "?" in token, plain != word)

        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = (text or "").split()
                uses = Counter(tokens)
                if len(known) > CACHED:
                    known.clear()
                for token in [t for t in uses if t not in known]:
                    known[token] = judge(token)
                if not tokens:
                    rows.append((0.0,) * len(FEATURES))
                    continue
                facts = np.array([known[t] for t in uses], float)
                sums = np.fromiter(uses.values(), float, len(uses)) @ facts
                near = 0
                if sums[0] or sums[1]:
                    hits = [i for i, t in enumerate(tokens) if known[t][0] or known[t][1]]
                    near = sum(any(_plain(t) in SECOND_PERSON for t in tokens[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
                rate = 100 / len(tokens)
                rows.append((np.log1p(len(tokens)), sums[0] * rate, sums[1] * rate, facts[:, 1].sum(), facts[:, 2].max(),
                             near * rate, sums[3] * rate, sums[4] * rate, sums[5] * rate))
            frame = pd.DataFrame(rows, columns=FEATURES, dtype=float)
            yield pd.concat([batch[others].reset_index(drop=True), frame], axis=1)

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"{c} double" for c in FEATURES])
    return docs.mapInPandas(compute, schema)


class ToxicityModel:
    """A learned lexicon, boosted trees and an isotonic calibration."""

    def __init__(self, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
        """Learn from about ``sample_rows`` of ``labels`` (doc_id, toxic 0 or 1) outside the held-out fold."""
        usable = sampled(labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)), sample_rows)
        texts = docs.select("doc_id", "text").join(F.broadcast(usable.select("doc_id", "toxic")), "doc_id")
        part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(6))
        texts = stored(texts.select("text", F.col("toxic").cast("double").alias("toxic"), part.alias("part")), "labelled")
        self.lexicon = learn_lexicon(texts.where("part < 3"))
        rows = stored(text_features(texts.where("part >= 3"), self.lexicon), "toxicity-features").coalesce(2)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        self.rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
        self._steps = None
        trees, fits = rows.where("part < 5"), rows.where("part = 5")
        if trees.select("toxic").distinct().count() == 2 and not fits.isEmpty():
            boosted = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(vectors.transform(trees))
            raw = self._raw(boosted.transform(vectors.transform(rows)))
            self._steps = vectors, boosted, IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(raw)

    @staticmethod
    def _raw(scored: DataFrame) -> DataFrame:
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and the probability that a text is toxic, from 0 to 1.

        Where the labels hold only one class, every text gets their mean, and 0 without labels.
        """
        rows = text_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), self.lexicon)
        if self._steps is None:
            return rows.select("doc_id", F.lit(self.rate).alias("score"))
        vectors, boosted, isotonic = self._steps
        calibrated = isotonic.transform(self._raw(boosted.transform(vectors.transform(rows))))
        return calibrated.select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
