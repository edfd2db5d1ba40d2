"""Document fingerprints from spot signatures: chains of content words that follow common words.

Common words stand everywhere in running text but rarely in menus and tables, and the content words
after them are what a copy keeps. The set of all such chains is the fingerprint; two fingerprints
are as alike as their sets overlap.

Similar documents are found without comparing all pairs. Sets whose sizes differ too much cannot be
similar, so each set only meets those of its own and the neighbouring range of sizes. There it meets
the sets with which it shares one of its rarest signatures. Everything is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_roots
from quarry.llm.work import stored, stored_alone

#: Common function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be been but by can for from had has have he her his i if in is it its more no not of on one or "
    "our she so than that the their them then there they this to up was we were what when which who will with would you "
    "als am auch auf aus bei bin bis da das dass dem den der des die du ein eine einem einen einer er es für hat ich ihr "
    "im ist mit nach nicht noch nur oder sein sich sie sind so um und uns vom von vor war wie wir zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sur un une vous y al como con del el ella en era es esta este ha la las lo los más mi muy no "
    "o para pero por que se sin son su sus un una y ya").split()
CHAIN = 2
REACH = 12
COUNTERS = 1 << 18


def spot_signatures(text: Column) -> Column:
    """The set of signatures of a text, sorted, as an array of 32-bit integers.

    A signature is an anchor word with the next ``CHAIN`` content words among the ``REACH`` words
    after it. Letters and digits make words, in lower case. A text without any anchor uses every
    word as one, and a text without words has no signatures; null counts as empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # A word becomes a number that is even for anchors and odd for content words.
    codes = F.transform(words, lambda w: F.xxhash64(w).bitwiseOR(F.lit(1)) - F.when(w.isin(*sorted(set(ANCHORS))), 1).otherwise(0))

    def content(x: Column) -> Column:
        return x.bitwiseAND(F.lit(1)) == 1

    def signature(chain: Column) -> Column:
        return (F.xxhash64(chain).bitwiseAND(F.lit((1 << 32) - 1)) - (1 << 31)).cast("int")

    def spots(c: Column) -> Column:
        chains = F.transform(c, lambda x, i: F.when(~content(x), F.concat(
            F.array(x), F.slice(F.filter(F.slice(c, i + 2, REACH), content), 1, CHAIN))))
        return F.filter(chains, lambda chain: F.size(chain) > 1)

    def every_word(c: Column) -> Column:
        return F.transform(c, lambda _, i: F.slice(c, i + 1, CHAIN + 1))

    # Each step is computed once per text: a one-element array hands it to the next one.
    found = F.transform(F.array(codes), lambda c: F.struct(c.alias("codes"), spots(c).alias("spots")))
    chains = F.transform(found, lambda f: F.when(F.size(f["spots"]) > 0, f["spots"]).otherwise(every_word(f["codes"])))
    return F.array_sort(F.array_distinct(F.transform(F.element_at(chains, 1), signature)))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s.cast("long") + (1 << 31)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard overlap of two signature sets, from 0 to 1; two empty sets are equal."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _rare_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """id, n, signature and room: the rarest signatures of each set, one of which every similar set shares.

    Similar sets share at least ``threshold`` of the n signatures of either, so the first
    n - ceil(threshold * n) + 1 in any common order cannot all be missing. ``room`` is the number of
    signatures from this one on: two sets whose first common signature it is share no more than that.
    The order is by uses, counted in ``COUNTERS`` shared counters: common signatures stand out there,
    and the counters fit every task.
    """
    def counter(signature: Column) -> Column:
        return F.pmod(signature, F.lit(COUNTERS))

    # One byte for each counter, on a log scale, is enough to order by.
    counted = sets.select(F.explode("signatures").alias("s")).groupBy(counter(F.col("s")).alias("at")).agg(
        F.least(F.lit(255), F.floor(F.log2(F.count("*")) * 6)).cast("int").alias("level"))
    seen = counted.agg(F.collect_list("at").alias("at"), F.collect_list("level").alias("level")).first()
    levels = bytearray(COUNTERS)
    for at, level in zip(seen["at"], seen["level"], strict=True):
        levels[at] = level
    uses = F.lit(bytes(levels))
    ranked = F.array_sort(F.transform("signatures", lambda s: F.struct(
        F.substring(uses, counter(s).cast("int") + 1, F.lit(1)).alias("uses"), s.alias("signature"))))
    needed = (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int")
    # Written at once: the driver keeps descriptions of all plans, and the levels should stand in one of them only.
    rarest = stored(sets.where("n > 0").select(
        "id", "n", F.slice(ranked, F.lit(1), needed)["signature"].alias("rarest")), "rarest-signatures")
    return rarest.select("id", "n", F.posexplode("rarest").alias("at", "signature")).select(
        "id", "n", "signature", (F.col("n") - F.col("at")).alias("room"))


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct ``pairs`` (high, low) whose sets overlap by ``threshold``."""
    high, low = (sets.select(F.col("id").alias(c), F.col("signatures").alias(f"{c}_set")) for c in ("high", "low"))
    return pairs.join(high, "high").join(low, "low").where(
        likeness(F.col("high_set"), F.col("low_set")) >= threshold - 1e-9).select("high", "low")


def _pair(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id of each of ``docs`` (doc_id, text).

    Documents link when at least ``threshold`` of their signatures overlap; class_id is the smallest
    doc_id that links lead to, its own included. Texts with equal signatures are compared once, those
    without words (null, empty) among them. Documents without an id are in no class (null).

    Sets that share a rare signature are first compared with one of them, the hub. Only a set that is
    not similar to its hub meets the others, so a group of many near copies costs one comparison each
    and still no link between classes is lost. Sets that share a common passage but have rarer
    signatures of their own do not meet there, as what is left of them is too little to be similar.

    The tables of the search are removed once the classes are written.
    """
    return stored_alone(docs.sparkSession, lambda: _classes(docs, threshold), "document-classes")


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), spot_signatures(F.col("text")).alias("signatures"))
    # Equal sets have equal digests, which are cheaper to shuffle.
    digest = F.unhex(F.sha2(F.array_join(F.col("signatures").cast("array<string>"), ",").cast("binary"), 256))
    signed = stored(signed.withColumn("digest", digest), "signatures")
    sets = stored(signed.where("doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("signatures").alias("signatures")).withColumn("n", F.size("signatures")), "signature-sets")
    # Similar sets lie in the same range of sizes or in neighbouring ones, so each is entered in two.
    size_range = F.floor(F.log("n") / -math.log(threshold) + 1e-9) if threshold < 1 else F.col("n")
    entered = _rare_signatures(sets, threshold).select(
        "id", "n", "room", "signature", F.explode(F.array(size_range, size_range + 1)).alias("sizes"))
    place = ["signature", "sizes"]

    def may_link(n: str, room: str, other_n: str, other_room: str) -> Column:
        """Whether sets that first meet here can share enough: the overlap o of similar sets is at least t / (1 + t) of n + other_n."""
        return F.least(room, other_room) * (1 + threshold) >= (F.col(n) + F.col(other_n)) * threshold - 1e-6

    # The smaller set of a similar pair has room for a set of its own size. Places without such a set
    # link nobody, like those with a single one; most places are of these kinds, and only the others are written.
    hubs = entered.groupBy(place).agg(
        F.min(F.when(may_link("n", "room", "n", "room"), F.col("id"))).alias("hub"),
        F.count("*").alias("members")).where("members > 1 AND hub IS NOT NULL")
    met = stored(entered.join(hubs, place).where("id <> hub"), "rare-signatures")
    to_hub = stored(_similar(met.select(*_pair("id", "hub")).distinct(), sets, threshold), "hub-links")
    linked = to_hub.select(F.explode(F.array(F.struct(F.col("high").alias("id"), F.col("low").alias("hub")),
                                             F.struct(F.col("low").alias("id"), F.col("high").alias("hub")))).alias("l"))
    linked = linked.select("l.*", F.lit(True).alias("linked"))
    members = met.join(linked, ["id", "hub"], "left").select(*place, "id", "n", "room", F.col("linked").isNull().alias("loose"))
    others = members.select(*place, *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "room", "loose")])
    pairs = members.where("loose").join(others, place).where(
        may_link("n", "room", "other_n", "other_room") & (~F.col("other_loose") | (F.col("id") < F.col("other_id"))))
    rest = _similar(pairs.select(*_pair("id", "other_id")).distinct(), sets, threshold)
    roots = component_roots(to_hub.unionByName(rest))
    classes = sets.join(roots, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"))
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
