"""Mix sources to target weights by dependent rounding of copy counts.

Each source gets a target number of words, and so each of its documents a wanted number of copies,
usually a fraction. Rounding every document alone would miss the target by chance. Here documents
are paired, and words move at random from one to the other until one of the two has a whole number
of copies; the other is paired again. Every pairing keeps the words of its source as they are and,
on average, the wanted copies of each document. The unfinished documents of many small buckets
meet in fewer buckets on the next level, until one document a source is left, which is rounded to the nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET = 128
UNIT = "struct<size: bigint, doc_id: bigint, row_no: bigint, part: double>"


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, documents, source_size, target.

    Sources in code point order, null last, take ``weights`` in turn and split ``share`` times all
    words. No target exceeds ``most`` times its source; what is cut there goes to the other sources
    by weight. The windows see one row per source.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    cycle = "array(" + ", ".join(f"{float(w)}D" for w in weights) + ")"
    ranked = sources.selectExpr(
        "*", f"{cycle}[CAST((row_number() OVER (ORDER BY source ASC NULLS LAST) - 1) % {len(weights)} AS INT)] AS weight",
        f"source_size * {float(most)}D AS ceiling")
    fullest_first = "OVER (ORDER BY ceiling / weight, source ROWS BETWEEN"
    level = ranked.selectExpr(
        "*", f"""({float(share)}D * sum(source_size) OVER () - coalesce(sum(ceiling) {fullest_first}
                  UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                 / sum(weight) {fullest_first} CURRENT ROW AND UNBOUNDED FOLLOWING) AS level""")
    return level.selectExpr(
        "source", "documents", "source_size",
        """least(ceiling, weight * coalesce(max(CASE WHEN level * weight <= ceiling THEN level END) OVER (), level))
           AS target""")


def _chance(seed: int, *values: Column) -> Column:
    """A number in [0, 1) that depends on ``values`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(float(1 << 53))


def _pair(seed: int):
    """One pairing: (finished units, open unit), next unit -> the same with one more finished unit."""
    def unit(u: Column, part: Column) -> Column:
        return F.struct(u["size"].alias("size"), u["doc_id"].alias("doc_id"), u["row_no"].alias("row_no"),
                        part.alias("part")).cast(UNIT)

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        has_a, has_b = a["part"] * a["size"], b["part"] * b["size"]
        room_a, room_b = a["size"] - has_a, b["size"] - has_b
        to_b, to_a = F.least(has_a, room_b), F.least(has_b, room_a)
        onward = _chance(seed, a["doc_id"], a["row_no"], b["doc_id"], b["row_no"]) * (to_a + to_b) < to_a
        part_a = (F.when(onward & (has_a <= room_b), 0.0).when(onward, a["part"] - to_b / a["size"])
                  .when(room_a <= has_b, 1.0).otherwise(a["part"] + to_a / a["size"]))
        part_b = (F.when(onward & (room_b <= has_a), 1.0).when(onward, b["part"] + to_b / b["size"])
                  .when(has_b <= room_a, 0.0).otherwise(b["part"] - to_a / b["size"]))
        moved = F.struct(unit(a, part_a).alias("a"), unit(b, part_b).alias("b"))
        return F.element_at(F.transform(F.array(moved), lambda m: F.when(
            m["a"]["part"].isin(0.0, 1.0),
            F.struct(F.array_append(state["done"], m["a"]).alias("done"), m["b"].alias("open"))).otherwise(
            F.struct(F.array_append(state["done"], m["b"]).alias("done"), m["a"].alias("open")))), 1)

    return step


def _round_level(units: DataFrame, level: int, seed: int) -> DataFrame:
    """Pair the units of every bucket, large ones first; at most one a bucket stays open."""
    member = F.struct("size", "doc_id", "row_no", "part").cast(UNIT)
    buckets = (units.groupBy("source", "base", "bucket")
               .agg(F.sort_array(F.collect_list(member), asc=False).alias("members")))
    start = F.struct(F.slice("members", 1, 0).alias("done"), F.col("members")[0].alias("open"))
    paired = F.aggregate(F.slice("members", 2, F.size("members")), start, _pair(seed + level))
    rounded = buckets.select("source", "base", "bucket", paired.alias("paired"))
    return stored(rounded.select(
        "source", "base", F.floor(F.col("bucket") / BUCKET).alias("bucket"),
        F.explode(F.array_append("paired.done", F.col("paired.open"))).alias("unit")).select(
        "source", "base", "bucket", "unit.*"), f"copies-{level}")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2, seed: int = 7) -> DataFrame:
    """How often each of ``docs`` (doc_id, source, text) goes into a mix with the wanted weights.

    Returns doc_id, source, size (words), source_size, target (words wanted of the source), copies
    and taken (``copies * size``). Null text has size 0; a document without words takes no part, so
    it is copied as often as the whole part of its source's rate says. A null source is a source of
    its own. Equal rows are told apart by number. An empty table gives an empty result.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stored(sized.groupBy("doc_id", "source", "size").count(), "document-sizes")
    rows = rows.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("row_no")).drop("count")
    targets = stored(source_targets(rows, weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = targets.select(F.col("source").alias("of"), F.least(F.floor(rate), F.lit(most)).alias("base"), rate.alias("rate"),
                            F.ceil(F.col("documents") / BUCKET).alias("buckets"))
    units = rows.join(wanted, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "row_no", "size", "base", (F.col("rate") - F.col("base")).alias("part"),
        F.pmod(F.xxhash64("doc_id", "row_no", F.lit(seed)), "buckets").alias("bucket"))
    finished = units.where("size = 0").withColumn("part", F.lit(0.0))
    left = units.where("size > 0")
    most_buckets = targets.agg(F.max(F.ceil(F.col("documents") / BUCKET))).first()[0] or 0
    level = 0
    while most_buckets:
        rounded = _round_level(left, level, seed)
        is_whole = F.col("part").isin(0.0, 1.0)
        finished, left = finished.unionByName(rounded.where(is_whole).select(units.columns)), rounded.where(~is_whole)
        most_buckets, level = (0 if most_buckets == 1 else -(-most_buckets // BUCKET)), level + 1
    last = left.select(units.columns).withColumn(
        "part", F.round("part"))
    copies = (F.col("base") + F.col("part")).cast("long")
    mixed = finished.unionByName(last).select("doc_id", "source", "size", copies.alias("copies"))
    return mixed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
