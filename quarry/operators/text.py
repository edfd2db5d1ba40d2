"""Word search, word counts, stop words and content words over text tables.

Counting explodes tokens and aggregates with map-side partial counts, so a
very common token (``the``) is pre-summed in every task before the shuffle.
Top-k results use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by one small merge, never a global sort.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as TX

LINES_A_BLOCK = 1024
PLACES_A_BLOCK = 4096


def stop_word_set(stop_lines: DataFrame) -> DataFrame:
    """Distinct stop words: each line split on whitespace, non-empty pieces, case kept."""
    words = stop_lines.select(F.explode(F.split(F.col("term"), r"\s+")).alias("word"))
    return words.where(F.length("word") > 0).distinct()


def tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per word-search token of every line."""
    return lines.select(F.explode(TX.ascii_tokens(F.col(text_col))).alias("token"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every distinct token (case kept)."""
    return tokens(lines, text_col).groupBy("token").agg(F.count("*").cast("bigint").alias("n"))


def matching_tokens(lines: DataFrame, word: str, text_col: str = "value") -> DataFrame:
    """Every token equal to ``word`` (case-sensitive), one row each."""
    return tokens(lines, text_col).where(F.col("token") == word)


def word_occurrences(lines: DataFrame, word: str, text_col: str = "value") -> DataFrame:
    """One row: the word and how often it occurs as a whole token (0 when never)."""
    return matching_tokens(lines, word, text_col).agg(
        F.lit(word).alias("word"), F.count("*").cast("bigint").alias("occurrences"))


def word_by_file(lines: DataFrame, word: str) -> DataFrame:
    """Per file with a match: occurrences and lines containing the word."""
    hits = F.size(F.filter(TX.ascii_tokens(F.col("value")), lambda t: t == word))
    per_line = lines.select("file_name", hits.alias("hits")).where(F.col("hits") > 0)
    return per_line.groupBy("file_name").agg(
        F.sum("hits").cast("bigint").alias("occurrences"),
        F.count("*").cast("bigint").alias("lines_with_word"))


def word_places(lines: DataFrame) -> DataFrame:
    """Every token with its line, its number in the line (from 1) and its place in the file (from 0).

    A file may be very long, so its lines are cut into blocks: places are summed up within a block, and
    one row per block carries the sum on.
    """
    cut = lines.select("file_name", "line_no", TX.ascii_tokens(F.col("value")).alias("tokens"),
                       F.expr(f"line_no div {LINES_A_BLOCK}").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_lines").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("file_name", "_lines").agg(F.sum(F.size("tokens")).alias("n")).select(
        "file_name", "_lines", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file_name", "_lines").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    start = cut.withColumn("_start", F.coalesce(F.sum(F.size("tokens")).over(within), F.lit(0)))
    return start.join(blocks, ["file_name", "_lines"]).select(
        "file_name", "line_no", (F.col("_before") + F.col("_start")).alias("_first"), F.posexplode("tokens").alias("_at", "token")).select(
        "token", "file_name", "line_no", (F.col("_at") + 1).alias("word_no"), (F.col("_first") + F.col("_at")).alias("place"))


def word_index(lines: DataFrame) -> DataFrame:
    """Per token, file and block of the file: the places where the token stands, in order.

    A block holds at most ``PLACES_A_BLOCK`` tokens of a file, so no row grows with a frequent word.
    """
    return word_places(lines).groupBy("token", "file_name", F.expr(f"place div {PLACES_A_BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "line_no", "word_no"))).alias("places"))


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write the index in token order, so that looking up a token reads only the files and row groups near it."""
    order = ["token", "file_name", "block"]
    word_index(lines).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def indexed_lines(index: DataFrame) -> DataFrame:
    """Per token and file: the lines with the token, ascending, and its occurrences."""
    found = index.select("token", "file_name", F.col("places.line_no").alias("lines"))
    # Lines are made distinct within each block first; a line may run over the end of a block.
    counted = found.select("token", "file_name", F.array_distinct("lines").alias("lines"), F.size("lines").alias("n"))
    return counted.groupBy("token", "file_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"), F.sum("n").alias("occurrences"))


def look_up(index: DataFrame, word: str) -> DataFrame:
    """Where ``word`` occurs (case-sensitive), from a written index."""
    return indexed_lines(index.where(F.col("token") == word))


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, file_name, line_no, word_no)``: where each phrase begins, from a written index.

    Phrases are cut into tokens as the lines were. Their tokens must follow one another in the file, also across
    lines. Only the rows of these tokens are read.
    """
    cut = {p: [t for t in re.split(TX.ASCII_NON_WORD, p) if t] for p in phrases}
    parts = [F.struct(F.lit(p).alias("phrase"), F.lit(t).alias("word"), F.lit(i).alias("nth"), F.lit(len(words)).alias("words"))
             for p, words in cut.items() for i, t in enumerate(words)]
    tokens = sorted({t for words in cut.values() for t in words})
    wanted = F.filter(F.array(*parts), lambda p: p["word"] == F.col("token")) if parts else F.expr(
        "CAST(array() AS array<struct<phrase string, word string, nth int, words int>>)")
    found = index.where(F.col("token").isin(tokens)).select("file_name", "places", F.inline(wanted)).select(
        "phrase", "nth", "words", "file_name", F.inline("places"))
    # Frequent words stand together in the index, so a task may read most of their places: it hands them on ungrouped.
    key = ["phrase", "words", "file_name", "start"]
    starts = found.withColumn("start", F.col("place") - F.col("nth")).repartition(*key).groupBy(*key).agg(
        F.count("*").alias("n"), F.min(F.when(F.col("nth") == 0, F.struct("line_no", "word_no"))).alias("first"))
    return starts.where("n = words").select("phrase", "file_name", "first.line_no", "first.word_no")


def content_word_counts(lines: DataFrame, stop_words: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each content word over all lines, without those in ``stop_words`` (word).

    Words are counted as written first, so the stop list, however long, meets one row per distinct word.
    """
    words = lines.select(F.explode(TX.long_words(F.col(text_col))).alias("word"))
    written = words.groupBy("word").agg(F.count("*").alias("n")).join(stop_words, "word", "left_anti")
    return written.groupBy(F.lower("word").alias("word")).agg(F.sum("n").cast("bigint").alias("n"))


def content_words_of(items: DataFrame, key: str, text_col: str, stop_words: DataFrame) -> DataFrame:
    """``(key, tokens)``: the content words of each item in order, an empty list when none is left.

    ``key`` is unique. ``stop_words`` (word) is joined, so it may have any length.
    """
    words = items.select(key, F.posexplode_outer(TX.long_words(F.col(text_col))).alias("pos", "word"))
    stop = stop_words.select(F.col("word").alias("stop"))
    kept = F.when(F.col("word").isNotNull() & F.col("stop").isNull(), F.struct("pos", F.lower("word").alias("word")))
    lists = words.join(stop, F.col("word") == F.col("stop"), "left").groupBy(key).agg(F.collect_list(kept).alias("kept"))
    return lists.select(key, F.array_sort("kept")["word"].alias("tokens"))


def top_k(counts: DataFrame, k: int, value_col: str, key_col: str) -> DataFrame:
    """The ``k`` rows with the highest ``value_col``, ties by ascending ``key_col``, ranked 1..k."""
    top = counts.orderBy(F.col(value_col).desc(), F.col(key_col).asc()).limit(k)
    w = Window.orderBy(F.col(value_col).desc(), F.col(key_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key_col, value_col)


def approx_distinct_tokens(lines: DataFrame, lg_k: int = 14, text_col: str = "value") -> DataFrame:
    """HyperLogLog sketch estimate of the number of distinct tokens (about 0.8% error at ``lg_k=14``).

    Tokens are folded into a fixed-size sketch per task and the sketches are
    merged, so no tokens are shuffled.
    """
    return tokens(lines, text_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).cast("double").alias("distinct_tokens"))
