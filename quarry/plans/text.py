"""Named text queries: word search over ``prose_lines``, stop words, content words and bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as TX
from quarry.operators import sinks
from quarry.operators import text as T
from quarry.session import new_work_dir, table_path
from quarry.sources.settings import load_settings
from quarry.sources.tables import read_lines, read_table

#: What is looked for unless a caller says otherwise.
PHRASES = ("ember's", "th' ember", "ember-lit", "the ember", "ember ember ember", "Ember")


def run_word_search(spark: SparkSession, lines_path: str, word: str, out_dir: str,
                    input_format: str = "parquet") -> DataFrame:
    """The word search job: write each matching token as a text line; return the count row."""
    lines = read_lines(spark, lines_path, input_format)
    sinks.write_text_lines(T.matching_tokens(lines, word), "token", f"{out_dir}/matches")
    matches = spark.read.text(f"{out_dir}/matches")
    return matches.agg(F.lit(word).alias("word"), F.count("*").cast("bigint").alias("occurrences"))


def word_occurrence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the configured search word occurs as a whole token in all prose lines."""
    word = load_settings(spark, data_dir).search_word
    return run_word_search(spark, table_path(data_dir, "prose_lines"), word,
                           new_work_dir(spark, "word_occurrence_count"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full token-frequency table of the prose corpus."""
    return T.word_counts(read_table(spark, data_dir, "prose_lines"))


def search_word_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, occurrences of the search word and lines containing it."""
    word = load_settings(spark, data_dir).search_word
    return T.word_by_file(read_table(spark, data_dir, "prose_lines"), word)


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each word and file, from the written search index of the prose corpus."""
    path = new_work_dir(spark, "word_index")
    T.write_word_index(read_table(spark, data_dir, "prose_lines"), path)
    return T.indexed_lines(spark.read.parquet(path))


def phrase_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Where the phrases occur in the prose corpus, found in its written search index."""
    path = new_work_dir(spark, "phrase_search")
    T.write_word_index(read_table(spark, data_dir, "prose_lines"), path)
    return T.find_phrases(spark.read.parquet(path), phrases)


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a clean set of single words."""
    return T.stop_word_set(read_table(spark, data_dir, "stop_words"))


def _labelled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct item id (repeated rows are identical copies)."""
    return read_table(spark, data_dir, "labelled_messages").dropDuplicates(["item_id"])


def clean_message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled message, its content words in order."""
    items = _labelled_items(spark, data_dir)
    return T.content_words_of(items, "item_id", "sentiment_text", stop_word_set(spark, data_dir))


def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent content words of the prose corpus."""
    counts = T.content_word_counts(read_table(spark, data_dir, "prose_lines"), stop_word_set(spark, data_dir))
    return T.top_k(counts, 20, "n", "word").select("rank", "word", "n")


def message_char_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled message, the adjacent character pairs of its raw text."""
    items = _labelled_items(spark, data_dir)
    return items.select("item_id", TX.char_bigrams(F.col("sentiment_text")).alias("bigrams"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens of the prose corpus."""
    return T.approx_distinct_tokens(read_table(spark, data_dir, "prose_lines"))
