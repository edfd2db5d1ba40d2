"""Named batch queries over ``message_stream`` and ``job_settings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import messages as M
from quarry.sources.settings import load_settings
from quarry.sources.tables import read_table


def message_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and keyword messages per language tag."""
    s = load_settings(spark, data_dir)
    return M.language_counts(read_table(spark, data_dir, "message_stream"), s.track_keywords)


def top_keyword_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most distinct English keyword messages."""
    s = load_settings(spark, data_dir)
    matching = M.english_keyword_messages(read_table(spark, data_dir, "message_stream"),
                                          s.track_keywords, s.stream_lang)
    return M.top_authors(matching, 10)
