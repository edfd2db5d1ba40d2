"""Short-message filters and counts; stateless filters serve batch and streaming alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as TX
from quarry.operators.text import top_k

MESSAGE_COLUMNS = ["msg_id", "created_at", "received_at", "author_id", "lang", "text"]


def keyword_filter(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Messages one of whose lower-cased tokens equals a tracked keyword."""
    return messages.where(TX.mentions_keyword(F.col("text"), keywords))


def keywords_held(messages: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(msg_id, keyword, received_at)``: keywords of each message that held when it was received.

    ``keywords`` has keyword (lower case), valid_from (included) and valid_until (not included); a null leaves that end open.
    """
    words = messages.select("msg_id", "received_at", F.explode(F.array_distinct(TX.keyword_tokens(F.col("text")))).alias("keyword"))
    held = (F.coalesce(F.col("received_at") >= F.col("valid_from"), F.lit(True))
            & F.coalesce(F.col("received_at") < F.col("valid_until"), F.lit(True)))
    return words.join(keywords, "keyword").where(held).select("msg_id", "keyword", "received_at").distinct()


def language_filter(messages: DataFrame, lang: str) -> DataFrame:
    """Messages whose language tag equals ``lang`` exactly (no detection)."""
    return messages.where(F.col("lang") == lang)


def english_keyword_messages(messages: DataFrame, keywords: Sequence[str], lang: str) -> DataFrame:
    """The stream job's filter: language tag and keyword, columns unchanged."""
    return keyword_filter(language_filter(messages, lang), keywords).select(*MESSAGE_COLUMNS)


def rendered(messages: DataFrame) -> DataFrame:
    """Each message rendered as one JSON text line."""
    return messages.select(F.to_json(F.struct(*[F.col(c) for c in MESSAGE_COLUMNS])).alias("rendered"))


def language_counts(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per language tag: distinct messages and distinct keyword messages.

    Copies share every column, so dropping repeated ids first turns both
    distinct counts into plain partial counts.
    """
    once = messages.dropDuplicates(["msg_id"])
    kw = TX.mentions_keyword(F.col("text"), keywords)
    return once.groupBy("lang").agg(F.count("*").cast("bigint").alias("messages"),
                                    F.count_if(kw).cast("bigint").alias("keyword_messages"))


def top_authors(matching: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most distinct matching messages, ties by smaller id."""
    per_author = (matching.dropDuplicates(["msg_id"]).groupBy("author_id")
                  .agg(F.count("*").cast("bigint").alias("messages")))
    return top_k(per_author, k, "messages", "author_id").select("rank", "author_id", "messages")
