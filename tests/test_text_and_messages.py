"""Tokens, stop words, content words, bigrams and the message keyword filter."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import text as TX
from quarry.operators import messages as M
from quarry.operators import text as T


def one_col(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_word_search_tokens(spark):
    df = one_col(spark, ["ember's ember-lit embers Ember EMBER", "  café ember", "", "\tember_x ember"])
    toks = [r["t"] for r in df.select(TX.ascii_tokens(F.col("value")).alias("t")).collect()]
    assert toks[0] == ["ember", "s", "ember", "lit", "embers", "Ember", "EMBER"]
    assert toks[1] == ["caf", "ember"]
    assert toks[2] == []
    assert toks[3] == ["ember_x", "ember"]
    lines = df.select(F.lit("f").alias("file_name"), "value")
    assert T.word_occurrences(lines, "ember").first()["occurrences"] == 4
    assert T.word_occurrences(lines, "absent").first()["occurrences"] == 0


def test_stop_word_set_and_content_words(spark):
    stop = spark.createDataFrame([("the",), ("shall may",), ("upon ",), ("the",)], "term string")
    words = T.stop_word_set(stop)
    assert sorted(r["word"] for r in words.collect()) == ["may", "shall", "the", "upon"]
    df = spark.createDataFrame([(1, "The the über naïve  it's a Shall shall 東京タワー"), (2, None), (3, "the"), (None, "river")],
                               "id int, value string")
    got = {r["id"]: r["tokens"] for r in T.content_words_of(df, "id", "value", words).collect()}
    assert got == {1: ["the", "über", "naïve", "shall", "東京タワー"], 2: [], 3: [], None: ["river"]}
    counts = {r["word"]: r["n"] for r in T.content_word_counts(df, words).collect()}
    assert counts == {"the": 1, "über": 1, "naïve": 1, "shall": 1, "東京タワー": 1, "river": 1}


def test_char_bigrams(spark):
    df = one_col(spark, ["  ab,", "x", "", None])
    got = [r["b"] for r in df.select(TX.char_bigrams(F.col("value")).alias("b")).collect()]
    assert got == [["  ", " a", "ab", "b,"], ["x"], [], None]


def test_top_k_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, n bigint")
    rows = [(r["rank"], r["word"]) for r in T.top_k(counts, 3, "n", "word").collect()]
    assert rows == [(1, "c"), (2, "a"), (3, "b")]


def test_keyword_filter_forms(spark):
    # Made-up messages for the test.
    rows = [(1, "en", "new LumaPhone today"), (2, "en", "#lumaphone!"), (3, "en", "my lumaphone's case"),
            (4, "en", "lumaphone™ rocks"), (5, "en", "two lumaphones"), (6, "EN", "lumaphone"),
            (7, "en-GB", "lumaphone"), (8, None, "lumaphone"), (9, "en", None), (10, "es", "lumaphone")]
    df = spark.createDataFrame(rows, "msg_id bigint, lang string, text string").select(
        "msg_id", F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(1).cast("bigint").alias("author_id"),
        "lang", "text")
    kept = sorted(r["msg_id"] for r in M.english_keyword_messages(df, ["lumaphone"], "en").collect())
    assert kept == [1, 2, 3, 4]
    by_lang = {r["lang"]: (r["messages"], r["keyword_messages"]) for r in M.language_counts(df, ["lumaphone"]).collect()}
    assert by_lang["en"] == (6, 4) and by_lang[None] == (1, 1) and by_lang["EN"] == (1, 1)
