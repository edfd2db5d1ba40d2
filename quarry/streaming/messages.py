"""Streaming message jobs: the keyword/language filter, its preview, de-duplication,
per-minute counts and live sentiment scoring.

The filter is stateless. De-duplication keeps every seen message id in
checkpointed state with no watermark, because a copy may arrive at any time
and must never be emitted twice; it runs in two passes so that a message
redelivered very many times is not funnelled into a single task. Per-minute
counts add first-seen messages and authors to their own minute, however late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.timestamps import minute_of
from quarry.operators import messages as M
from quarry.operators import naive_bayes as NB
from quarry.session import new_work_dir
from quarry.sources.settings import load_settings
from quarry.sources.tables import MESSAGE_SCHEMA, read_table
from quarry.streaming import common as C

LIVE_TRIGGER = {"processingTime": "1 second"}
PREVIEW_ROWS = 10
PREVIEW_SECONDS = 5

MINUTE_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampNTZType()),
    T.StructField("messages", T.LongType()),
    T.StructField("authors", T.LongType()),
])

KEYWORD_SCHEMA = "keyword string, valid_from timestamp_ntz, valid_until timestamp_ntz"
KEYWORD_MATCH_SCHEMA = "msg_id bigint, keyword string, received_at timestamp_ntz"
DAILY_SENTIMENT_SCHEMA = "day date, messages bigint, positive bigint, negative bigint"


def start_keyword_stream(messages: DataFrame, keywords: Sequence[str], lang: str, out_dir: str,
                         checkpoint: str, trigger: dict | None = LIVE_TRIGGER) -> StreamingQuery:
    """Append matching messages to a parquet folder, one micro-batch per second by default."""
    matching = M.english_keyword_messages(messages, keywords, lang)
    writer = (matching.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return writer.trigger(**trigger).start() if trigger else writer.start()


def english_keyword_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filter over the whole message table and return everything it appended."""
    s = load_settings(spark, data_dir)
    work = new_work_dir(spark, "english_keyword_messages_stream")
    q = start_keyword_stream(C.read_stream(spark, data_dir, "message_stream"), s.track_keywords,
                             s.stream_lang, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    C.run_to_completion(q)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/out")


def preview_writer(out_dir: str | None, rows: int = PREVIEW_ROWS):
    """A ``foreachBatch`` function printing the first rendered messages of each batch."""
    def show(batch: DataFrame, batch_id: int) -> None:
        first = M.rendered(batch.orderBy("msg_id")).limit(rows)
        first = first.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if out_dir:
            first.write.mode("overwrite").parquet(f"{out_dir}/{C.SNAPSHOT_PREFIX}{batch_id:012d}")
            first = batch.sparkSession.read.parquet(f"{out_dir}/{C.SNAPSHOT_PREFIX}{batch_id:012d}")
        print(f"-- batch {batch_id}")
        for r in first.collect():
            print(r["rendered"])
    return show


def run_preview(messages: DataFrame, keywords: Sequence[str], lang: str, checkpoint: str,
                out_dir: str | None = None, seconds: float | None = PREVIEW_SECONDS,
                trigger: dict | None = LIVE_TRIGGER) -> StreamingQuery:
    """Print ten rendered matching messages per micro-batch, stopping after ``seconds`` or, if that is None, at the end of the input."""
    matching = M.english_keyword_messages(messages, keywords, lang)
    writer = (matching.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(preview_writer(out_dir)))
    q = writer.trigger(**trigger).start()
    if seconds is None:
        q.awaitTermination()
    else:
        q.awaitTermination(seconds)
        q.stop()
    return q


def stream_message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preview over the message table and return what it printed, per batch."""
    s = load_settings(spark, data_dir)
    work = new_work_dir(spark, "stream_message_preview")
    source = C.read_stream(spark, data_dir, "message_stream", max_files_per_trigger=1)
    q = run_preview(source, s.track_keywords, s.stream_lang, f"{work}/checkpoint", f"{work}/out",
                    seconds=None, trigger={"availableNow": True})
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(f"{work}/out").select("batch_id", "rendered")


def start_dedup_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Emit each message id once, across restarts; seen ids live in checkpointed state."""
    once = C.drop_duplicate_keys(messages, ["msg_id"])
    writer = (once.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return C.apply_trigger(writer, trigger).start()


def deduplicated_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the de-duplication over the whole message table and return its output."""
    work = new_work_dir(spark, "deduplicated_message_stream")
    q = start_dedup_stream(C.read_stream(spark, data_dir, "message_stream"), f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/out")


def start_changing_keywords_stream(messages: DataFrame, keyword_table: str, lang: str, out_dir: str,
                                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Match messages in ``lang`` with a table of keywords that people may change while the job runs.

    ``keyword_table`` is a parquet folder of (keyword, valid_from, valid_until), either end open if null. Each
    micro-batch reads it anew and joins it, so a change counts from the next batch on, and the list may have any
    length. A keyword counts for a message received while it held. Every message id is taken once; each batch
    writes its matches, (msg_id, keyword, received_at), to a folder of its own, which a replay overwrites.
    """
    once = C.drop_duplicate_keys(M.language_filter(messages, lang).select("msg_id", "received_at", "text"), ["msg_id"])

    def match(batch: DataFrame, batch_id: int) -> None:
        keywords = batch.sparkSession.read.schema(KEYWORD_SCHEMA).parquet(keyword_table).withColumn("keyword", F.lower("keyword"))
        C.snapshot_writer(out_dir)(M.keywords_held(batch, keywords), batch_id)

    return C.apply_trigger(once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(match), trigger).start()


def start_minute_counts_stream(messages: DataFrame, keywords: Sequence[str], lang: str, out_dir: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct matching messages and authors per posting minute, no lateness cut-off.

    Each match gives its minute two keys, the message and the author, and each
    key counts once; the state is the seen keys and one pair of counts per minute.
    """
    matching = M.english_keyword_messages(messages, keywords, lang)
    keys = F.array(F.struct(F.lit("message").alias("kind"), F.col("msg_id").alias("id")),
                   F.struct(F.lit("author").alias("kind"), F.col("author_id").alias("id")))
    seen = C.drop_duplicate_keys(matching.select(minute_of(F.col("created_at")).alias("minute"), F.inline(keys)),
                                 ["minute", "kind", "id"])
    counts = seen.groupBy("minute").agg(*[F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(f"{kind}s")
                                          for kind in ("message", "author")])
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(C.snapshot_writer(out_dir)))
    return C.apply_trigger(writer, trigger).start()


def keyword_messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-minute counts over the whole message table and return the final snapshot."""
    s = load_settings(spark, data_dir)
    work = new_work_dir(spark, "keyword_messages_per_minute")
    q = start_minute_counts_stream(C.read_stream(spark, data_dir, "message_stream"), s.track_keywords,
                                   s.stream_lang, f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return C.read_latest_snapshot(spark, f"{work}/out", MINUTE_SCHEMA)


def start_sentiment_stream(messages: DataFrame, model: NB.NaiveBayesModel, keywords: Sequence[str], lang: str,
                           out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score each distinct matching message with a loaded Naive Bayes model (loaded once, inlined)."""
    matching = C.drop_duplicate_keys(M.english_keyword_messages(messages, keywords, lang), ["msg_id"])
    writer = (NB.message_scores(matching, model).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return C.apply_trigger(writer, trigger).start()


def start_daily_sentiment_stream(messages: DataFrame, model: NB.NaiveBayesModel, keywords: Sequence[str], lang: str,
                                 out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct matching messages per day of posting, positive and negative, no lateness cut-off."""
    matching = C.drop_duplicate_keys(M.english_keyword_messages(messages, keywords, lang), ["msg_id"])
    positive = NB.sentiment_word(F.col("prediction")) == "positive"
    scored = model.with_prediction(matching).select(F.col("created_at").cast("date").alias("day"), positive.alias("positive"))
    counts = scored.groupBy("day").agg(F.count("*").alias("messages"), F.count_if("positive").alias("positive"),
                                       F.count_if(~F.col("positive")).alias("negative"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(C.snapshot_writer(out_dir)))
    return C.apply_trigger(writer, trigger).start()


def _saved_model(spark: SparkSession, data_dir: str, path: str, num_features: int) -> NB.NaiveBayesModel:
    """Train on the labelled messages, save the model in ``path`` and load it from there."""
    items = NB.usable_messages(read_table(spark, data_dir, "labelled_messages"))
    NB.save_model(NB.fit(items, num_features), path)
    return NB.NaiveBayesModel.from_table(NB.load_model(spark, path))


def keyword_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily mood counts over the whole message table, file by file, and return the final snapshot."""
    s = load_settings(spark, data_dir)
    work = new_work_dir(spark, "keyword_sentiment_by_day")
    model = _saved_model(spark, data_dir, f"{work}/model", s.num_features)
    source = C.read_stream(spark, data_dir, "message_stream", max_files_per_trigger=100)
    q = start_daily_sentiment_stream(source, model, s.track_keywords, s.stream_lang, f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return C.read_latest_snapshot(spark, f"{work}/out", DAILY_SENTIMENT_SCHEMA)


def stream_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model on labelled messages, load it once, score the message stream."""
    s = load_settings(spark, data_dir)
    work = new_work_dir(spark, "stream_sentiment_scores")
    model = _saved_model(spark, data_dir, f"{work}/model", s.num_features)
    q = start_sentiment_stream(C.read_stream(spark, data_dir, "message_stream"), model, s.track_keywords,
                               s.stream_lang, f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return spark.read.schema("msg_id bigint, prediction double, sentiment string").parquet(f"{work}/out")
