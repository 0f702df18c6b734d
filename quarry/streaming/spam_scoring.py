"""Scoring of arriving messages with a spam filter that another job has trained and saved."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = "message_id bigint, text string"
SCORE_SCHEMA = "message_id bigint, spam_log_odds double, prediction double"


def spam_log_odds(messages: DataFrame, spam_filter: PipelineModel) -> DataFrame:
    """``message_id, spam_log_odds, prediction``: above 0 a message is more likely spam (1.0) than not.

    Each message is scored by itself, so its score doesn't depend on the others it arrives with. A null
    text counts as one without words.
    """
    scored = spam_filter.transform(messages.select("message_id", F.coalesce("text", F.lit("")).alias("message")))
    logs = vector_to_array("rawPrediction")
    return (scored.select("message_id", (logs[1] - logs[0]).alias("spam_log_odds"))
            .withColumn("prediction", (F.col("spam_log_odds") > 0).cast("double")))


def start_spam_scoring(spark: SparkSession, inbox: str, filter_path: str, scores_path: str, checkpoint: str,
                       file_format: str = "parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Load the saved filter and score the messages of all files that arrive in ``inbox``.

    Scores are appended to Parquet files in ``scores_path``; the checkpoint and the file sink's own log see to it
    that a restart neither loses nor repeats a message.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (spam_log_odds(reader.load(inbox), PipelineModel.load(filter_path)).writeStream.format("parquet")
              .option("path", scores_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def message_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """All scores written so far."""
    return spark.read.schema(SCORE_SCHEMA).parquet(scores_path)
