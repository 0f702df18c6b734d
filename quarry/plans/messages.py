"""Text-message jobs over ``sms_messages`` and ``stop_words``: label
cleansing, words, hashed term counts, TF-IDF, stop words and a naive Bayes
spam filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import is_train
from quarry.operators import models
from quarry.operators import text as ops
from quarry.operators.cleansing import cleanse_messages
from quarry.plans.sqlgen import split_bucket_sql
from quarry.sources import read_table


def _messages(spark, base_dir):
    return read_table(spark, base_dir, "sms_messages")


def _stop_words(spark, base_dir):
    return read_table(spark, base_dir, "stop_words")


def sms_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels coded 1.0 for spam, 0.0 otherwise: ``message_id, label, message``."""
    return cleanse_messages(_messages(spark, base_dir))


def sms_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case words of each message: ``message_id, words``."""
    return ops.tokenize(_messages(spark, base_dir).select("message_id", "text")).select(
        "message_id", "words")


def sms_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed word counts of each message: ``message_id, bucket, count``."""
    return ops.term_counts(_messages(spark, base_dir))


def sms_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed word counts weighted by inverse document frequency."""
    return ops.tfidf(_messages(spark, base_dir))


def sms_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training or test assignment by a hash of the message id."""
    return _messages(spark, base_dir).select(
        "message_id", is_train("message_id", 42, 70).alias("is_train"))


def sms_stopword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct message word marked as a stop word or not."""
    return ops.stopword_flags(_messages(spark, base_dir), _stop_words(spark, base_dir))


def sms_content_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every message word that is not a stop word."""
    return ops.content_word_counts(_messages(spark, base_dir), _stop_words(spark, base_dir))


def sms_spam_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every content word of the labelled messages, with its messages and
    the share of those messages labelled spam, to see which words the spam
    filter learns from: ``word, messages, spam_messages, spam_share``."""
    msgs = _messages(spark, base_dir)
    return ops.word_spam_shares(msgs, _stop_words(spark, base_dir),
                                F.when(F.col("label").isNotNull(), F.col("label") == "spam"))


def sms_spam_report(spark: SparkSession, base_dir: str) -> models.ClassifierResult:
    """Naive Bayes spam filter: predictions, confusion matrix and accuracy."""
    return models.naive_bayes_text(sms_cleanse(spark, base_dir), "message_id", "label",
                                   "message", seed=42, train_percent=70)


def sms_spam_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spam predictions of the held-out messages: ``message_id, label, prediction``."""
    return sms_spam_report(spark, base_dir).predictions


def save_spam_filter(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fit the spam filter on the training messages and save it in the new folder ``path``."""
    rows = sms_cleanse(spark, base_dir).where(F.col("label").isNotNull() & is_train("message_id", 42, 70))
    models.fit_naive_bayes_text(rows, "label", "message").save(path)


# Java's whitespace class: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"

SMS_CLEANSE_SQL = """
SELECT message_id,
       CASE WHEN label IS NULL THEN NULL WHEN label = 'spam' THEN 1.0 ELSE 0.0 END AS label,
       text AS message
FROM sms_messages
"""

SMS_TOKENS_SQL = f"""
SELECT message_id,
  CASE WHEN text = '' THEN ['']
       WHEN regexp_full_match(text, '{_WS}+') THEN CAST([] AS VARCHAR[])
       ELSE regexp_split_to_array(lower(regexp_replace(text, '{_WS}+$', '')), '{_WS}')
  END AS words
FROM sms_messages
"""

SMS_TRAIN_TEST_SPLIT_SQL = f"""
SELECT message_id, {split_bucket_sql('message_id')} < 70 AS is_train FROM sms_messages
"""

_WORDS = f"""
(SELECT unnest(regexp_split_to_array(lower(text), '{_WS}')) AS word FROM sms_messages)
"""

SMS_STOPWORD_FLAGS_SQL = f"""
SELECT w.word, w.word IN (SELECT word FROM stop_words WHERE word IS NOT NULL) AS is_stop
FROM (SELECT DISTINCT word FROM {_WORDS} WHERE word <> '') w
"""

SMS_CONTENT_WORD_COUNTS_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM {_WORDS}
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word
"""

SMS_SPAM_WORDS_SQL = f"""
WITH m AS (SELECT DISTINCT message_id, text, label = 'spam' AS spam
           FROM sms_messages WHERE label IS NOT NULL),
     w AS (SELECT DISTINCT message_id, text, spam, word
           FROM (SELECT message_id, text, spam,
                        unnest(regexp_split_to_array(lower(text), '{_WS}')) AS word FROM m))
SELECT word, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(*) FILTER (WHERE spam) AS BIGINT) AS spam_messages,
       COUNT(*) FILTER (WHERE spam) / COUNT(*) AS spam_share
FROM w
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word
"""
