"""Message text: words, hashed term counts, TF-IDF weights and stop words.

Words come from lower-casing the text and cutting it at every whitespace
character. Consecutive whitespace leaves empty words between, a leading
whitespace an empty first word; trailing empty words are dropped, and an
empty text is a single empty word.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import DEFAULT_NUM_BUCKETS
from quarry.operators.joins import bounded_broadcast


# One whitespace character as Java's regular expressions define it: space,
# tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def words_of(text: str | Column) -> Column:
    """The words of a text as built-in expressions, identical to the ML
    ``Tokenizer`` (lower-case, then split at each whitespace character,
    trailing empty words dropped) but open to the optimizer and code
    generation: an empty text is one empty word, an all-whitespace text none.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed_end = F.regexp_replace(F.lower(t), WHITESPACE + r"+\z", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(t.rlike("^" + WHITESPACE + r"+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed_end, WHITESPACE, -1)))


def tokenize(df: DataFrame, text: str = "text", words: str = "words") -> DataFrame:
    """Add the ``words`` array of ``text``."""
    return df.withColumn(words, words_of(text))


def message_words(df: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """One row per word occurrence: ``key, word`` (empty words included)."""
    # explode_outer keeps the optimizer from adding a size filter that would
    # split every text a second time; the one null it emits for a text
    # without words is dropped here.
    return (tokenize(df.select(key, text), text, "words")
            .select(key, F.explode_outer("words").alias("word"))
            .where(F.col("word").isNotNull()))


def sparse_entries(vector: str) -> Column:
    """The (index, value) pairs of a sparse ML vector column as an array of
    structs ``bucket int, count double``.

    A vector's stored form is a struct of type, size, indices and values;
    rendering it as JSON and reading it back exposes the indices and values
    to built-in array functions without a Python UDF.
    """
    parsed = F.from_json(F.to_json(F.struct(F.col(vector).alias("v"))),
                         "v struct<indices: array<int>, values: array<double>>")
    return F.arrays_zip(parsed["v"]["indices"].alias("bucket"),
                        parsed["v"]["values"].alias("count"))


def _hashed(df: DataFrame, key: str, text: str, num_buckets: int) -> DataFrame:
    words = tokenize(df.select(key, text), text, "_words")
    return HashingTF(inputCol="_words", outputCol="_tf",
                     numFeatures=num_buckets).transform(words).select(key, "_tf")


def _entries(df: DataFrame, key: str, vector: str, value: str) -> DataFrame:
    return (df.select(key, F.explode(sparse_entries(vector)).alias("e"))
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.count").alias(value)))


def term_counts(df: DataFrame, key: str = "message_id", text: str = "text",
                num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """Words per hashed bucket of each message: ``key, bucket, count`` (double).

    The bucket of a word is the 32-bit MurmurHash3 (x86, seed 42) of its
    UTF-8 bytes, non-negative modulo ``num_buckets``: the hashing of the ML
    ``HashingTF`` stage, which does the counting per message. The counts
    come out already combined per message, so no shuffle is needed.
    """
    return _entries(_hashed(df, key, text, num_buckets), key, "_tf", "count")


def tfidf(df: DataFrame, key: str = "message_id", text: str = "text",
          num_buckets: int = DEFAULT_NUM_BUCKETS) -> DataFrame:
    """Term counts weighted by ``ln((D + 1) / (df + 1))``: ``key, bucket, weight``.

    ``D`` is the number of rows of ``df`` and ``df`` the number of them with a
    word in the bucket. The ML ``IDF`` stage counts both in one pass, adding
    per-task vectors of ``num_buckets`` document frequencies in a tree, and
    scales each message's counts; a bucket in every message keeps its entry
    with weight 0.0.
    """
    hashed = _hashed(df, key, text, num_buckets)
    model = IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=0).fit(hashed)
    return _entries(model.transform(hashed), key, "_tfidf", "weight")


def _stop_list(stop_words: DataFrame) -> DataFrame:
    return bounded_broadcast(stop_words.select("word").where(F.col("word").isNotNull())
                             .distinct(), bound_by=stop_words)


def stopword_flags(df: DataFrame, stop_words: DataFrame, key: str = "message_id",
                   text: str = "text") -> DataFrame:
    """Each distinct non-empty word with ``is_stop``: exact, case-sensitive
    membership in the stop list."""
    words = (message_words(df, key, text).select("word")
             .where(F.col("word") != "").distinct())
    stop = _stop_list(stop_words).select(F.col("word").alias("stop_word"))
    return (words.join(stop, words["word"] == stop["stop_word"], "left")
            .select("word", F.col("stop_word").isNotNull().alias("is_stop")))


def content_word_counts(df: DataFrame, stop_words: DataFrame, key: str = "message_id",
                        text: str = "text") -> DataFrame:
    """Occurrences of every non-empty word not in the stop list: ``word, occurrences``.

    Stop words are removed by a broadcast anti-join before counting, so the
    most frequent words never reach the shuffle.
    """
    words = message_words(df, key, text).select("word").where(F.col("word") != "")
    return (words.join(_stop_list(stop_words), "word", "left_anti")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_spam_shares(df: DataFrame, stop_words: DataFrame, is_spam: Column,
                     key: str = "message_id", text: str = "text") -> DataFrame:
    """How strongly each content word points to spam:
    ``word, messages, spam_messages, spam_share``.

    ``is_spam`` is a boolean over the rows of ``df``; rows where it is null
    (unlabelled messages) are left out. A message counts once per word however
    often the word appears in it, and exact repeated rows count once. Every
    non-empty word outside the stop list is reported.

    Repeated rows collapse in a map-side partial aggregate, each text's words
    are de-duplicated inside its own row (``array_distinct``), stop words go by
    a broadcast anti-join, and the per-word counts are combined map-side before
    the one shuffle on ``word``, so a word found in most messages never piles
    up in one task.
    """
    rows = (df.select(key, text, is_spam.alias("_spam"))
            .where(F.col("_spam").isNotNull()).dropDuplicates())
    words = (rows.select("_spam", F.explode(F.array_distinct(words_of(text))).alias("word"))
             .where(F.col("word") != ""))
    return (words.join(_stop_list(stop_words), "word", "left_anti")
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("_spam"), 1)).alias("spam_messages"))
            .withColumn("spam_share", F.col("spam_messages") / F.col("messages")))
