"""Sentence sentiment over conversation turns (``conversations``), scored from a lexicon table.

A sentence's score is the mean polarity of its lexicon words (in [-1, 1])
and its magnitude the sum of their absolute polarities, the same two numbers
a hosted sentiment scorer returns.  The lexicon is a small table joined by
word; callers can pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.join import estimated_bytes
from cairn.session import read_table

# A small default lexicon of common English, French, German and Spanish sentiment words by polarity.
LEXICON = {
    1.0: ["excellent", "love", "wonderful", "best", "perfect", "super", "toll", "genial"],
    0.5: ["good", "great", "happy", "nice", "thanks", "thank", "helpful", "bon", "bien", "merci", "gut", "danke",
          "bueno", "gracias"],
    -0.5: ["bad", "sad", "poor", "wrong", "problem", "leider", "falsch", "mal", "malo", "triste", "problema"],
    -1.0: ["terrible", "awful", "hate", "worst", "angry", "useless", "broken", "mauvais", "schlecht"],
}


def default_lexicon(spark: SparkSession) -> DataFrame:
    rows = [(word, polarity) for polarity, words in LEXICON.items() for word in words]
    return spark.createDataFrame(rows, "word string, polarity double")


def sentence_sentiment(turns: DataFrame, text: str, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """One row per sentence with its score and magnitude.

    Sentences come from Spark's ``sentences`` splitter; words are lower-cased
    and joined to the lexicon, broadcast when its estimated size is small.
    """
    sents = turns.select(*keys, F.posexplode(F.sentences(F.col(text))).alias("sentence_idx", "words"))
    words = sents.select(*keys, "sentence_idx", F.explode("words").alias("word")).withColumn(
        "word", F.lower("word"))
    small = estimated_bytes(lexicon) <= 64 << 20
    hits = words.join(F.broadcast(lexicon) if small else lexicon, "word")
    scored = hits.groupBy(*keys, "sentence_idx").agg(
        F.avg("polarity").alias("score"), F.sum(F.abs("polarity")).alias("magnitude"))
    return sents.select(*keys, "sentence_idx").join(scored, [*keys, "sentence_idx"], "left").fillna(
        0.0, ["score", "magnitude"])


def conversation_sentiment(spark: SparkSession, data_dir: str, min_magnitude: float = 0.75,
                           lexicon: DataFrame | None = None, by: str = "role") -> DataFrame:
    """Mean score and magnitude of intense sentences (magnitude >= 0.75) per speaker role."""
    turns = read_table(spark, data_dir, "conversations").filter(F.col("text").isNotNull())
    s = sentence_sentiment(turns, "text", ["conv_id", "turn", by], lexicon or default_lexicon(spark))
    intense = s.filter(F.col("magnitude") >= min_magnitude)
    return intense.groupBy(by).agg(F.count(F.lit(1)).alias("n_sentences"),
                                   F.avg("score").alias("mean_score"),
                                   F.avg("magnitude").alias("mean_magnitude"))
