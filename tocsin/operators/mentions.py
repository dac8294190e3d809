"""Match texts against a phrase dictionary of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.text import words
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import materialize, materialize_with_metrics

# Estimate used only to choose a join strategy; longer texts are still searched in full.
_WORDS_PER_TEXT = 20


def normalize_phrase(phrase: Column | str) -> Column:
    """Normalize a phrase for matching: lowercase words separated by single spaces."""
    return F.array_join(words(phrase), " ")


def find_mentions(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Return each row once per dictionary ``phrase`` found as consecutive words in ``text_col``.

    ``text_col`` is dropped from the result, and the other columns must identify a row. N-grams are
    generated only at words that start a dictionary phrase, and only for those phrases' lengths.
    """
    key_cols = [name for name in df.columns if name != text_col]
    phrases, metrics = materialize_with_metrics(
        dictionary.select("phrase").distinct(),
        longest=F.expr("max(size(split(phrase, ' ')))"),
    )
    first_word_index = phrases.groupBy(
        F.substring_index("phrase", " ", 1).alias("word")
    ).agg(F.expr("collect_set(size(split(phrase, ' '))) AS lengths"))
    tokenized = df.select(*key_cols, words(text_col).alias("words"))
    # Limit each token's lookahead to the length of the longest phrase.
    lookahead = f"array_join(slice(words, start + 1, {max(metrics['longest'] or 1, 1)}), ' ') AS ahead"
    tokens = tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))
    tokens = tokens.selectExpr(*key_cols, "word", lookahead)
    ngrams = materialize(
        skew_aware_join(
            tokens,
            materialize(first_word_index),
            "word",
            "inner",
            fan_out=_WORDS_PER_TEXT,
        )
        .selectExpr("*", "explode(lengths) AS length")
        .selectExpr(*key_cols, "substring_index(ahead, ' ', length) AS phrase")
    )
    return skew_aware_join(ngrams, phrases, "phrase", "left_semi").distinct()
