"""Find all string pairs at edit distance 1 without a cross join.

Two different strings are one edit apart if and only if deleting a character from one gives the
other, or deleting the same position from both gives the same string. Each string is therefore keyed
by itself and by its single-character deletions, and an equi-join on those keys finds the pairs.
Barring hash collisions, there are no false positives, even when many strings share a long prefix
or suffix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text outside the edited block is hashed once per block instead of once per deletion.
BLOCK = 256


def one_edit_apart(strings: DataFrame) -> DataFrame:
    """Return the unique pairs (``text_a``, ``text_b``) at edit distance 1.

    ``strings`` must have one row per ``text``, with a unique ``text_id``. It is read several times.
    """
    deletions = (
        _build_blocking_keys(strings, BLOCK)
        .where("inside != ''")
        .selectExpr("*", "explode(sequence(1, length(inside))) AS deleted")
        .withColumn("inside", F.expr("overlay(inside PLACING '' FROM deleted FOR 1)"))
    )
    originals = _build_blocking_keys(strings, BLOCK - 1).withColumn("deleted", F.lit(0))
    keys = deletions.unionByName(originals).selectExpr(
        "xxhash64(outside, inside) AS key", "deleted", "text_id"
    )
    edit_condition = "a.deleted = b.deleted AND a.text_id < b.text_id OR a.deleted = 0 AND b.deleted > 0"
    # Force a sort-merge join: the optimizer underestimates the exploded keys and may broadcast them.
    pairs = (
        keys.alias("a")
        .join(
            keys.alias("b").hint("merge"),
            F.expr(f"a.key = b.key AND ({edit_condition})"),
        )
        .selectExpr(
            "least(a.text_id, b.text_id) AS id_a",
            "greatest(a.text_id, b.text_id) AS id_b",
        )
        .distinct()
    )
    for side in "ab":
        texts = strings.selectExpr(f"text_id AS id_{side}", f"text AS text_{side}")
        pairs = pairs.join(texts, f"id_{side}")
    return pairs.where(F.levenshtein("text_a", "text_b", 1) == 1).select(
        "text_a", "text_b"
    )


def _build_blocking_keys(strings: DataFrame, width: int) -> DataFrame:
    """Return each block's first ``width`` characters and a hash of the rest of the string."""
    blocks = strings.selectExpr(
        "*", f"explode(sequence(0, length(text), {BLOCK})) AS start"
    )
    return blocks.selectExpr(
        "text_id",
        f"xxhash64(start, left(text, start), substr(text, start + {width} + 1)) AS outside",
        f"substr(text, start + 1, {width}) AS inside",
    )
