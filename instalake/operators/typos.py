"""Join keys for matching texts within one typo of each other, without pairwise comparison.

A typo inserts, deletes or replaces one character and involves no ASCII digit, since digits distinguish models.
A gap is either a position between two characters or one deleted non-digit character, and it is keyed by the prefix
and suffix around it. Two different texts are one typo apart if and only if they share a gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    char_length,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.skew import estimate_partition_count

GAP_KEY_COLUMNS = ("digits", "before", "after")


def generate_gap_keys(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row with `id_col` and `GAP_KEY_COLUMNS` for each gap in each text.

    `before` and `after` are running XORs of hashes of (character, distance from that end of the text), so the cost
    is linear in the text's length. `digits`, which no typo changes, further reduces the risk of hash collisions.
    """
    prepared = with_columns_evaluated_once(
        texts.select(id_col, text_col).repartition(
            estimate_partition_count(texts), id_col
        ),
        digits=xxhash64(regexp_replace(text_col, "[^0-9]+", "")),
        length=char_length(text_col),
    )
    chars_with_sentinel = array_append(split(text_col, ""), lit(None).cast("string"))
    exploded = prepared.select(
        id_col,
        "digits",
        "length",
        posexplode(chars_with_sentinel).alias("place", "character"),
    )
    character = col("character")

    def hash_character(distance: Column) -> Column:
        return when(character.isNotNull(), xxhash64(character, distance)).otherwise(0)

    def running_xor(hashes: Column, frame_end: int) -> Column:
        window = (
            Window.partitionBy(id_col)
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return bit_xor(hashes).over(window)

    forward_hash = hash_character(col("place"))
    backward_hash = hash_character(col("length") - col("place"))
    prefix_hash = running_xor(forward_hash, Window.currentRow).bitwiseXOR(forward_hash)
    suffix_hash = running_xor(backward_hash, Window.unboundedFollowing).bitwiseXOR(
        running_xor(backward_hash, Window.currentRow)
    )
    suffix_with_char = col("rest").bitwiseXOR(backward_hash)
    suffix_without_char = when(~character.between("0", "9"), col("rest"))
    return (
        exploded.withColumns({"before": prefix_hash, "rest": suffix_hash})
        .select(
            id_col,
            "digits",
            "before",
            explode(array(suffix_with_char, suffix_without_char)).alias("after"),
        )
        .where(isnotnull("after"))
    )
