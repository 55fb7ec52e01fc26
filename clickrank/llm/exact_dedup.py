"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass adds all text hashes to a counting Bloom filter and keeps the cells with a count above one. In the second
pass, a row that maps to any other cell is guaranteed to be unique and skips the shuffle. Only the remaining candidates
(true duplicates plus about 1% of the unique rows) are shuffled and compared by SHA-256.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickrank.sources.workspace import materialise

# Only repeated cells are broadcast, folded into at most this many 64-bit words. This is sized for about ten million
# duplicate groups. Beyond that, more unique rows are shuffled as false positives, but the result stays exact.
MAX_FILTER_WORDS = 1 << 22

_COUNTING_WORDS_PER_ROW = 4
_REPEATED_CELLS_PER_WORD = 10
_CELLS_PER_ROW = 3
_SALTS = 256


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row, without shuffling text.

    Full texts are compared without normalisation, and null is treated as empty. Exactly one row per group is kept: the
    one with the largest id, even if that row is repeated. Null ids sort lowest. Empty input produces empty output, and
    other columns are ignored.
    """
    digests = materialise(
        docs.select("doc_id", sha2(_text("text"), 256).alias("text_sha256"))
    )
    unique, candidates = split_by_bloom_filter(
        digests, xxhash64("text_sha256"), max_filter_words
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    flagged = singletons.unionByName(_with_group_totals(candidates))
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names.

    Partial aggregation emits one row per group from each task, so heavily duplicated text does not create a hot key.
    """
    rows = docs.select(struct("*").alias("row"))
    unique, candidates = split_by_bloom_filter(
        rows, xxhash64(_text("row.text")), max_filter_words
    )
    deduped = candidates.groupBy(sha2(_text("row.text"), 256)).agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique.union(deduped.select("row")).select("row.*")


def split_by_bloom_filter(
    df: DataFrame, key: Column, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split by a 64-bit ``key`` into guaranteed unique rows and duplicate candidates, without shuffling either."""
    # All cells for a key are in the same word, so a probe is a single lookup.
    word_index = shiftrightunsigned("_key", 6 * _CELLS_PER_ROW) % (
        _COUNTING_WORDS_PER_ROW * df.count() + 1
    )
    bits = [
        expr(f"shiftleft(1L, int(shiftright(_key, {6 * cell}) & 63))")
        for cell in range(_CELLS_PER_ROW)
    ]
    keyed = df.withColumn("_key", key)

    cells = keyed.select(
        word_index.alias("_word"), explode(array_distinct(array(*bits))).alias("_bit")
    )
    repeated = materialise(
        cells.groupBy("_word", "_bit").count().filter(col("count") > 1)
    )
    num_words = min(max_words, repeated.count() // _REPEATED_CELLS_PER_WORD + 1)
    bitset = repeated.groupBy((col("_word") % num_words).alias("_word")).agg(
        bit_or("_bit").alias("_repeated")
    )

    probed = keyed.join(
        broadcast(materialise(bitset)), word_index % num_words == col("_word"), "left"
    )
    mask = functools.reduce(lambda left, right: left.bitwiseOR(right), bits)
    is_candidate = coalesce("_repeated", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(~is_candidate).select(df.columns), probed.filter(
        is_candidate
    ).select(df.columns)


def _text(column_name: str) -> Column:
    return coalesce(column_name, lit(""))


def _with_group_totals(digests: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, salting the aggregation and join to reduce skew."""
    keys = ["text_sha256", "salt"]
    salted = digests.withColumn("salt", pmod(xxhash64("doc_id"), lit(_SALTS)))
    window = Window.partitionBy("text_sha256")
    totals = (
        salted.groupBy(keys)
        .agg(F.max("doc_id").alias("largest"), count("*").alias("size"))
        .select(
            *keys,
            F.max("largest").over(window).alias("keep_id"),
            F.sum("size").over(window).alias("group_size"),
        )
    )
    is_first_row = (
        row_number().over(Window.partitionBy(keys).orderBy(desc("doc_id"))) == 1
    )
    is_kept = is_first_row & col("doc_id").eqNullSafe(col("keep_id"))
    return salted.join(totals, keys).withColumn("kept", is_kept).drop("salt")
