"""Near-duplicate detection using SimHash fingerprints, joined on the anchor points of a covering code.

The anchors are the codewords of the length-63 Hamming code, which has covering radius 1: the low 63 bits of
any fingerprint are within one bit flip of exactly one anchor, its home anchor. A fingerprint within Hamming
distance `d` of another is therefore within `1 + d` of the other's home anchor, so replicating each fingerprint
to all anchors within that distance finds every similar pair (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Fingerprints are deduplicated first, so no anchor can become a hot key for any corpus: each is the home anchor
of at most 128 fingerprints, and the number of comparisons grows linearly with the number of documents.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.llm.columns import (
    select_id_and_text,
    extract_matches,
    text_hash,
    ngram_arrays,
)
from spanlake.llm.components import find_connected_components
from spanlake.llm.tables import broadcast_if_small
from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.sources.scratch import Scratch

_CHECK_BITS = 6
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
# Each fingerprint fans out to about 330 anchors at distance 2 and 5,000 at distance 3; at 4 it would be 60,000.
_MAX_HAMMING_DISTANCE = 3


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `text_hash`, `fingerprint` (long), `component_id` (the group's smallest `doc_id`) and
    `is_first`, which marks the first row of each group ordered by id, then `text_hash`. Rows with the same id
    and text are deduplicated. Null ids sort last, and texts without words form a regular group.
    """
    scratch = Scratch(docs.sparkSession)
    fingerprints, metrics = scratch.keep_measured(
        compute_fingerprints(docs, shingle_words), rows=F.count("*")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct_df = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = find_connected_components(
        find_similar_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    groups = look_up(
        components.drop("first"),
        representatives,
        ["root"],
        detect_hot_keys(roots, "root"),
    )

    hot_keys = detect_hot_keys(fingerprints, "fingerprint", count=metrics["rows"])
    return look_up(fingerprints, groups, ["fingerprint"], hot_keys).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each `find_near_duplicates` group, with all columns. Texts are shuffled at most once.

    Ties between rows with the same id and text are broken by the JSON sort order of their remaining columns.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    keyed_df = groups.select(F.struct("doc_id", "text_hash").alias("key"), "is_first")
    flags_df, metrics = Scratch(docs.sparkSession).keep_measured(
        keyed_df, keys=F.count("*")
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    if docs.count() > metrics["keys"]:
        dedup_window = Window.partitionBy("key").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
        rows = rows.withColumn("repeat", F.row_number().over(dedup_window)).filter(
            "repeat = 1"
        )
    return rows.join(
        broadcast_if_small(flags_df.filter("NOT is_first").select("key")),
        "key",
        "left_anti",
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and `fingerprint`, the strict bitwise majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Repeated shingles count each time, a text with fewer than `shingle_words`
    words forms a single shingle, and a text without words has fingerprint 0.
    """
    lower_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_df = select_id_and_text(docs, text_hash()).select(
        "doc_id", "text_hash", extract_matches(lower_text).alias("words")
    )
    shingles = words_df.select(
        "doc_id",
        "text_hash",
        F.inline_outer(F.arrays_zip(*ngram_arrays("words", shingle_words))),
    )
    hashed = F.when(
        F.isnotnull("word0"), F.xxhash64(F.concat_ws(" ", *shingles.columns[2:]))
    ).otherwise(0)
    majority = " | ".join(
        f"shiftleft(bigint(2 * sum(hash >> {bit} & 1) > count(*)), {bit})"
        for bit in range(64)
    )
    return (
        shingles.withColumn("hash", hashed)
        .groupBy("doc_id", "text_hash")
        .agg(F.expr(majority).alias("fingerprint"))
    )


def find_similar_pairs(distinct_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return each pair within Hamming distance `max_distance` once, given distinct `fingerprint` values.

    A pair would match at both of its home anchors, so each fingerprint skips anchors smaller than its own.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}")
    spark = distinct_df.sparkSession
    low_bits = F.col("fingerprint").bitwiseAND(2**_CODE_BITS - 1)
    home_anchor = low_bits.bitwiseXOR(
        F.expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome - 1))")
    )
    anchored_df = distinct_df.select(
        "fingerprint", _syndrome("fingerprint").alias("syndrome")
    ).withColumn("home", home_anchor)

    # Repartition explicitly: the input is small before the fan-out, so its size understates the parallelism needed.
    probe_df = (
        anchored_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
        )
        .join(
            F.broadcast(_build_flip_masks(spark, _COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .withColumn("anchor", low_bits.bitwiseXOR(F.col("flips")))
        .filter("anchor >= home")
        .select("anchor", F.col("fingerprint").alias("visitor"))
    )
    build_df = anchored_df.select(
        F.col("home").alias("anchor"), F.col("fingerprint").alias("resident")
    )
    not_home_anchor = (
        f"bit_count((visitor ^ anchor) & {2**_CODE_BITS - 1}) > {_COVERING_RADIUS}"
    )
    return (
        probe_df.join(build_df.hint("shuffle_hash"), "anchor")
        .filter(
            f"bit_count(visitor ^ resident) <= {max_distance} AND (visitor < resident OR {not_home_anchor})"
        )
        .select("visitor", "resident")
    )


def _syndrome(column: str) -> Column:
    """Return the Hamming syndrome: 0 for an anchor, otherwise the 1-based position of the bit to flip to reach one."""
    masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if bit + 1 >> check & 1)
        for check in range(_CHECK_BITS)
    )
    return F.expr(
        " + ".join(
            f"bit_count({column} & {mask}L) % 2 * {1 << check}"
            for check, mask in enumerate(masks)
        )
    )


def _build_flip_masks(spark: SparkSession, max_flips: int) -> DataFrame:
    """Build all `flips` masks of up to `max_flips` bits. Each maps any value with the same `syndrome` to an anchor.

    This produces 41,728 rows for three bits, and 637,393 for the four bits needed at the maximum distance.
    """

    def add_higher_bit(masks: DataFrame, _) -> DataFrame:
        higher_bits = f"filter(transform(sequence(0, {_CODE_BITS - 1}), bit -> shiftleft(1L, bit)), bit -> bit > flips)"
        exploded_df = masks.withColumn(
            "bit",
            F.expr(
                f"explode(if(flips = 0, array_prepend({higher_bits}, 0L), {higher_bits}))"
            ),
        )
        return exploded_df.selectExpr("flips | bit AS flips")

    masks = reduce(
        add_higher_bit, range(max_flips), spark.range(0, 1, 1, 1).toDF("flips")
    )
    return masks.withColumn("syndrome", _syndrome("flips"))
