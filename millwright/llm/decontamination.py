"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so no single
signature length suits all pairs. Items and documents are therefore partitioned by shingle count,
and the containment threshold is converted to a bottom-k MinHash length for each pair of partitions.
Candidate pairs whose signatures share a hash are verified against the actual shingles. Only built-in
Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from millwright.llm.columns import (
    document_key,
    materialize_before_explode,
    coalesce_to_empty,
)
from millwright.llm.workspace import workspace
from millwright.operators.joins import lookup_join
from millwright.sources.scratch import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-9
PARTITION_RATIO = 1.25
# Benchmarks with up to this many bytes of text are broadcast; larger ones use a salted join.
BROADCAST_TEXT_BYTES = 8 << 20


def contamination_report(
    docs: DataFrame, items: DataFrame, **search_options: float
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` matched, and best match's `item_id` and `containment`.

    See `find_contaminating_items` for `search_options` and edge cases. Containment ties are broken by the
    smallest item id. A clean document has a null `item_id` and a containment of 0.
    """
    best_item_id = F.min(struct((-col("containment")).alias("rank"), "item_id"))[
        "item_id"
    ]
    aggs = [
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("containment").alias("containment"),
    ]
    match_stats = stage(
        find_contaminating_items(docs, items, **search_options)
        .groupBy("doc")
        .agg(*aggs)
    )
    report = docs.select("doc_id", document_key().alias("doc")).join(
        match_stats, "doc", "left"
    )
    contaminated = col("n_items").isNotNull().alias("contaminated")
    return report.select(
        "doc_id", contaminated, "n_items", "item_id", "containment"
    ).fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **search_options: float
) -> DataFrame:
    """Drop the documents matched by `find_contaminating_items`, preserving all columns."""
    rows = docs.select(struct("*").alias("row"), document_key().alias("doc"))
    return rows.join(
        find_contaminating_items(docs, items, **search_options), "doc", "left_anti"
    ).select("row.*")


def find_contaminating_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Match each item (`item_id`, `text`) to the documents containing at least `min_containment` of its shingles.

    Returns `doc_id`, `item_id`, `containment` and the document key `doc`. Words are lowercased runs of letters
    and digits. The false negative rate for pairs exactly at the threshold is at most `miss_probability`.

    Texts are never truncated. A text with fewer than `shingle_words` words forms a single shingle, so such
    an item only matches a document with the same words. Null texts and texts without words match nothing.
    Null ids are preserved, rows are deduplicated on id and text, and an empty input yields no matches.
    Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")

    def min_overlap(size: Column) -> Column:
        return ceil(F.round(size * min_containment, 9))

    def sample_fraction(item_size: Column) -> Column:
        """Return the fraction of a document's hashes, smallest first, needed to stay within `miss_probability`."""
        return 1 - F.pow(
            miss_probability, 1 / min_overlap(_partition_bounds(item_size)[0])
        )

    texts = docs.select("doc_id", document_key().alias("doc"), "text")
    with workspace(docs.sparkSession) as work:
        items = _with_shingles(
            items.select("item_id", "text").distinct(), shingle_words
        ).select(
            struct("item_id", xxhash64("text").alias("version")).alias("item"),
            octet_length("text").alias("n_bytes"),
            _distinct_shingle_strings(col("shingles")).alias("item_shingles"),
            _sorted_shingle_hashes(col("shingles")).alias("hashes"),
        )
        size = F.size("hashes")
        items, min_item_size, n_bytes = work.measure(
            items.where(size > 0), F.min(size), F.sum("n_bytes")
        )

        def join_items(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
            if (n_bytes or 0) <= broadcast_bytes:
                return df.join(broadcast(lookup), join_key)
            return lookup_join(df, work.stage(lookup), [join_key], "doc", "inner")

        # Prefix filter: take one more hash than may be missing, so the smallest shared hash is always included.
        signature = F.slice("hashes", 1, (size - min_overlap(size) + 1).cast("int"))
        entries = items.select(
            explode(signature).alias("hash"),
            "item",
            sample_fraction(size).alias("share"),
        )
        index = entries.groupBy("hash").agg(
            collect_list(struct("item", "share")).alias("entries")
        )
        doc_signatures = _compute_signatures(
            texts, shingle_words, sample_fraction(lit(min_item_size or 1))
        )
        hits = join_items(doc_signatures, index, "hash").select(
            "doc_id", "doc", "rank", "ceiling", inline("entries")
        )
        hits = hits.where(col("rank") < col("share") * col("ceiling"))
        candidates = work.stage(hits.select("doc_id", "doc", "item").distinct())

        # Join on individual shingles so a document that quotes the whole benchmark is not rescanned for each item.
        candidate_docs = _with_shingles(
            texts.join(candidates, "doc", "left_semi"), shingle_words
        )
        candidate_docs = candidate_docs.select(
            materialize_before_explode(col("doc")).alias("doc"), "shingles"
        )
        actual = candidate_docs.select(
            "doc", explode(_distinct_shingle_strings(col("shingles"))).alias("shingle")
        )
        item_shingle = explode("item_shingles").alias("shingle")
        actual = join_items(actual, items.select(item_shingle).distinct(), "shingle")
        expected = join_items(candidates, items.select("item", "item_shingles"), "item")
        expected = expected.select(
            *candidates.columns, F.size("item_shingles").alias("whole"), item_shingle
        )
        overlaps = (
            expected.join(actual, ["doc", "shingle"], "left_semi")
            .groupBy(*candidates.columns, "whole")
            .count()
        )
        verified = overlaps.where(col("count") >= min_overlap(col("whole")))
        return stage(
            verified.selectExpr(
                "doc_id", "item.item_id", "count / whole AS containment", "doc"
            )
        )


def _compute_signatures(texts: DataFrame, width: int, fraction: Column) -> DataFrame:
    """Return one row per hash in each document's signature, whose length is `fraction` of its partition's `ceiling`.

    Hashes are uniformly distributed, so `rank` is estimated from the hash value, avoiding a sort per document.
    """
    df = texts.select("doc_id", "doc", _tokenize().alias("words")).withColumn(
        "size", _n_shingles(width)
    )
    df = df.withColumn(
        "ceiling", materialize_before_explode(_partition_bounds(col("size"))[1])
    )
    df = df.withColumn("start", explode(sequence(lit(0), col("size") - 1)))
    df = df.withColumn(
        "hash",
        xxhash64(*[get("words", col("start") + offset) for offset in range(width)]),
    )
    df = df.withColumn("rank", (col("hash") / 2.0**64 + 0.5) * col("size"))
    return df.where(col("rank") < fraction * col("ceiling")).select(
        "doc_id", "doc", "ceiling", "rank", "hash"
    )


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the geometric size partition containing `size`."""
    # Keep this non-nullable, or Spark infers a null filter from later comparisons and tokenises each text again.
    partition = coalesce(floor(log(PARTITION_RATIO, size)), lit(0))
    return F.pow(PARTITION_RATIO, partition), F.pow(PARTITION_RATIO, partition + 1)


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Add a `shingles` column with one struct of words per position in `text`."""
    shifted = [
        F.slice("words", start + 1, _n_shingles(width)).alias(f"word_{start}")
        for start in range(width)
    ]
    return df.withColumn("words", _tokenize()).withColumn(
        "shingles", arrays_zip(*shifted)
    )


def _tokenize() -> Column:
    return array_remove(
        split(lower(coalesce_to_empty("text")), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def _n_shingles(width: int) -> Column:
    return greatest(F.size("words") - width + 1, lit(1))


def _sorted_shingle_hashes(shingles: Column) -> Column:
    return sort_array(
        array_distinct(transform(shingles, lambda shingle: xxhash64(shingle)))
    )


def _distinct_shingle_strings(shingles: Column) -> Column:
    return array_distinct(shingles.cast("array<string>"))
