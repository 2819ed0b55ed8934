"""Removing lines that repeat an earlier line of the corpus, exactly or but for one character.

Near repeats are found by a deletion-neighbourhood join. A line's variants are the line without one
character and the line itself, each tagged with the position of the gap. Lines with an equal variant
are all within one edit of each other, so comparing each with the earliest of them is enough.

A variant can only be shared if some other line agrees on everything outside the block of characters
around its gap. That is tested first, on quarters and then on short blocks, and only the variants of
blocks that pass are emitted. No match is lost by this. Everything here is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    flatten,
    floor,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from millwright.llm.columns import document_key, fingerprint, materialize_before_explode
from millwright.llm.workspace import Workspace, workspace
from millwright.sources.scratch import stage

MAX_EDITS = 1
MIN_CHARS = 20
COARSE_BLOCKS = 4
MAX_BLOCKS = 64
MAX_BLOCK_CHARS = 256
# Blocks are laid out on lengths rounded down to this step, so most lines need only one layout.
LENGTH_STEP = 8


def dedupe_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per row: `doc_id`, the `text` without its repeated lines, `n_lines` before and `n_removed`.

    Lines end at "\\n". A line goes if an earlier line of the input, by `doc_id` and then position, is
    equal to it, or is one insertion, deletion or substitution away while both have `min_chars`
    characters. Lines of any length are compared whole. Blank lines always stay.

    A null text stays null and has no lines. Rows without id come last, and rows that share an id are
    ordered by a hash of their text. Rows equal in id and text are one document, and each gets its
    result. No rows give none. Other columns are ignored.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), min_chars).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with all their columns and the text of `dedupe_lines`, except those that it left blank."""
    remaining = _with_deduplicated_text(docs, min_chars).where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_filled"))
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, min_chars: int) -> DataFrame:
    removals = _find_lines_to_remove(
        docs.select(materialize_before_explode(document_key()).alias("doc"), "text"),
        min_chars,
    )
    rows = docs.select(struct("*").alias("row"), document_key().alias("doc")).join(
        removals, "doc", "left"
    )
    lines = col("lines")
    removed = coalesce("removed", array().cast("array<int>"))
    kept = array_except(sequence(lit(0), F.size(lines) - 1), removed)
    return rows.withColumn("lines", split("row.text", "\n")).select(
        "row",
        array_join(transform(kept, lambda number: lines[number]), "\n").alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        array_size(F.filter(lines, _is_non_blank)).alias("n_filled"),
        F.size(removed).cast("long").alias("n_removed"),
    )


def _find_lines_to_remove(texts: DataFrame, min_chars: int) -> DataFrame:
    """Per document that loses lines, their numbers. A `place` is a document and a line number."""
    line = col("line")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    ).where(_is_non_blank(line))
    lines = lines.select(
        struct("doc", "number").alias("place"), line, F.length(line).alias("size")
    )
    outlines = when(
        col("size") >= min_chars, _split_into_blocks(coarse=True)["outline"]
    )
    with workspace(texts.sparkSession) as work:
        prints = work.stage(
            lines.select(
                "place", fingerprint(line).alias("print"), outlines.alias("outlines")
            )
        )
        distinct = work.summarise(
            prints,
            "print",
            F.min("place").alias("first"),
            first("outlines").alias("outlines"),
        )
        copies = distinct.where(col("group_size") > 1).attach(
            prints.select("print", "place"), "place"
        )
        suspects = _find_candidate_lines(work, distinct.table, texts)
        places = (
            copies.where("place > first")
            .select("place")
            .union(_find_near_duplicate_lines(work, suspects))
        )
        return stage(
            places.select("place.*")
            .groupBy("doc")
            .agg(collect_set("number").alias("removed"))
        )


def _find_candidate_lines(
    work: Workspace, distinct: DataFrame, texts: DataFrame
) -> DataFrame:
    """Place and text of the distinct lines that agree with another one outside one quarter."""
    outlines = distinct.select("first", explode("outlines").alias("outline"))
    shared = work.summarise(outlines, "outline", larger_than=1).attach(
        outlines, "first"
    )
    wanted = shared.groupBy(col("first.doc").alias("doc")).agg(
        collect_set("first.number").alias("numbers")
    )
    found = texts.join(work.stage(wanted), "doc").withColumn(
        "lines", materialize_before_explode(split("text", "\n"))
    )
    found = found.withColumn("number", explode("numbers"))
    return work.stage(
        found.selectExpr(
            "struct(doc, number) AS place", "lines[number] AS line"
        ).distinct()
    )


def _find_near_duplicate_lines(work: Workspace, suspects: DataFrame) -> DataFrame:
    """Places of the suspects that are within the edit bound of an earlier one."""
    blocks = _find_shared_blocks(work, suspects)
    variants = blocks.withColumn(
        "variant", explode(_edit_variant_hashes(col("outline"), col("line")))
    )
    matches = work.summarise(
        variants, "variant", F.min("place").alias("first"), larger_than=1
    )
    pairs = (
        matches.attach(variants, "place")
        .where("place > first")
        .groupBy("place", "first")
    )
    pairs = pairs.agg(F.min(struct("head", "tail")).alias("block"))
    compared = pairs.join(suspects, "place").join(
        suspects.toDF("first", "first_line"), "first"
    )
    return compared.where(
        _within_edit_distance("line", "first_line", col("block"))
    ).select("place")


def _find_shared_blocks(work: Workspace, suspects: DataFrame) -> DataFrame:
    """Narrow each `line` down to the short blocks whose surroundings, the `outline`, another line shares.

    `head` and `tail` count the characters cut off. The blocks of a very long line are divided again,
    each time into `MAX_BLOCKS`, so that the work stays in proportion to its length.
    """
    shared = suspects.withColumns(dict.fromkeys(("outline", "head", "tail"), lit(0)))
    while True:
        blocks = shared.withColumn("size", F.length("line")).withColumn(
            "block", explode(_split_into_blocks(coarse=False))
        )
        blocks = work.stage(
            blocks.select(
                "place",
                xxhash64("outline", "block.outline").alias("outline"),
                *[
                    (col(end) + col("block")[end]).alias(end)
                    for end in ("head", "tail")
                ],
                _extract_block_text("line", col("block")).alias("line"),
            )
        )
        shared = work.summarise(blocks, "outline", larger_than=1).attach(
            blocks, "place"
        )
        shared, n_long = work.measure(
            shared.select(blocks.columns), count_if(F.length("line") > MAX_BLOCK_CHARS)
        )
        if not n_long:
            return shared


def _within_edit_distance(one: str, other: str, block: Column) -> Column:
    """Whether two lines are equal around a block and close enough inside it.

    Equal ends do not change an edit distance, and `levenshtein` takes quadratic time even under a threshold.
    """
    same_head = left(one, block["head"]) == left(other, block["head"])
    same_tail = right(one, block["tail"]) == right(other, block["tail"])
    return (
        when(
            same_head & same_tail,
            levenshtein(
                _extract_block_text(one, block),
                _extract_block_text(other, block),
                MAX_EDITS,
            ),
        )
        >= 0
    )


def _extract_block_text(line: str, block: Column) -> Column:
    return substr(
        line, block["head"] + 1, F.length(line) - block["head"] - block["tail"]
    )


def _split_into_blocks(coarse: bool) -> Column:
    """Per block of `line`: how many characters lie before and after it, and their hash, the `outline`.

    A line takes the layouts of its own `size` and of one less, so it shares one with every line that
    is one edit away. It has about as many fine blocks as each has characters, up to `MAX_BLOCKS`.
    """
    line, size = col("line"), col("size")

    def laid_out(length: Column) -> Column:
        count = (
            lit(COARSE_BLOCKS)
            if coarse
            else least(floor(sqrt(length)) + 1, lit(MAX_BLOCKS))
        )

        def block(index: Column) -> Column:
            head = floor(length.cast("long") * index / count).cast("int")
            tail = length - floor(length.cast("long") * (index + 1) / count).cast("int")
            outline = xxhash64(
                length, index, substr(line, lit(1), head), substr(line, size - tail + 1)
            )
            return struct(
                outline.alias("outline"), head.alias("head"), tail.alias("tail")
            )

        return transform(sequence(lit(0), count - 1), block)

    lengths = array_distinct(
        array(*[length - length % LENGTH_STEP for length in (size, size - 1)])
    )
    return flatten(transform(lengths, laid_out))


def _edit_variant_hashes(outline: Column, inside: Column) -> Column:
    """Hashes of the line with a gap at each position of a block: in place of a character, or between two."""

    def with_gap(at: Column) -> Column:
        shortened = concat(substr(inside, lit(1), at), substr(inside, at + 2))
        return array_distinct(
            array(xxhash64(outline, at, shortened), xxhash64(outline, at, inside))
        )

    return flatten(transform(sequence(lit(0), F.length(inside)), with_gap))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")
