"""Remove exact and near-duplicate lines across a corpus, without running Python on the executors.

Uses Pass-Join (Li et al., 2011). If a line is split into ``max_edits + 1`` segments, any line within
that edit distance contains one of the segments unchanged at nearly the same position. Lines are
indexed by segment, and probe the indexes for their own and slightly shorter lengths with the few
substrings that could match. Only hashes are shuffled until a probe finds a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tableferry.llm.arrays import WHITESPACE
from tableferry.llm.edit_distance import (
    edit_distance,
    may_be_within_distance,
    parity_signature,
)
from tableferry.llm.tables import fingerprint, filter_by_ids, persist_result, workspace
from tableferry.operators.frames import prepare_for_skew_join, with_computed
from tableferry.storage import ScratchSpace

# Segment widths are rounded down to this many leading bits, so lines of similar length share an index.
_WIDTH_BITS = 4
# Minimum bucket size at which it is worth prefiltering by signature before comparing texts.
_CROWDED_BUCKET_SIZE = 4
_LINE_COLUMNS = ["place", "line", "length", "signature"]


@dataclass(frozen=True)
class LineMatch:
    """Lines match if they are equal, or both have at least ``min_length`` code points and are within ``max_edits``.

    The other fields only affect performance. A segment shared by more than ``lines_per_task`` lines is
    salted across several tasks. Above ``lines_per_segment``, its lines are re-segmented to avoid the hot key.
    """

    max_edits: int = 2
    min_length: int = 12
    lines_per_task: int = 256
    lines_per_segment: int = 4096

    def __post_init__(self) -> None:
        if self.min_length <= self.max_edits:
            raise ValueError(
                "min_length must exceed max_edits, or short lines would all match each other."
            )


def dedup_lines(docs: DataFrame, match: LineMatch = LineMatch()) -> DataFrame:
    """Remove every line that matches an earlier one, ordered by ``doc_id`` and then line number.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_exact_removed`` and
    ``n_near_removed``. Lines are split on line feeds and compared in full against the original input, so
    the earlier line may itself be removed. Blank lines are always kept and aren't counted. A null text stays
    null. Null ids sort first. Rows with the same id and text count as one document, and each gets its result;
    rows that share only an id are ordered by text hash. Empty input produces empty output.
    """
    docs = _with_doc_key(docs)
    with workspace(docs.sparkSession, "lines") as scratch:
        unique_lines = _distinct_lines(docs, match, scratch)
        near_duplicates = _find_matching_pairs(
            docs, unique_lines, match, scratch
        ).select(col("later").alias("place"), lit(True).alias("is_near"))
        flagged_lines = unique_lines.select("place").join(
            near_duplicates.distinct(), "place", "left"
        )
        decisions = flagged_lines.groupBy(col("place.doc").alias("doc")).agg(
            collect_list(when(isnull("is_near"), col("place.line_no"))).alias(
                "staying"
            ),
            count("is_near").alias("n_near"),
        )
        decisions = persist_result(decisions, "line-verdicts")

    lines = col("lines")
    retained_line_nos = coalesce("staying", array().cast("array<int>"))
    rows = with_computed(
        docs.select("doc", "text").join(decisions, "doc", "left"),
        lines=split("text", "\n"),
    )
    rows = with_computed(
        rows,
        blank=array_compact(
            transform(lines, lambda line, line_no: when(_is_blank(line), line_no))
        ),
    )
    output_lines = transform(
        sort_array(concat(retained_line_nos, "blank")), lambda line_no: lines[line_no]
    )
    n_lines = coalesce(array_size(lines) - array_size("blank"), lit(0)).cast("bigint")
    n_near = coalesce("n_near", lit(0))
    return rows.select(
        "doc.doc_id",
        array_join(output_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size(retained_line_nos) - n_near).alias("n_exact_removed"),
        n_near.alias("n_near_removed"),
    )


def find_similar_lines(docs: DataFrame, match: LineMatch = LineMatch()) -> DataFrame:
    """Return all matching pairs of distinct lines, identified by first occurrence, with their edit ``distance``.

    The other columns are ``doc_id``, ``line_no``, ``earlier_doc_id`` and ``earlier_line_no``. Line numbers
    are zero-based. Nulls and duplicate rows are handled as in ``dedup_lines``.
    """
    docs = _with_doc_key(docs)
    with workspace(docs.sparkSession, "lines") as scratch:
        pairs = _find_matching_pairs(
            docs, _distinct_lines(docs, match, scratch), match, scratch
        ).distinct()
        earlier_columns = col("earlier.doc.doc_id").alias("earlier_doc_id"), col(
            "earlier.line_no"
        ).alias("earlier_line_no")
        return persist_result(
            pairs.select(
                "later.doc.doc_id", "later.line_no", *earlier_columns, "distance"
            ),
            "line-links",
        )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    doc_key = struct("doc_id", xxhash64("text").alias("variant"))
    return with_computed(docs.select("doc_id", col("text").cast("string")), doc=doc_key)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(f"[^{WHITESPACE}]")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
    return lines.select(
        struct("doc", "line_no").alias("place"),
        "line",
        F.length("line").alias("length"),
    )


def _distinct_lines(
    docs: DataFrame, match: LineMatch, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct line's first position (``place``) and ``keys``: segment keys, then extra probe keys."""
    length = col("length")
    lines = _lines(docs).filter(~_is_blank(col("line")))
    lines = with_computed(
        lines,
        own=_segment_width(length, match),
        lower=_segment_width(length - match.max_edits, match),
    )
    lower_width_keys = when(
        col("lower") != col("own"), _keys(col("lower"), match)
    ).otherwise(array())
    keys = when(
        length >= match.min_length, concat(_keys(col("own"), match), lower_width_keys)
    )
    hashed = lines.select(
        fingerprint(col("line")).alias("digest"), "place", keys.alias("keys")
    )
    unique_lines = hashed.groupBy("digest").agg(
        F.min("place").alias("place"), first("keys").alias("keys")
    )
    return scratch.materialize(unique_lines.drop("digest"))


def _segment_width(length: Column, match: LineMatch) -> Column:
    """Return the segment width for a line of this length, which also identifies its index."""
    base_width = floor(
        greatest(length, lit(match.min_length)) / (match.max_edits + 1)
    ).cast("int")
    dropped_bits = greatest(F.length(F.bin(base_width)) - _WIDTH_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", base_width, dropped_bits), dropped_bits
    )


def _keys(width: Column, match: LineMatch) -> Column:
    """Hash the substrings that could be a segment of this width in a matching line, unshifted ones first.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it. Each
    segment is therefore anchored to the nearer end of the line, and can shift only by the edits on that side.
    """
    keys = []
    for edits_before in range(match.max_edits + 1):
        edits_after = match.max_edits - edits_before
        start = (
            width * edits_before
            if edits_before <= edits_after
            else col("length") - width * (edits_after + 1)
        )
        for shift in range(
            -min(edits_before, edits_after), min(edits_before, edits_after) + 1
        ):
            keys.append(
                (
                    abs(shift),
                    xxhash64(
                        width,
                        lit(edits_before),
                        substr("line", start + shift + 1, width),
                    ),
                )
            )
    return array(*(key for _, key in sorted(keys, key=lambda entry: entry[0])))


def _find_matching_pairs(
    docs: DataFrame, unique_lines: DataFrame, match: LineMatch, scratch: ScratchSpace
) -> DataFrame:
    """Return ``earlier``, ``later`` and ``distance`` for each pair of matching lines, once per shared segment."""
    candidates = _find_candidates(docs, unique_lines, match, scratch)
    is_hot_key = col("n_indexed") > match.lines_per_segment
    if not candidates.filter(is_hot_key).isEmpty():
        candidates = candidates.filter(~is_hot_key).unionByName(
            _refine_candidates(candidates.filter(is_hot_key), match, scratch)
        )
    n_salts = ceil(col("n_indexed") / match.lines_per_task)
    index = candidates.filter("is_segment").withColumn(
        "slice", pmod(xxhash64("place"), n_salts)
    )
    probes = candidates.withColumn("slice", explode(sequence(lit(0), n_salts - 1)))
    length_diff = col("probe.length") - col("index.length")
    is_ordered = length_diff.between(1, match.max_edits) | (length_diff == 0) & (
        col("index.place") < col("probe.place")
    )
    passes_prefilter = may_be_within_distance(
        col("index.signature"),
        col("probe.signature"),
        F.abs(length_diff),
        match.max_edits,
    )
    distance = edit_distance(col("index.line"), col("probe.line"), match.max_edits)
    is_match = (
        when(coalesce(passes_prefilter, lit(True)) & is_ordered, distance)
        <= match.max_edits
    )
    pairs = (
        probes.alias("probe")
        .join(index.alias("index"), ["key", "slice"])
        .filter(is_match)
    )
    position_columns = "index.place", "probe.place"
    return pairs.select(
        least(*position_columns).alias("earlier"),
        greatest(*position_columns).alias("later"),
        distance.alias("distance"),
    )


def _find_candidates(
    docs: DataFrame, unique_lines: DataFrame, match: LineMatch, scratch: ScratchSpace
) -> DataFrame:
    """Return the join keys each line shares with another line, along with its text."""
    postings = unique_lines.select("place", posexplode("keys").alias("number", "key"))
    postings = postings.select(
        "place", "key", (col("number") <= match.max_edits).alias("is_segment")
    )
    collisions = scratch.materialize(_find_key_collisions(postings))
    lines = _lines(
        filter_by_ids(docs, collisions.select("place.doc.doc_id").distinct())
    ).join(collisions, "place")
    signature = when(
        col("crowd") >= _CROWDED_BUCKET_SIZE, parity_signature(col("line"))
    )
    lines = scratch.materialize(
        lines.dropDuplicates(["place"]).withColumn("signature", signature)
    )
    return lines.select(*_LINE_COLUMNS, inline("hits"))


def _find_key_collisions(postings: DataFrame) -> DataFrame:
    """Return line positions with colliding keys, with those keys (``hits``) and the largest bucket size (``crowd``)."""
    key_counts = postings.groupBy("key").agg(
        count("*").alias("n_lines"), count_if("is_segment").alias("n_indexed")
    )
    collisions = postings.join(
        prepare_for_skew_join(key_counts.filter("n_lines > 1 and n_indexed > 0")), "key"
    )
    return collisions.groupBy("place").agg(
        collect_list(struct("key", "is_segment", "n_indexed")).alias("hits"),
        F.max("n_lines").alias("crowd"),
    )


def _refine_candidates(
    candidates: DataFrame, match: LineMatch, scratch: ScratchSpace
) -> DataFrame:
    """Regenerate candidates for templated lines, whose equal-width segments are mostly shared boilerplate.

    Any ``max_edits + 1`` non-overlapping segments are sufficient, so these lines are split into many short
    segments and indexed by the rarest ones, which fall where the lines differ.
    """
    lines = scratch.materialize(
        candidates.select(*_LINE_COLUMNS).dropDuplicates(["place"])
    )
    width = match.min_length // (match.max_edits + 1)
    shifts = range(-match.max_edits, match.max_edits + 1)
    starts = sequence(lit(0), col("length") + match.max_edits - width, lit(width))
    segments = lines.withColumn("start", explode(starts)).withColumn(
        "shift", explode(lit(list(shifts)))
    )
    key = xxhash64("start", substr("line", col("start") + col("shift") + 1, lit(width)))
    valid_segments = segments.filter(
        (col("start") + col("shift")).between(0, col("length") - width)
    )
    probes = valid_segments.groupBy("place", key.alias("key")).agg(
        bool_or(col("shift") == 0).alias("is_own")
    )
    probes = scratch.materialize(probes)
    frequencies = prepare_for_skew_join(
        probes.groupBy("key").agg(count("*").alias("frequency"))
    )
    rank = row_number().over(
        Window.partitionBy("place").orderBy(desc("is_own"), "frequency", "key")
    )
    postings = probes.join(frequencies, "key").select(
        "place", "key", (rank <= match.max_edits + 1).alias("is_segment")
    )
    refined = lines.join(_find_key_collisions(scratch.materialize(postings)), "place")
    return scratch.materialize(refined).select(*_LINE_COLUMNS, inline("hits"))
