"""An exact edit-distance join that avoids a cross join.

Uses the partition filter of Li, Deng, Wang and Feng ("Pass-Join", VLDB 2012): if a string is split
into ``d + 1`` segments, any string within ``d`` edits contains one of them unchanged, near its
original position. An equi-join on the segments therefore finds every match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct

_PIECE_KEY = ["_length", "_piece", "_text"]


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct pairs of rows whose strings are at most ``max_distance`` edits apart.

    Adds a ``distance`` column with the Levenshtein distance, measured in code points.
    """
    num_segments = max_distance + 1
    indexed = right.withColumns(
        {
            "_length": F.length(right_col),
            "_piece": F.explode(F.lit(list(range(num_segments)))),
        }
    ).withColumn("_text", _extract_piece(right_col, num_segments, shift=F.lit(0)))

    # Shifting a segment by n positions requires n edits before it, and the remaining length
    # difference requires edits after it.
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        build_struct(
            _length=F.length(left_col) - len_diff,
            _piece=F.lit(segment),
            _shift=F.lit(shift),
        )
        for segment in range(num_segments)
        for len_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(len_diff - shift) <= max_distance - segment
    ]
    probes = left.select("*", F.inline(F.array(*alignments)))
    probes = probes.withColumn(
        "_text", _extract_piece(left_col, num_segments, shift=F.col("_shift"))
    )

    distance = F.levenshtein(left_col, right_col, max_distance)
    candidates = probes.join(indexed, _PIECE_KEY).drop(*_PIECE_KEY, "_shift")
    return (
        candidates.withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _extract_piece(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract segment ``_piece``, with bounds computed from ``_length`` and offset by ``shift``."""
    start, end = (
        F.floor(F.col("_length") * boundary / num_segments).cast("int")
        for boundary in (F.col("_piece"), F.col("_piece") + 1)
    )
    return F.col(text_col).substr(start + shift + 1, end - start)
