"""Remove lines that equal, or nearly equal, an earlier line of the corpus.

Equal lines of any length are found by their hash.  Nearly equal means an
edit distance of one character, in lines long enough that one character does
not change what they say (``MIN_CHARS``).  Two such lines become
equal when the edited place is cut out of both, so lines are cut and the
hashes of what is left are matched.  Cuts go from coarse to fine: first half
of the line, then a sixteenth, and only for lines that still match something
the single characters of that sixteenth.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored

MIN_CHARS = 20
FINE_PIECES = 16


def _bounds(base: Column, piece: Column | int, pieces: int) -> tuple[Column, Column]:
    """Characters before and after a piece, for a line of ``base`` characters."""
    before = F.floor(piece * base / pieces).cast("int")
    after = (base - F.floor((piece + 1) * base / pieces)).cast("int")
    return before, after


def _outside(cut: int, pieces: int) -> Column:
    """Hash of a line without one piece.

    There are 2 * ``pieces`` cuts.  The first half treats the line as one of
    its own length, the second as one with a character too many, so that it
    meets lines that are one character shorter.
    """
    piece, base = cut % pieces, F.col("chars") - cut // pieces
    before, after = _bounds(base, piece, pieces)
    left = [F.substring("line", F.lit(1), before)] if piece else []
    right = [F.substring("line", F.col("chars") - after + 1, after)] if piece < pieces - 1 else []
    return F.xxhash64(F.lit(piece), base, *left, *right)


def _matched(lines: DataFrame, pieces: int) -> DataFrame:
    """(bucket, line_hash, cut) of the cuts that some other line shares."""
    cuts = [F.struct(F.lit(cut).alias("cut"), _outside(cut, pieces).alias("bucket")) for cut in range(2 * pieces)]
    found = lines.withColumn("chars", F.length("line")).select("line_hash", F.inline(F.array(*cuts)))
    found = stored(found, "line-cuts")  # read twice, and much dearer to make than to store
    ends = found.groupBy("bucket").agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most"))
    return found.join(ends.where("least <> most").select("bucket"), "bucket")


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _near_earlier(lines: DataFrame) -> DataFrame:
    """line_hash of the lines within one edit of a line that occurs earlier.

    ``lines`` has one row for each different line: line_hash, line, first.
    """
    length, cut = F.length("line"), F.col("cut")
    longer = F.floor(cut / FINE_PIECES).cast("int")
    before, after = _bounds(length - longer, cut % FINE_PIECES, FINE_PIECES)
    pieces = _matched(lines, FINE_PIECES).join(lines, "line_hash")
    pieces = pieces.select(
        "line_hash", "first", "bucket", (longer == 1).alias("longer"), F.substring("line", before + 1, length - before - after).alias("piece")
    )
    # A changed character: equal but for the same place.  An added one: without it, the piece is the other's whole piece.
    places = F.when(F.length("piece") > 0, F.sequence(F.lit(1), F.length("piece"))).otherwise(F.array().cast("array<int>"))
    cut_out = F.transform(
        places,
        lambda place: F.struct(
            F.xxhash64("bucket", F.when(F.col("longer"), 0).otherwise(place), _without(F.col("piece"), place)).alias("variant"),
            F.lit(False).alias("whole"),
        ),
    )
    whole = F.array(F.struct(F.xxhash64("bucket", F.lit(0), "piece").alias("variant"), F.lit(True).alias("whole")))
    variants = F.when(F.col("longer"), cut_out).otherwise(F.concat(cut_out, whole))
    rows = pieces.select("line_hash", "first", "piece", F.inline(variants))
    member = F.struct("first", "piece")
    earliest = rows.groupBy("variant").agg(
        F.min(F.when(F.col("whole"), member)).alias("whole_line"), F.min(F.when(~F.col("whole"), member)).alias("cut_line")
    )
    # A cut line meets the whole one; without one, all in the group differ in the same place.
    other = F.when(F.col("whole"), F.col("cut_line")).otherwise(F.coalesce("whole_line", "cut_line"))
    pairs = rows.join(earliest, "variant").select("line_hash", "first", "piece", other.alias("other"))
    near = pairs.where((F.col("other.first") < F.col("first")) & (F.levenshtein("piece", "other.piece") <= 1))
    return near.select("line_hash").distinct()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document (key) the numbers, from 0, of its lines that go.

    ``docs`` has key, doc_id and text.  A line goes if an equal one, or one
    within one edit, stands earlier: in a document with a smaller id or
    further up in the same one.  Lines under ``min_chars`` characters go only
    if an equal one stands earlier, and stay if they are blank.
    """
    lines = docs.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    is_long = F.length("line") >= min_chars
    lines = lines.where(is_long | F.col("line").rlike(r"\S")).withColumn("line_hash", F.xxhash64("line"))

    long_lines = lines.where(is_long)
    alike = _matched(long_lines, 2).select("line_hash").distinct()
    place = F.struct("doc_id", "key", "number")
    # Each line once before the join: the copies of a common one are merged where they are read.
    different = long_lines.groupBy("line_hash").agg(F.first("line").alias("line"), F.min(place).alias("first"))
    near = _near_earlier(stored(different.join(alike, "line_hash"), "similar-lines"))

    places = lines.select("line_hash", "doc_id", "key", "number")
    firsts = places.groupBy("line_hash").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    firsts = firsts.join(near.withColumn("near", F.lit(True)), "line_hash", "left").where("times > 1 or near")
    # Stored, it is a join side of its own, so that Spark can split the places of a line that is everywhere.
    firsts = stored(firsts, "repeated-lines")
    gone = places.join(firsts, "line_hash").where(F.col("near") | (place > F.col("first")))
    return gone.groupBy("key").agg(F.collect_set("number").alias("gone"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row``, ``n_lines`` and ``n_removed`` for every row of ``docs``.

    ``row`` holds all columns of the input, with repeated lines taken out of
    ``text``.  A null text stays null and has no lines.  Rows alike in id and
    text are one document; rows without an id count as the earliest.
    """
    whole = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    gone = repeated_lines(whole.select("key", "row.doc_id", "row.text"), min_chars)
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.array_join(F.transform(kept, lambda number: F.get(lines, number)), "\n")
    joined = whole.join(gone, "key", "left")
    return joined.select(
        F.when(F.col("gone").isNull(), F.col("row")).otherwise(F.col("row").withField("text", text)).alias("row"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
