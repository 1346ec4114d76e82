"""Removing line runs that stand in an earlier place already.

All texts are read as one sequence of lines. The places of lines that occur
more than once are sorted by what follows them: a suffix array, built by prefix
doubling. Each pass sorts places by their own group and the group that many
lines further on, so groups agree on twice as many lines as before; places that
are alone in their group are done. A group is always an interval of the array
with a common prefix. Neighbours in the array then tell, for each place, the
longest run of lines that an earlier place holds too.

All passes are joins and aggregates over distinct keys, so a line that fills a
third of the corpus is spread over tasks like any other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from referlens.llm.texts import stored, text_bytes

#: Repeated runs with fewer words are left alone: headings, greetings, separators.
MIN_RUN_WORDS = 5
#: Suffixes that one task walks through: a share of all, within these bounds.
LEAST_BLOCK, LARGEST_BLOCK = 1 << 10, 1 << 20
_ENDLESS = 1 << 62
_STEPS = "array<struct<common: bigint, at: bigint>>"


def _text_lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line, and one after each text's last: ``at`` numbers them in order of texts.

    ``words`` counts the words of the text ahead of the line; ``line`` is a
    128-bit hash, null after the last line.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words, ends = [], [], [0]
            for text in text_bytes(batch.column("text")):
                ahead = 0
                for line in text.split(b"\n"):
                    n = len(line.split())
                    if n:
                        hashes.append(xxhash.xxh3_128_digest(line))
                        words.append(ahead)
                        ahead += n
                hashes.append(None)
                words.append(ahead)
                ends.append(len(words))
            lines = pa.StructArray.from_arrays([pa.array(hashes, pa.binary()), pa.array(words, pa.int64())], ["line", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
                ["doc_id", "text_key", "lines"])

    texts = docs.select("doc_id", "text_key", "text").mapInArrow(
        split, f"doc_id {id_type}, text_key long, lines array<struct<line: binary, words: bigint>>")
    once = texts.where("size(lines) > 1").dropDuplicates(["doc_id", "text_key"]).orderBy("doc_id", "text_key")
    lines = once.select("doc_id", "text_key", F.posexplode("lines").alias("start", "own"))
    return stored(lines.select(
        F.monotonically_increasing_id().alias("at"), "doc_id", "text_key", "start", "own.line", "own.words"), "text-lines")


def _places_before(keys: DataFrame) -> DataFrame:
    """``keys`` (``group``, ``next``, ``n`` places) with ``before``: the number of places with smaller keys."""
    ordered = stored(keys.orderBy("group", "next").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "line-keys")
    parts = ordered.groupBy("part").agg(F.sum("n").alias("places"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("places").over(ahead), F.lit(0)).alias("offset"))  # one row per partition
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return ordered.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(parts), "part").select(
        "group", "next", "n", (F.col("offset") + F.col("inside")).alias("before"))


def _regroup(places: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits groups by ``next``: places (``at``, ``rank``, ``n``) and keys with their ``rank``.

    A group's number is the place in the suffix array where it begins.
    """
    keys = _places_before(keys)
    first = keys.groupBy("group").agg(F.min("before").alias("first"))
    keys = stored(keys.join(first, "group").select(
        "group", "next", "n", (F.col("group") + F.col("before") - F.col("first")).alias("rank")), "line-groups")
    return stored(places.join(keys, ["group", "next"]).select("at", "rank", "n"), "line-ranks"), keys


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def suffix_array(lines: DataFrame) -> DataFrame:
    """Places (``at``) of repeated lines by ``rank`` in the suffix array, from 0.

    ``lines`` has ``at`` and ``line``; a missing or null line ends a text.
    ``common`` is the number of lines that a suffix shares with the one ranked before it.
    """
    places = lines.where("line is not null").select("at", F.lit(0).cast("long").alias("group"), F.col("line").alias("next"))
    placed, keys = _regroup(places, places.groupBy("group", "next").agg(F.count("*").alias("n")).where("n > 1"))
    borders = [keys.select("rank", F.lit(0).cast("long").alias("common"))]
    alone: list[DataFrame] = [placed.where("n = 1").select("at", "rank")]
    shared: list[DataFrame] = []
    while not (together := placed.where("n > 1").select("at", "rank")).isEmpty():
        size = 1 << len(shared)
        shared.append(together)
        further = _union([*alone, together]).select((F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        # What stands after a text, or only once, equals nothing else: its place is its rank.
        other = F.coalesce("next", F.col("at") + _ENDLESS)
        places = stored(together.join(further, "at", "left").select("at", F.col("rank").alias("group"), other.alias("next")), "line-pairs")
        placed, keys = _regroup(places, places.groupBy("group", "next").agg(F.count("*").alias("n")))
        borders.append(keys.where("rank > group").select("rank", F.lit(size).cast("long").alias("common")))
        alone.append(placed.where("n = 1").select("at", "rank"))
    order = stored(_union(alone), "line-order")
    return stored(order.join(_common_lines(order, borders, shared), "rank"), "line-suffixes")


def _common_lines(order: DataFrame, borders: list[DataFrame], shared: list[DataFrame]) -> DataFrame:
    """The exact ``common`` of each ``rank``.

    A border found when groups of ``size`` lines were split has ``size`` to
    ``2 * size - 1`` lines in common. The rest is added up from the groups of
    half that size, a quarter, and so on.
    """
    known = _union(borders[:2])
    if len(borders) < 3:
        return known
    # Stored step by step: the plan stays small, however long the longest run is.
    below = order.select((F.col("rank") + 1).alias("rank"), F.col("at").alias("other"))
    found = stored(_union(borders[2:]).join(order, "rank").join(below, "rank").select("rank", "at", "other", "common"), "line-borders")
    pairs = found.where(F.col("common") == 1 << len(shared) - 1)
    for level in range(len(shared) - 2, -1, -1):
        size = 1 << level
        ours = shared[level].select(F.col("at").alias("here"), F.col("rank").alias("ours"))
        theirs = shared[level].select(F.col("at").alias("there"), F.col("rank").alias("theirs"))
        more = F.when(F.col("ours") == F.col("theirs"), size).otherwise(0)
        pairs = stored(
            pairs.join(ours, F.col("at") + F.col("common") == F.col("here"), "left")
            .join(theirs, F.col("other") + F.col("common") == F.col("there"), "left")
            .select("rank", "at", "other", (F.col("common") + more).alias("common")), "line-borders")
        if level:
            pairs = pairs.union(found.where(F.col("common") == size))
    return known.union(pairs.select("rank", "common"))


Steps = list[tuple[int, int]]


def _useful(steps: Steps) -> Steps:
    """Of (common lines, place) those that no earlier place with as many lines replaces; both ascend."""
    kept: Steps = []
    for common, at in sorted(steps, key=lambda step: (-step[0], step[1])):
        if common and (not kept or at < kept[-1][1]):
            kept.append((common, at))
    return kept[::-1]


def longest_earlier(places: list[int], common: list[int], steps: Steps) -> tuple[list[int], Steps]:
    """For suffixes in array order: the most lines shared with an earlier place ranked before.

    ``common`` counts lines shared with the suffix just before. ``steps`` tells
    what lies before the first one, and is returned for what follows the last.
    """
    longest, steps = [], list(steps)
    for at, shared in zip(places, common, strict=True):
        least = None
        while steps and steps[-1][0] > shared:
            least = steps.pop()[1]
        if least is not None and shared and (not steps or steps[-1][0] < shared):
            steps.append((shared, least))
        earlier = bisect_left(steps, at, key=lambda step: step[1])
        longest.append(steps[earlier - 1][0] if earlier else 0)
        del steps[earlier:]
        steps.append((_ENDLESS, at))
    return longest, steps


def _backwards(places: list[int], common: list[int], steps: Steps) -> tuple[list[int], Steps]:
    """The same for suffixes ranked after; ``steps`` count lines shared with the last and the one before the first."""
    longest, steps = longest_earlier(places[::-1], [_ENDLESS, *common[:0:-1]], steps)
    return longest[::-1], _useful([(min(shared, common[0]), at) for shared, at in steps])


def earlier_copies(suffixes: DataFrame) -> DataFrame:
    """(``at``, ``size``): the longest run of lines from there that begins at an earlier place too.

    Blocks of the array are walked through twice. The first walk leaves a few
    steps per block, which the driver adds up; with them each block knows what
    lies on either side of it.
    """
    block_size = min(max(suffixes.count() >> 10, LEAST_BLOCK), LARGEST_BLOCK)
    blocks = suffixes.withColumn("block", F.expr(f"rank div {block_size}"))

    def columns(rows: pa.Table) -> tuple[list[int], list[int]]:
        rows = rows.sort_by("rank")
        return rows["at"].to_pylist(), rows["common"].to_pylist()

    def as_rows(steps: Steps) -> list[dict]:
        return [{"common": c, "at": a} for c, a in steps]

    kind = pa.list_(pa.struct([("common", pa.int64()), ("at", pa.int64())]))

    def summary(rows: pa.Table) -> pa.Table:
        places, common = columns(rows)
        return pa.table({"block": rows["block"][:1], "least": [min(common)],
                         "onward": pa.array([as_rows(longest_earlier(places, common, [])[1])], kind),
                         "back": pa.array([as_rows(_backwards(places, common, [])[1])], kind)})

    def walk(rows: pa.Table, sides: pa.Table) -> pa.Table:
        places, common = columns(rows)
        before, after = ([(s["common"], s["at"]) for s in sides[side][0].as_py()] for side in ("before", "after"))
        sizes = map(max, longest_earlier(places, common, before)[0], _backwards(places, common, after)[0])
        return pa.table({"at": pa.array(places, pa.int64()), "size": pa.array(list(sizes), pa.int64())})

    found = blocks.groupBy("block").applyInArrow(summary, f"block long, least long, onward {_STEPS}, back {_STEPS}")
    found = sorted(found.collect())  # one short row per block
    sides = {row.block: {} for row in found}
    for side, own, rows in (("before", "onward", found), ("after", "back", found[::-1])):
        steps: Steps = []
        for row in rows:
            sides[row.block][side] = steps
            steps = _useful([(min(c, row.least), a) for c, a in steps] + [tuple(s) for s in row[own]])
    around = suffixes.sparkSession.createDataFrame(
        [(block, s["before"], s["after"]) for block, s in sides.items()], f"block long, before {_STEPS}, after {_STEPS}")
    return blocks.groupBy("block").cogroup(around.groupBy("block")).applyInArrow(walk, "at long, size long").where("size > 0")


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Maximal runs of non-blank lines that begin at an earlier place too.

    ``docs`` has ``doc_id``, ``text_key`` (equal for equal rows) and ``text``.
    A run is given by ``doc_id``, ``text_key``, its first line (``start``, from
    0) and its number of lines (``size``); no run is part of a longer one.
    """
    lines = _text_lines(docs)
    runs = stored(earlier_copies(suffix_array(lines)), "line-runs")
    longer = runs.select((F.col("at") + 1).alias("at"), (F.col("size") - 1).alias("size"))
    ends = lines.select(F.col("at").alias("end"), F.col("words").alias("words_to_end"))
    return (
        runs.join(longer, ["at", "size"], "left_anti").join(lines.drop("line"), "at")
        .join(ends, F.col("at") + F.col("size") == F.col("end"))
        .where(F.col("words_to_end") - F.col("words") >= min_words)
        .select("doc_id", "text_key", "start", F.col("size").cast("int").alias("size"))
    )


def without_lines(text: bytes, starts: list[int], sizes: list[int]) -> tuple[bytes, int]:
    """The text without these runs of its non-blank lines, and how many lines went.

    Blank lines that follow a removed line go with it.
    """
    gone = {i for start, size in zip(starts, sizes, strict=True) for i in range(start, start + size)}
    kept, at, removing = [], 0, False
    for line in text.split(b"\n"):
        if line.strip():
            removing = at in gone
            at += 1
        if not removing:
            kept.append(line)
    return b"\n".join(kept), len(gone)


def _cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    rows = [without_lines(t, s or [], n or []) for t, s, n in
            zip(text_bytes(texts), starts.to_pylist(), sizes.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([r[0].decode() for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
        ["text", "removed_lines"])


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``removed_lines``.

    The copy with the smallest ``doc_id`` (null first), then the earliest line,
    is the original and stays. A copy may overlap its original, so of a line
    that stands several times in a row the first stays. Lines are equal if all
    their characters are; blank lines do not count. Rows equal in id and text
    are one document and keep the same lines. Null texts stay null; a text may
    end up empty. All other columns pass through, whatever their names.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("text_key"))
    runs = repeated_runs(rows.select("doc.doc_id", "text_key", "doc.text"), min_words)
    cuts = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "size")).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), "cuts")
    own = (F.col("text_key") == F.col("cut_key")) & F.col("doc.doc_id").eqNullSafe(F.col("cut_id"))
    changed = F.col("cuts").isNotNull()
    # Only texts that lose lines travel to Python.
    cut = F.arrow_udf(_cut, "text string, removed_lines long")(
        F.when(changed, F.col("doc.text")), F.col("cuts.start"), F.col("cuts.size"))
    done = rows.join(cuts, own, "left").withColumn("cut", cut)
    text = F.when(changed, F.col("cut.text")).otherwise(F.col("doc.text"))
    return done.select(
        *(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in columns),
        F.when(changed, F.col("cut.removed_lines")).otherwise(F.lit(0)).cast("long").alias("removed_lines"))
