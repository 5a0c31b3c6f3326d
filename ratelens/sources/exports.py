"""CSV review exports: writing, parallel line numbering and record splitting.

An export folder holds one text file per export, either directly or in the layout that
``write_export_files`` produces (``<folder>/file_name=<name>/part-...``). Files are read
with ``spark.read.text`` and split across many tasks like any text file.

Line numbers and record boundaries need what happened earlier in the file. Each input
split is therefore cut in one pass as if entered outside a quoted field and as if entered
inside one; the two agree from the first line that closes a field on, so little is kept
twice. A small table with a row per split then says how each split was really entered and
at which line, and picks the right pieces. As nothing is scanned again, it does not matter
how Spark would split the files another time. Records that cross a split boundary (at most
two pieces per split) are stitched together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.csvtext import csv_fields, empty_as_null, open_after
from ratelens.session import NEW_ONLY, stored, work_folder

# Split tables up to this size are broadcast to the line scan; beyond it the join
# shuffles. The size is measured on the table: its paths and names plus six numbers per
# split. At 128 MB splits, 256 MB of split table covers roughly 180 TB of input.
SPLIT_TABLE_BROADCAST_BYTES = 256 * 1024 * 1024

# Number of fields of a well-formed review record.
RECORD_WIDTH = 23

# Pieces of splits: ``entry`` is 1 or 0 for pieces that hold if the split is entered inside
# a quoted field or not, -1 for both. Lines count from 1 in each split.
PIECE_SCHEMA = (
    "kind string, entry int, path string, file_name string, block long, line_no long, "
    "n_lines long, text string, closed boolean, exits int"
)


def write_export_files(lines: DataFrame, folder: str, file_col: str = "file_name",
                       line_no_col: str = "line_no", line_col: str = "line") -> None:
    """Writes each file's lines, in line order and newline-terminated, to ``folder``.

    Output is ``<folder>/<file_col>=<name>/part-*.txt``, one part file per export file:
    all lines of a file go to one writer task, as a single file must. ``folder`` must
    not exist yet.
    """
    (
        lines.select(file_col, line_no_col, line_col)
        .repartition(file_col)
        .sortWithinPartitions(file_col, line_no_col)
        .select(file_col, F.col(line_col).alias("value"))
        .write.mode(NEW_ONLY)
        .partitionBy(file_col)
        .text(folder)
    )


def raw_lines_of(text: DataFrame) -> DataFrame:
    """Physical lines of a text read (``value`` and ``_metadata``; ``file_name`` if the
    folder is partitioned by it) with their file, split and a row id increasing within
    each split. Works on a batch read and on a streaming micro-batch alike."""
    path = F.col("_metadata.file_path")
    name = F.col("file_name") if "file_name" in text.columns else F.url_decode(
        F.replace(F.regexp_extract(path, r"([^/]+)$", 1), F.lit("+"), F.lit("%2B"))
    )
    return text.select(
        path.alias("path"),
        name.cast("string").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines ended by a line feed only; carriage returns are part of the text."""
    return spark.read.option("lineSep", "\n").text(folder)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the exports under ``folder``; see ``raw_lines_of``."""
    return raw_lines_of(read_text(spark, folder))


def _with_splits(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` joined with the table of splits, broadcast up to its measured limit."""
    size = splits.agg(F.sum(F.length("path") + F.lit(48))).first()[0] or 0
    return rows.join(F.broadcast(splits) if size <= SPLIT_TABLE_BROADCAST_BYTES else splits, ["path", "block"])


def _lines_before() -> Window:
    return Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """path, file_name, line_no (from 1 in each file) and line of every physical line.

    The files are read once, into a table that keeps each line's place in its split.
    """
    out = work_folder(spark, "lines")
    raw = raw_lines(spark, folder)
    raw.write.mode(NEW_ONLY).parquet(out)
    lines = spark.read.schema(raw.schema).parquet(out)
    per_split = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    splits = per_split.select(
        "path", "block", "first_rid", (F.coalesce(F.sum("n").over(_lines_before()), F.lit(0)) + 1).alias("first_line")
    )
    line_no = F.col("first_line") + F.col("rid") - F.col("first_rid")
    return _with_splits(lines, splits).select("path", "file_name", line_no.alias("line_no"), "line")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and line of every physical line of the exports."""
    return numbered_lines(spark, folder).select("file_name", "line_no", "line")


_PIECE_ARROW = pa.schema([
    ("kind", pa.string()), ("entry", pa.int32()), ("path", pa.string()), ("file_name", pa.string()),
    ("block", pa.int64()), ("line_no", pa.int64()), ("n_lines", pa.int64()), ("text", pa.string()),
    ("closed", pa.bool_()), ("exits", pa.int32()),
])


def _states(after_outside: np.ndarray, after_inside: np.ndarray, state: int) -> np.ndarray:
    """Whether a quoted field is open before each line, and after the last one.

    A line either leaves the state as it is, flips it, or sets it whatever it was; so it is
    that of the last line that set it, flipped by the lines since.
    """
    n = len(after_outside)
    sets = after_outside == after_inside
    flips = np.concatenate([[0], np.cumsum(~sets & after_outside)])
    last = np.maximum.accumulate(np.where(sets, np.arange(n), -1))
    value = np.where(last >= 0, after_outside[last], state)
    since = flips[1:] - np.where(last >= 0, flips[last + 1], 0)
    return np.concatenate([[state], (value + since) & 1]).astype(np.int8)


class _Cutter:
    """Cuts consecutive lines, fed as Arrow slices, into records and pieces.

    Records that start and end inside one fed slice are joined in bulk with Arrow's
    ``binary_join``; only the record still open at a slice's end is carried over.
    """

    def __init__(self, split, entry, inside, first_line, out):
        self.split, self.entry, self.out = split, entry, out
        # Lines entered inside quotes start with the tail of a record begun earlier.
        self.open = ["tail", first_line, []] if inside else None

    def _emit(self, kinds, line_nos, n_lines, texts, closed):
        n, (path, file_name, block) = len(line_nos), self.split
        same = lambda value, kind: pa.array([value] * n, kind)
        self.out.append(pa.RecordBatch.from_arrays([
            pa.array(kinds, pa.string()), same(self.entry, pa.int32()), same(path, pa.string()), same(file_name, pa.string()),
            same(block, pa.int64()), pa.array(line_nos, pa.int64()), pa.array(n_lines, pa.int64()), texts,
            same(closed, pa.bool_()), same(None, pa.int32()),
        ], schema=_PIECE_ARROW))

    def finish(self, closed):
        """Ends the open record; ``closed`` tells whether it is complete."""
        if self.open is not None:
            kind, line_no, parts = self.open
            lines = pa.concat_arrays(parts).to_pylist() if parts else []
            if kind == "head" and closed:
                kind = "blank" if lines == [""] else "whole"
            self._emit([kind], [line_no], [len(lines)], pa.array(["\n".join(lines)], pa.string()), bool(closed))
            self.open = None

    def feed(self, lines: pa.Array, inside: np.ndarray, first_line: int):
        """``inside`` has the state before each line; ``first_line`` is their number."""
        starts = np.flatnonzero(inside == 0)
        first = int(starts[0]) if len(starts) else len(lines)
        if self.open is not None:
            self.open[2].append(lines.slice(0, first))
            if len(starts):
                self.finish(True)
        if len(starts) > 1:
            bounds = starts.astype(np.int32)
            values = lines.slice(int(bounds[0]), int(bounds[-1] - bounds[0]))
            grouped = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), values)
            text = pc.binary_join(grouped, "\n").cast(pa.string())
            n_lines = np.diff(bounds).astype(np.int64)
            blank = (n_lines == 1) & np.asarray(pc.equal(text, "").to_numpy(zero_copy_only=False), dtype=bool)
            self._emit(np.where(blank, "blank", "whole"), first_line + bounds[:-1].astype(np.int64), n_lines, text, True)
        if len(starts):
            last = int(starts[-1])
            self.open = ["head", first_line + last, [lines.slice(last)]]


class _SplitCutter:
    """Cuts one split both ways until they agree, and once from there on."""

    def __init__(self, split, out):
        self.split, self.out, self.n_lines, self.states = split, out, 0, [0, 1]
        self.cutters = [_Cutter(split, entry, entry, 1, out) for entry in (0, 1)]

    def feed(self, lines, after_outside, after_inside):
        states = [_states(after_outside, after_inside, s) for s in self.states]
        start = 0
        if len(self.cutters) == 2:
            agreed = np.flatnonzero((states[0][:-1] | states[1][:-1]) == 0)
            start = int(agreed[0]) if len(agreed) else len(lines)
            for cutter, inside in zip(self.cutters, states):
                cutter.feed(lines.slice(0, start), inside[:start], self.n_lines + 1)
            if len(agreed):
                for cutter in self.cutters:
                    cutter.finish(True)
                self.cutters = [_Cutter(self.split, -1, 0, None, self.out)]
        if start < len(lines):
            self.cutters[0].feed(lines.slice(start), states[0][start:-1], self.n_lines + start + 1)
        self.n_lines += len(lines)
        self.states = [int(s[-1]) for s in states]

    def finish(self):
        for cutter, state in zip(self.cutters, self.states):
            cutter.finish(state == 0)
        path, file_name, block = self.split
        row = ["split", None, path, file_name, block, None, self.n_lines, None, None, self.states[0] + 2 * self.states[1]]
        self.out.append(pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PIECE_ARROW)], schema=_PIECE_ARROW))


def _cut_records(batches):
    """mapInArrow body: lines in file order to the records and pieces of their splits."""
    cutter, current, out = None, None, []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        split_no = batch.column("split_no").to_numpy()
        after = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int8) for c in ("after_outside", "after_inside")]
        bounds = [0, *(np.flatnonzero(split_no[1:] != split_no[:-1]) + 1), len(split_no)]
        for s, e in zip(bounds[:-1], bounds[1:]):
            if split_no[s] != current:
                if cutter is not None:
                    cutter.finish()
                current = split_no[s]
                cutter = _SplitCutter([batch.column(c)[int(s)].as_py() for c in ("path", "file_name", "block")], out)
            cutter.feed(batch.column("line").slice(s, e - s), after[0][s:e], after[1][s:e])
        yield from out
        out.clear()
    if cutter is not None:
        cutter.finish()
        yield from out


def _split_entries(splits: DataFrame) -> DataFrame:
    """path, block, first_line and entered (1 inside a quoted field) of every split."""
    before, upto = _lines_before(), Window.partitionBy("path").orderBy("block")
    flips = F.coalesce(F.sum(F.when(F.col("exits") == 1, 1).otherwise(0)).over(upto), F.lit(0))
    # exits: 0 and 3 leave the same state however entered, 2 keeps it and 1 flips it.
    counted = splits.withColumn("flips", flips)
    last = F.last(F.when(F.col("exits").isin(0, 3), F.struct((F.col("exits") / 3).cast("int").alias("state"), "flips")), ignorenulls=True)
    joined = counted.select(
        "path", "block", (F.coalesce(F.sum("n_lines").over(before), F.lit(0)) + 1).alias("first_line"),
        last.over(before).alias("last"), F.coalesce(F.lag("flips").over(upto), F.lit(0)).alias("flips"),
    )
    entered = F.coalesce(F.col("last.state"), F.lit(0)) + F.col("flips") - F.coalesce(F.col("last.flips"), F.lit(0))
    return joined.select("path", "block", "first_line", (entered % 2).cast("int").alias("entered"))


def _stitch(pieces: DataFrame) -> DataFrame:
    """Joins the pieces of records that cross split boundaries, in line order."""
    heads = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owner = pieces.select(
        "path", "line_no",
        F.last(F.when(F.col("kind") == "head", F.col("line_no")), ignorenulls=True).over(heads).alias("start"),
    )
    keyed = pieces.join(owner, ["path", "line_no"])
    grouped = keyed.groupBy("path", "start").agg(
        F.first("file_name").alias("file_name"),
        F.sort_array(F.collect_list(F.struct("line_no", "text", "n_lines", "closed"))).alias("parts"),
    )
    return grouped.select(
        "path", "file_name", F.col("start").alias("line_no"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda acc, p: acc + p["n_lines"]).alias("n_lines"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
        F.element_at("parts", -1)["closed"].alias("complete"),
    )


def export_records(spark: SparkSession, folder: str, keep_header: bool = False) -> DataFrame:
    """Whole CSV records of the exports under ``folder``; see ``export_records_of``."""
    return export_records_of(raw_lines(spark, folder), keep_header)


def cut_records(raw: DataFrame, out_folder: str | None = None) -> DataFrame:
    """Every record of the lines from ``raw_lines_of``, header and blank lines included.

    Columns: path, file_name, line_no, n_lines, complete, blank and record. The text of
    all records is written once; ``all_records`` stores only what is made of them.
    """
    return _cut(raw, {"record": F.col("record")}, out_folder=out_folder)


def _cut(raw: DataFrame, columns: dict[str, Column], headers: DataFrame | None = None, out_folder: str | None = None) -> DataFrame:
    """``columns`` of every record, computed in the split pass, with the record's place.

    The split pass runs once: its output is written to ``out_folder`` (by default a
    fresh folder under the checkpoint folder), columns of records cut inside their split
    under ``part=whole`` and the text of pieces that cross splits under ``part=boundary``.
    Only the boundary part, a few rows per split, is shuffled to stitch records together, and
    the written table spares later steps from rerunning the scan after a lost executor.
    """
    spark = raw.sparkSession
    out = out_folder or work_folder(spark, "records")
    lines = raw.select(
        "path", "file_name", "block", F.xxhash64("path", "block").alias("split_no"), "line",
        open_after("line", inside=False).alias("after_outside"), open_after("line", inside=True).alias("after_inside"),
    )

    def with_columns(records: DataFrame) -> DataFrame:
        if headers is not None:
            records = records.join(headers, "path", "left")
        parsed = records.withColumn("fields", F.when(F.col("complete"), csv_fields("record")))
        parsed = parsed.withColumn("n_fields", F.when(F.col("complete"), F.size("fields")).cast("int"))
        return parsed.withColumn("made", F.struct(*[c.alias(name) for name, c in columns.items()]))

    part = F.when(F.col("kind").isin("whole", "blank"), "whole").when(F.col("kind") == "split", "split").otherwise("boundary")
    pieces = lines.mapInArrow(_cut_records, PIECE_SCHEMA).withColumn("part", part)
    inside = F.col("part") == "whole"
    pieces = with_columns(pieces.withColumns({"record": F.when(inside, F.col("text")), "complete": F.coalesce(inside & F.col("closed"), F.lit(False))}))
    pieces = pieces.withColumn("text", F.when(inside, None).otherwise(F.col("text"))).select(*_PIECE_ARROW.names, "made", "part")
    pieces.write.mode(NEW_ONLY).partitionBy("part").parquet(out)
    pieces = spark.read.schema(pieces.schema).parquet(out)
    entries = _split_entries(pieces.filter(F.col("part") == "split"))
    entered = _with_splits(pieces.filter(F.col("part") != "split"), entries).filter(
        F.col("entry").isin(-1) | (F.col("entry") == F.col("entered"))
    ).withColumn("line_no", F.col("first_line") + F.col("line_no") - 1)
    place = ["path", "file_name", "line_no", "n_lines", "complete", "blank"]
    cut_inside = entered.filter(F.col("part") == "whole").withColumns({"complete": F.col("closed"), "blank": F.col("kind") == "blank"})
    crossing = with_columns(_stitch(entered.filter(F.col("part") == "boundary"))).withColumn("blank", F.lit(False))
    # Written too, so that later steps neither stitch nor parse these few records again.
    crossing = stored(crossing.select(*place, "made"), "crossing-records")
    return cut_inside.select(*place, "made.*").unionByName(crossing.select(*place, "made.*"))


def all_records(raw: DataFrame, columns: dict[str, Column], headers: DataFrame | None = None) -> DataFrame:
    """path, file_name, line_no, n_lines, complete, blank and ``columns`` of every record,
    headers and blank lines included.

    ``columns`` are computed from record (the exact text), complete, fields (unquoted values)
    and n_fields while the records are cut, so nothing else of them is ever written.
    ``headers`` may hold one row per path with further columns for them to use.
    """
    return _cut(raw, columns, headers)


def parsed_records(raw: DataFrame, columns: dict[str, Column], headers: DataFrame | None = None) -> DataFrame:
    """``all_records`` without blank lines and without each file's header."""
    return _cut(raw, columns, headers).filter(~F.col("blank") & (F.col("line_no") > 1)).drop("blank")


# File headers up to this size together are broadcast to the records.
HEADER_BROADCAST_BYTES = 64 * 1024 * 1024


def header_lines(raw: DataFrame) -> DataFrame:
    """path, header (the first line) and names (its fields) of every file, ready to be joined
    to its records. Reads only the first split of each file.
    """
    firsts = raw.filter(F.col("block") == 0).groupBy("path").agg(F.min_by("line", "rid").alias("header"))
    firsts = firsts.withColumn("names", csv_fields("header"))
    headers = stored(firsts, "headers")
    size = headers.agg(F.sum(F.length("path") + 2 * F.length("header"))).first()[0] or 0
    return F.broadcast(headers) if size <= HEADER_BROADCAST_BYTES else headers


def named_fields(names: dict[str, str], required: bool = True) -> dict[str, Column]:
    """For ``parsed_records`` with ``header_lines``: fields by the names in their own file's
    header, as columns of new names. Empty values are null. A header that lacks a name is
    an error if ``required``; else the field is null."""
    def field(name: str) -> Column:
        missing = F.raise_error(F.concat(F.lit(f"no column {name!r} in the header of "), "path"))
        place = F.array_position("names", name).cast("int")
        value = F.get(F.col("fields"), F.when(place > 0, place - 1).otherwise(missing.cast("int") if required else None))
        return F.when(value != "", value)

    return {alias: field(name) for name, alias in names.items()}


def export_records_of(raw: DataFrame, keep_header: bool = False) -> DataFrame:
    """Whole CSV records of the lines from ``raw_lines_of``, cut in parallel.

    Columns: path, file_name, line_no (first line), n_lines, record (exact text without
    the final newline), complete (false for a record still inside quotes at end of
    file), n_fields (null when not complete) and fields (unquoted values). Blank records
    are left out, and so is each file's header unless ``keep_header``.
    """
    return with_fields(cut_records(raw), keep_header)


def with_fields(records: DataFrame, keep_header: bool = False) -> DataFrame:
    """Drops blank records (and headers unless ``keep_header``) and adds the fields."""
    records = records.filter(~F.col("blank")).drop("blank")
    if not keep_header:
        records = records.filter(F.col("line_no") > 1)
    fields = F.when(F.col("complete"), csv_fields("record"))
    return records.withColumn("fields", fields).withColumn(
        "n_fields", F.when(F.col("complete"), F.size("fields")).cast("int")
    )


def parallel_multiline_scan(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, n_lines, record, n_fields and complete of every record."""
    return export_records(spark, folder).select("file_name", "line_no", "n_lines", "record", "n_fields", "complete")


def header_fields(spark: SparkSession, folder: str) -> list[str]:
    """The fields of the first line of the first export file, as they are. Reads only the
    first split of that one file."""
    files = sorted(read_text(spark, folder).inputFiles())
    if not files:
        raise ValueError(f"no export files under {folder}")
    start = read_text(spark, files[0]).filter(F.col("_metadata.file_block_start") == 0)
    return start.select(csv_fields("value").alias("f")).first()["f"]


def multiline_scan(spark: SparkSession, folder: str, width: int = RECORD_WIDTH) -> DataFrame:
    """Headed multi-line CSV read: complete records of exactly ``width`` fields.

    Columns: path, file_name, line_no, fields (empty values as null). Records of another
    width and cut-off records are dropped; the width check holds whatever columns are
    used later, because it is part of the filter, not of a parser mode.
    """
    return complete_records(export_records(spark, folder), width)


def complete_records(records: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """The records of ``export_records_of`` that ``multiline_scan`` keeps."""
    return records.filter(F.col("complete") & (F.col("n_fields") == width)).select(
        "path", "file_name", "line_no", empty_as_null(F.col("fields")).alias("fields")
    )


def line_split_scan(spark: SparkSession, folder: str, width: int = RECORD_WIDTH) -> DataFrame:
    """Line-by-line CSV read: every non-blank physical line after a file's first, parsed
    alone, kept when it yields exactly ``width`` fields.

    Fast and lossy by design: records spanning lines are lost, and fragments that happen
    to have the right width come through. Columns: path, file_name, line_no, fields.
    """
    lines = numbered_lines(spark, folder).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines.withColumn("fields", csv_fields("line")).filter(F.size("fields") == width).select(
        "path", "file_name", "line_no", empty_as_null(F.col("fields")).alias("fields")
    )


# 0-based positions of the study's fields in a review record.
POSITIONS = {"review_id": 3, "recommended": 8, "steam_purchase": 13, "received_for_free": 14, "playtime_at_review": 21}


def positional_project(raw: DataFrame, positions=None, min_fields: int = RECORD_WIDTH) -> DataFrame:
    """Fields picked by position from the complete records of ``raw_lines_of`` that have at
    least ``min_fields``. Extra fields are ignored; empty values become null."""
    picked = {name: F.get(F.col("fields"), i) for name, i in (positions or POSITIONS).items()}
    columns = {name: F.when(v != "", v) for name, v in picked.items()}
    records = parsed_records(raw, {"n_fields": F.col("n_fields"), **columns})
    return records.filter(F.col("complete") & (F.col("n_fields") >= min_fields)).drop("n_lines", "complete")


def native_multiline_read(spark: SparkSession, folder: str) -> DataFrame:
    """Spark's own headed multi-line CSV reader over the exports, for comparison.

    Quote and escape are the double quote, nothing is trimmed, and records whose width
    differs from the header's are dropped. Spark reads each file in one task with this
    reader and gives no line numbers, so the study's jobs use ``multiline_scan``; this
    is here to check them against, and for exports of many small files.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "DROPMALFORMED")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
