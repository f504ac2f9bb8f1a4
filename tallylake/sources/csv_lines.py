"""Read CSV files as text and determine the header and position of every record.

Orders are numbered by position, each file has its own header, and malformed records are reported
with their raw text. ``spark.read.csv`` supports none of that, and cannot split a file with
multiline fields. Files are therefore scanned as text, which is always splittable.

The first pass builds an index with one summary row per split. The second pass uses that index to
assign line numbers and headers without a shuffle. Only splits that contain multiline quoted fields
are materialized, and their records are reassembled as they are read. Of those, only the few records
that cross a split or batch boundary are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.errors import DeliveryRefused, InputMissing
from tallylake.functions.csv_syntax import parse_cells, ends_within_quotes
from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.running import with_row_numbers_in_file_order
from tallylake.session import settings
from tallylake.sources.csv_pieces import build_record_fragments
from tallylake.storage import Workspace

# Per-partition metadata is broadcast up to this many partitions (256 TB at 128 MB per split).
MAX_BROADCAST_PARTITIONS = 2_000_000

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_ROW_ID_SQL = "monotonically_increasing_id()"
_FILE_NAME_SQL = "url_decode(replace(path, '+', '%2B'))"
_LINE_TEXT_SQL = r"trim(TRAILING '\r\n' FROM raw)"


def _join_partition_metadata(
    df: DataFrame, metadata: DataFrame, n_parts: int
) -> DataFrame:
    if n_parts <= MAX_BROADCAST_PARTITIONS:
        return df.join(F.broadcast(metadata), "part", "left")
    return skew_join(df, metadata, ["part"])


@dataclass(frozen=True)
class CsvLines:
    """The lines and headers of a set of CSV files.

    ``rows`` has the ``by`` columns, ``file_name``, ``line_no``, ``line_text``, ``part`` (the file
    partition containing the line) and ``is_record``, which is false for headers and empty lines.
    ``headers`` has the file's ``header`` and its column ``names`` for each of the ``n_parts``
    partitions. ``by`` lists the key columns that identify a delivery when several are read at once.
    """

    rows: DataFrame
    headers: DataFrame
    n_parts: int
    by: tuple[str, ...] = ()

    def numbered_records(self) -> "CsvLines":
        """Return only records, with a 1-based ``record_no`` per delivery in file and line order."""
        records = self.rows.filter("is_record")
        if "record_no" not in records.columns:
            records = with_row_numbers_in_file_order(records, "record_no", self.by)
        return replace(self, rows=records)

    def with_header_facts(self, exprs: dict[str, Column]) -> DataFrame:
        """Return ``rows`` joined with small metadata columns computed from ``headers``."""
        metadata = self.headers.select(
            "part", *(expr.alias(name) for name, expr in exprs.items())
        )
        return _join_partition_metadata(self.rows, metadata, self.n_parts)


def _parse_headers(partitions: DataFrame, by: Sequence[str]) -> DataFrame:
    return partitions.selectExpr(
        "part", *by, "header", f"{parse_cells('header')} AS names"
    )


def from_table(lines: DataFrame, by: Sequence[str] = ()) -> CsvLines:
    """Build ``CsvLines`` from a table of ``file_name``, ``line_no`` and ``line_text``."""
    lines = lines.withColumn("part", F.xxhash64(*by, "file_name"))
    first_lines = (
        lines.filter("line_text != ''")
        .groupBy("part", *by)
        .agg(
            F.expr("min(line_no) AS header_no"),
            F.expr("min_by(line_text, line_no) AS header"),
        )
    )
    headers, metrics = storage.materialize_with_metrics(
        first_lines, "csv-headers", parts="count(*)"
    )
    rows = _join_partition_metadata(
        lines, headers.select("part", "header_no"), metrics["parts"]
    ).selectExpr(
        "* EXCEPT (header_no)", "line_text != '' AND line_no > header_no AS is_record"
    )
    return CsvLines(rows, _parse_headers(headers, by), metrics["parts"], tuple(by))


@contextmanager
def open_files(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    by: dict[str, str] | None = None,
    numbered: bool = True,
) -> Iterator[CsvLines]:
    """Yield ``CsvLines`` for a file, directory or glob, valid only inside the ``with`` block.

    Files are ordered by path. Lines may end in LF, CRLF or CR. With ``multiline=False``, every line
    is a record regardless of quoting. ``by`` gives the keys and types of the ``key=value``
    partition directories under ``path``, one per delivery. ``numbered=False`` omits ``record_no``.
    """
    by = by or {}
    if not storage.exists(spark, path):
        raise InputMissing(f"no CSV input at {path}")
    # Both passes must produce the same splits, even if executors are added or removed in between.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with settings(spark, {_MIN_PARTITIONS_KEY: min_partitions}), storage.workspace(
        spark, "csv"
    ) as workspace:
        lines = _scan_lines(spark, path, by, multiline)
        transitions = _with_quote_transitions(lines, multiline)
        index, metrics = workspace.store_and_measure(
            _with_quote_states(
                _build_split_index(
                    _summarize_splits(transitions, by, *_QUOTE_STATE_AGGREGATES), by
                ),
                by,
            ),
            "splits",
            parts="count(*)",
            tangled="any(tangled)",
            unclosed="any(ends_open)",
            open_header=f"any({ends_within_quotes('header')})",
        )
        if metrics["tangled"]:
            multiline_df, single_line_df = _separate_multiline_splits(
                transitions, index, metrics["parts"]
            )
            fragments = workspace.store(
                build_record_fragments(multiline_df, lines.columns), "pieces"
            )
            if metrics["unclosed"]:
                raise _build_unclosed_quote_error(fragments, index)
            merged = _merge_cross_split_records(fragments, workspace)
            if numbered or metrics["open_header"]:
                summaries = _summarize_splits(merged, by, line_count="sum(lines)")
                summaries = summaries.union(
                    index.filter("NOT tangled").select(summaries.columns)
                )
                index = workspace.store(_build_split_index(summaries, by), "splits")
            lines = union_all(
                df.select(lines.columns)
                for df in (single_line_df, _fragments_to_lines(merged))
            )
        rows = _with_line_positions(lines, index, metrics["parts"], by)
        rows = rows if numbered else rows.drop("record_no")
        yield CsvLines(rows, _parse_headers(index, by), metrics["parts"], tuple(by))


def from_files(spark: SparkSession, path: str, **options) -> CsvLines:
    """Materialize the result of ``open_files`` so it stays valid until the application ends."""
    with open_files(spark, path, **options) as lines:
        rows = storage.materialize(lines.rows, "csv-lines")
        return replace(
            lines, rows=rows, headers=storage.materialize(lines.headers, "csv-headers")
        )


def _scan_lines(
    spark: SparkSession, path: str, by: dict[str, str], multiline: bool
) -> DataFrame:
    """Read ``raw`` lines with line endings, split IDs, and counters for all and non-empty lines."""
    line_sep, other_sep, text_df = "\n", "\r", spark.read.text(path, lineSep="\n")
    if re.match(rb"[^\r\n]*\r+[^\r\n]", storage.read_first_bytes(text_df)):
        line_sep, other_sep, text_df = "\r", "\n", spark.read.text(path, lineSep="\r")
    # Spark's line separator is detected from the first file. Other line endings are split here.
    raw_sql = f"concat(value, {line_sep!r})"
    if multiline:
        lines_sql = rf"regexp_extract_all({raw_sql}, r'[^\r\n]*+(?:\r\n?|\n)', 0)"
        raw_sql = f"explode(if(contains(value, {other_sep!r}), {lines_sql}, array({raw_sql})))"
    lines = text_df.selectExpr(
        *(
            f"cast({key if key in text_df.columns else 'NULL'} AS {by[key]}) AS {key}"
            for key in by
        ),
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS part",
        f"{raw_sql} AS raw",
    )
    return lines.selectExpr(
        "*",
        f"{_ROW_ID_SQL} AS line_seq",
        rf"if(raw NOT IN ('\n', '\r', '\r\n'), {_ROW_ID_SQL}, NULL) AS filled_seq",
    )


def _summarize_splits(
    lines: DataFrame,
    by: Sequence[str],
    *extra_aggregates: str,
    line_count: str = "count(*)",
) -> DataFrame:
    aggregates = [
        f"{line_count} AS lines",
        "min(line_seq) AS first_line",
        "count(filled_seq) AS filled",
        "min(filled_seq) AS first_filled",
        "min_by(raw, filled_seq) AS raw",
        # Including collect_set makes Spark use hash aggregation instead of sort aggregation.
        "collect_set(split)[0] AS split",
    ]
    return lines.groupBy(*by, "path", "part").agg(
        *map(F.expr, [*aggregates, *extra_aggregates])
    )


def _file_window_sql(by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join([*by, 'path'])} ORDER BY split)"


def _build_split_index(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each split's file header and the offsets from its counters to line and record numbers."""
    # These windows run over one row per split, which is under a million rows for 100 TB.
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    delivery_window = f"OVER ({partition_clause} ORDER BY {_FILE_NAME_SQL}, split)"
    file_window = _file_window_sql(by)
    return summaries.selectExpr(
        "*",
        f"first({_LINE_TEXT_SQL}, true) {file_window} AS header",
        f"if(sum(filled) {file_window} = filled, first_filled, NULL) AS header_seq",
        f"sum(lines) {file_window} - lines + 1 - first_line AS line_shift",
    ).selectExpr(
        "*",
        f"sum(filled - nvl2(header_seq, 1, 0)) {delivery_window} - filled + 1 - first_filled "
        "AS record_shift",
    )


def _with_line_positions(
    lines: DataFrame, index: DataFrame, n_parts: int, by: Sequence[str]
) -> DataFrame:
    offsets = index.select(
        "part", "first_line", "lines", "header_seq", "line_shift", "record_shift"
    )
    is_record = """if(line_seq - first_line BETWEEN 0 AND lines - 1,
        filled_seq IS NOT NULL AND filled_seq IS DISTINCT FROM header_seq,
        raise_error(concat(path, ' changed while it was read')))"""
    return _join_partition_metadata(lines, offsets, n_parts).selectExpr(
        *by,
        f"{_FILE_NAME_SQL} AS file_name",
        "line_seq + line_shift AS line_no",
        f"{_LINE_TEXT_SQL} AS line_text",
        "part",
        f"{is_record} AS is_record",
        "filled_seq + record_shift AS record_no",
    )


def _with_quote_transitions(lines: DataFrame, multiline: bool) -> DataFrame:
    """Add each line's effect on the quote state (inside or outside a quoted field).

    A line either sets the state to ``fixed`` regardless of its previous value, or toggles it
    ``flips`` times (0 or 1). The same holds for any sequence of lines, so a split can be summarized
    without knowing its initial state.
    """
    opens_quote = ends_within_quotes("raw") if multiline else "false"
    stays_in_quotes = (
        ends_within_quotes("""concat('"', raw)""") if multiline else "false"
    )
    cumulative_flips = (
        f"if(flips = 1, {_ROW_ID_SQL} % {1 << 33} + 1, line_seq - {_ROW_ID_SQL})"
    )
    return (
        lines.selectExpr(
            "*", f"{opens_quote} AS opens", f"{stays_in_quotes} AS stays_open"
        )
        .selectExpr(
            "* EXCEPT (stays_open)",
            "if(opens = stays_open, opens, NULL) AS fixed",
            "int(opens AND NOT stays_open) AS flips",
        )
        .selectExpr("*", f"{cumulative_flips} AS flips_so_far")
    )


_QUOTE_STATE_AGGREGATES = (
    "any(opens) AS opens",
    "sum(flips) AS flips",
    "max_by(fixed != (flips_so_far % 2 = 1), nvl2(fixed, line_seq, NULL)) "
    "!= (max(flips_so_far) % 2 = 1) AS fixed",
)


def _with_quote_states(index: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the quote state at the start (``open_before``) and end (``open_after``) of each split."""
    file_window = _file_window_sql(by)
    last_fixed = f"coalesce(last(fixed != flipped, true) {file_window}, false)"
    unclosed_at_eof = f"open_after AND lead(split) {file_window} IS NULL AS ends_open"
    return (
        index.selectExpr("*", f"sum(flips) {file_window} % 2 = 1 AS flipped")
        .selectExpr("* EXCEPT (flipped)", f"{last_fixed} != flipped AS open_after")
        .selectExpr(
            "*", f"coalesce(lag(open_after) {file_window}, false) AS open_before"
        )
        .selectExpr("*", "opens OR open_before AS tangled", unclosed_at_eof)
    )


def _separate_multiline_splits(
    lines: DataFrame, index: DataFrame, n_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of splits with multiline records, and the lines of all other splits.

    The added ``starts_open`` column indicates whether a split starts inside a quoted field.
    """
    states = index.selectExpr(
        "part", "tangled", "first_filled", "open_before AS starts_open"
    )
    lines = _join_partition_metadata(lines, states, n_parts)
    return lines.filter("tangled"), lines.filter("tangled IS NOT TRUE")


def _build_unclosed_quote_error(
    fragments: DataFrame, index: DataFrame
) -> DeliveryRefused:
    offsets = index.join(index.filter("ends_open").select("path"), "path").select(
        "part", "line_shift"
    )
    record_starts = (
        fragments.groupBy("path", "part").agg(F.max("first_seq").alias("seq")).dropna()
    )
    last_start = f"max(struct({_FILE_NAME_SQL}, seq + line_shift))"
    file_name, line_no = (
        record_starts.join(offsets, "part").selectExpr(last_start).first()[0]
    )
    return DeliveryRefused(
        "broken_quoting", f"unmatched quote in {file_name}, line {line_no}"
    )


def _merge_cross_split_records(fragments: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge each record's text into its first fragment, leaving its other fragments empty."""
    is_partial = F.expr("open_before OR open_after")
    partials = fragments.filter(is_partial)
    merged = (
        partials.drop("raw")
        .join(_reassemble_records(partials), "line_seq", "left")
        .fillna({"raw": ""})
    )
    return fragments.filter(~is_partial).unionByName(workspace.store(merged, "mended"))


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Return the full ``raw`` text of each fragmented record, keyed by its first ``line_seq``."""
    preceding_window = "PARTITION BY path ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_record_starts = (
        fragments.groupBy("path", "split", "part")
        .agg(F.max("first_seq").alias("last_start"))
        .selectExpr(
            "part", f"last(last_start, true) OVER ({preceding_window}) AS earlier_seq"
        )
    )
    sorted_texts = "sort_array(collect_list(struct(split, line_seq, raw))).raw"
    return (
        fragments.join(previous_record_starts, "part")
        .groupBy(F.coalesce("first_seq", "earlier_seq"))
        .agg(F.expr(f"array_join({sorted_texts}, '')"))
        .toDF("line_seq", "raw")
    )


def _fragments_to_lines(fragments: DataFrame) -> DataFrame:
    """Explode each fragment to one row per line, with its text on the first and the rest empty."""
    return fragments.selectExpr(
        "*", "explode(sequence(0, lines - 1)) AS later"
    ).withColumns(
        {
            "raw": F.expr("if(later = 0, raw, '')"),
            "line_seq": F.expr("line_seq + later"),
            "filled_seq": F.expr("if(later = 0, filled_seq, NULL)"),
        }
    )
