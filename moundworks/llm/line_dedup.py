"""Deduplication of repeated runs of lines using a suffix array.

Each document is a sequence of line ids. A unique line cannot be part of a duplicate run, so only the
segments of consecutive duplicate lines (identified by the `stretch` column) are indexed. In their suffix
array, all occurrences of a run fall in one interval whose adjacent suffixes share at least that run as a
prefix. The first occurrence in corpus order is kept and the rest are removed. Everything runs in the JVM,
on hashes: texts are read only to split them into lines, and once more to remove the duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from moundworks.cluster import broadcast_if_small, materialize
from moundworks.llm.columns import bind, document_key, index_range
from moundworks.llm.hot_keys import Lookup
from moundworks.llm.suffix_array import suffix_array, with_previous_non_null

_WHITE_SPACE = " \t\v\f\r"


def drop_repeated_runs(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 1,
    runs_column: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence of each.

    A run is a series of at least `min_lines` consecutive lines with at least `min_chars` characters. By
    default every repeated line qualifies, since boilerplate can be a single word. With higher minimums, a
    short line such as "}" is removed only as part of a longer run. A run is a duplicate if an equal run starts
    earlier in the same document or in one with a smaller id. A line's first occurrence is never removed.
    Lines end at "\\n" and are trimmed before comparison. Blank lines are ignored when matching, and
    removed only from within a removed run. If `runs_column` is given, that column is added or
    replaced. It lists the maximal removed runs as zero-based (`first_line`, `last_line`) pairs.

    All rows and other columns are preserved: a fully duplicated text becomes empty and a null text stays
    null. Long texts are not truncated. Rows with the same id and text are treated as one document and get
    the same result. Null ids sort last, and a hash of the text breaks id ties. Empty input gives empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character.")
    duplicate_lines = materialize(
        _find_duplicate_lines(docs, min_lines, min_chars), "repeated-lines"
    )
    runs = broadcast_if_small(
        _merge_runs(_find_duplicate_run_starts(duplicate_lines)), "removed-runs"
    )

    keyed_df = docs.select(
        struct("*").alias("row"), col("text"), document_key().alias("document")
    )
    removed_indices = flatten(
        transform("runs", lambda run: sequence(run["first_line"], run["last_line"]))
    )
    retained_lines = bind(
        split("text", "\n"),
        lambda lines: transform(
            array_except(index_range(size(lines)), removed_indices),
            lambda idx: lines[idx],
        ),
    )
    deduped_text = when(col("runs").isNull(), col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    result = col("row").withField("text", deduped_text)
    if runs_column:
        result = result.withField(runs_column, coalesce("runs", array()))
    # Clear the text inside the row struct so that the join carries only one copy of it.
    joined_df = keyed_df.withColumn("row", col("row").withField("text", lit(""))).join(
        runs, "document", "left"
    )
    return joined_df.select(result.alias("row")).select("row.*")


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, as symbols for `suffix_array`.

    `number` is the index among a document's non-blank lines. `need` and `last_line` are the line count and last
    line of the shortest run from this line that meets both minimums; they are null if the segment ends first.
    """
    trimmed_content = btrim("content", lit(_WHITE_SPACE))
    non_blank_lines = F.filter(
        transform(
            split("text", "\n"),
            lambda text, idx: struct(idx.alias("line"), text.alias("content")),
        ),
        lambda entry: btrim(entry["content"], lit(_WHITE_SPACE)) != "",
    )
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode_outer(non_blank_lines).alias("number", "entry"))
        .select("document", "number", "entry.*")
        .withColumn("content", trimmed_content)
        .withColumns(
            {
                "hash": xxhash64("content"),
                "checksum": F.hash("content"),
                "chars": length("content"),
            }
        )
    )
    lines = materialize(lines.drop("content"), "lines").filter(
        col("number").isNotNull()
    )

    keys = ["hash", "checksum", "chars"]
    location = xxhash64("document", "number")
    duplicate_keys = (
        lines.groupBy(*keys)
        .agg((F.min(location) != F.max(location)).alias("repeats"))
        .filter("repeats")
    )
    line_ids = Lookup(
        duplicate_keys.select(*keys, monotonically_increasing_id().alias("symbol")),
        keys,
        "line-ids",
    )

    doc_window = Window.partitionBy("document").orderBy("number")
    segment_window = Window.partitionBy("document", "stretch")
    ordered_window = segment_window.orderBy("number")
    min_chars_window = segment_window.orderBy("chars_before").rangeBetween(
        0, min_chars - 1
    )
    is_long_enough = (
        F.sum("chars").over(segment_window) - col("chars_before") >= min_chars
    ) & (col("length") - col("position") >= min_lines)
    last_line = greatest(
        F.max("line").over(min_chars_window),
        lead("line", min_lines - 1).over(ordered_window),
    )
    return (
        line_ids.join(lines)
        .select("document", "number", "line", "chars", "symbol")
        .distinct()
        .withColumn("stretch", col("number") - row_number().over(doc_window))
        .withColumns(
            {
                "position": row_number().over(ordered_window) - 1,
                "length": count("*").over(segment_window),
                "chars_before": F.sum("chars").over(ordered_window) - col("chars"),
            }
        )
        .withColumns(
            {
                "need": when(
                    is_long_enough,
                    greatest(count("*").over(min_chars_window), lit(min_lines)),
                ),
                "last_line": when(is_long_enough, last_line),
                "sequence": struct("document.*", "stretch"),
            }
        )
        .drop("chars", "chars_before", "stretch")
    )


def _find_duplicate_run_starts(lines: DataFrame) -> DataFrame:
    """Return the starting lines of runs that meet the minimums and have an earlier occurrence."""
    start = struct("sequence.id", "sequence.version", "number")
    symbols = lines.select("sequence", "length", "position", "symbol", "number", "need")
    suffixes = suffix_array(
        symbols, [F.min(start).alias("start"), F.min("need").alias("need")]
    )

    # A suffix starts a new interval if its longest common prefix (LCP) with the previous one is below its minimum run.
    interval_start = when(col("lcp") < col("need"), col("place"))
    intervals = with_previous_non_null(
        suffixes.filter(col("need").isNotNull()), "opened", interval_start
    )
    first_starts = intervals.groupBy(coalesce(interval_start, "opened")).agg(
        F.min("start").alias("start")
    )
    return (
        lines.filter(col("need").isNotNull())
        .withColumn("start", start)
        .join(first_starts, "start", "left_anti")
    )


def _merge_runs(run_starts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs. Return one row per `document`, with its `runs` sorted."""
    doc_window = Window.partitionBy("document").orderBy("number")
    is_new_run = col("number") > lag(col("number") + col("need"), 1, -1).over(
        doc_window
    )
    return (
        run_starts.withColumn("is_apart", is_new_run)
        .withColumn("run", count_if("is_apart").over(doc_window))
        .groupBy("document", "run")
        .agg(
            struct(
                F.min("line").alias("first_line"), F.max("last_line").alias("last_line")
            ).alias("span")
        )
        .groupBy("document")
        .agg(sort_array(collect_list("span")).alias("runs"))
    )
