"""Readers and schema inference for the published export, an archive of CSV files with header rows."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    create_map,
    elt,
    from_csv,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
)

from moundworks.errors import NoRowsError, require_columns
from moundworks.functions.spelling import (
    get_type_kind,
    parse_literal,
    matches_literal_pattern,
)
from moundworks.schema import PITCH_TABLE_TYPES

# Quotes inside a quoted field are escaped by doubling them.
CSV_DIALECT = {"escape": '"'}

# Each distinct header becomes a literal in the query plan, so their number must be capped.
MAX_HEADERS = 200

# If any archive member exceeds this size, lines are rebalanced across partitions before parsing.
MAX_BYTES_PARSED_IN_PLACE = 8 * 2**20

_NON_BLANK_LINE_PATTERN = r"(?m)^[^\S\r\n]*\S[^\r\n]*"

# Maps each inferred type kind to its Spark SQL type, narrowest first.
INFERRED_TYPES = {
    "integer": "bigint",
    "number": "double",
    "date": "date",
    "timestamp": "timestamp",
    "text": "string",
}


def filter_data_members(members_df: DataFrame) -> DataFrame:
    """The members that hold pitches, without notes and the resource forks that macOS adds."""
    file_name = col("file_name")
    return members_df.filter(
        file_name.rlike(r"(?i)\.csv\z") & ~file_name.startswith("__MACOSX")
    )


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under `folder` with all columns as strings. The files must share a header.

    Empty and missing fields are null. Spark already skips `__MACOSX` as a hidden directory.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    try:
        return reader.csv(folder, header=True, enforceSchema=False, **CSV_DIALECT)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise NoRowsError(f"There is no CSV data file in {folder}.") from error
        raise


def read_release(members_df: DataFrame) -> DataFrame:
    """Parse an archive's CSV members (`file_name`, `content`) with all columns as strings.

    Nothing is extracted to disk. Columns are matched by header name, so their order may differ between
    members. One scan collects the headers and a second parses the rows, regardless of the number of headers.
    """
    files = filter_data_members(members_df).withColumn(
        "header", regexp_extract("content", _NON_BLANK_LINE_PATTERN, 0)
    )
    max_size_by_header = files.groupBy("header").agg(F.max(octet_length("content")))
    headers = {
        header: size
        for header, size in max_size_by_header.orderBy("header").take(MAX_HEADERS + 2)
        if header
    }
    if not headers:
        raise NoRowsError("The archive holds no CSV data file.")
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"The data files have more than {MAX_HEADERS} different headers."
        )

    layout_index = array_position(lit(list(headers)), col("header")).cast("int")
    exploded_lines = posexplode(
        regexp_extract_all("content", lit(_NON_BLANK_LINE_PATTERN), 0)
    ).alias("position", "line")
    lines_df = (
        files.withColumn("layout", layout_index)
        .select("layout", exploded_lines)
        .filter(col("position") > 0)
    )
    if max(headers.values()) > MAX_BYTES_PARSED_IN_PLACE:
        lines_df = lines_df.hint("rebalance")

    layouts = [next(csv.reader([header.removeprefix("\ufeff")])) for header in headers]
    positional_schema = ", ".join(
        f"field_{index} string" for index in range(max(map(len, layouts)))
    )
    parsed_df = lines_df.select(
        "layout", inline(array(from_csv("line", positional_schema, CSV_DIALECT)))
    )
    return parsed_df.select(*_map_fields_to_columns(layouts))


def _map_fields_to_columns(layouts: Sequence[Sequence[str]]) -> list[Column]:
    """Map positional fields to named columns using each row's `layout`. Names are matched case-insensitively."""
    canonical_names: dict[str, str] = {}
    field_maps: list[dict[str, Column]] = []
    for names in layouts:
        resolved_names = [
            canonical_names.setdefault(name.lower(), name) for name in names
        ]
        if len(set(resolved_names)) < len(resolved_names):
            raise ValueError(f"A header names a column twice: {', '.join(names)}.")
        field_maps.append(
            {name: col(f"field_{index}") for index, name in enumerate(resolved_names)}
        )
    null_col = lit(None).cast("string")
    return [
        elt("layout", *(fields.get(name, null_col) for fields in field_maps)).alias(
            name
        )
        for name in canonical_names.values()
    ]


def cast_to_types(
    text: DataFrame, types: Mapping[str, str] = PITCH_TABLE_TYPES
) -> DataFrame:
    """Cast string columns to `types`. Values that are not valid literals of their type become null."""
    require_columns(text, types, "the pitch table")
    return text.select(
        *(
            parse_literal(text[f"`{name}`"], data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def infer_column_kinds(text: DataFrame) -> DataFrame:
    """Infer the narrowest type kind that fits each string column, and count its non-null and null values.

    A single scan aggregates the kinds seen in each column into a bitmask.
    """
    kind_bits = {kind: 1 << position for position, kind in enumerate(INFERRED_TYPES)}
    kind_by_mask = {
        **{mask: kind for kind, mask in kind_bits.items()},
        kind_bits["integer"] | kind_bits["number"]: "number",
    }
    kind_lookup = create_map(
        *(lit(item) for pair in kind_by_mask.items() for item in pair)
    )

    field = col("field")
    narrowest_kind_bit = coalesce(
        *(
            when(matches_literal_pattern(field, kind), kind_bits[kind])
            for kind in INFERRED_TYPES
            if kind != "text"
        ),
        when(field.isNotNull(), kind_bits["text"]),
    )
    return (
        text.select(posexplode(array("*")).alias("position", "field"))
        .groupBy("position")
        .agg(
            bit_or(narrowest_kind_bit).alias("bits"),
            count(field).alias("n_values"),
            count("*").alias("n"),
        )
        .select(
            lit(text.columns)[col("position")].alias("column_name"),
            coalesce(try_element_at(kind_lookup, "bits"), lit("text")).alias(
                "inferred_kind"
            ),
            "n_values",
            (col("n") - col("n_values")).alias("n_empty"),
        )
    )


def with_inferred_types(text: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred from all of its values."""
    kinds = {
        row.column_name: row.inferred_kind for row in infer_column_kinds(text).collect()
    }
    return cast_to_types(
        text, {name: INFERRED_TYPES[kinds.get(name, "text")] for name in text.columns}
    )


def reconcile_schema(text: DataFrame, canonical_types: Mapping[str, str]) -> DataFrame:
    """Compare each column's inferred type kind with its kind in the canonical schema."""
    canonical_kinds = [
        struct(
            lit(name).alias("column_name"),
            lit(
                get_type_kind(canonical_types[name])
                if name in canonical_types
                else None
            )
            .cast("string")
            .alias("canonical_kind"),
        )
        for name in text.columns
    ]
    return (
        text.sparkSession.tvf.inline(array(*canonical_kinds))
        .join(infer_column_kinds(text), "column_name", "left")
        .fillna({"inferred_kind": "text", "n_values": 0, "n_empty": 0})
        .withColumn("differs", ~col("inferred_kind").eqNullSafe(col("canonical_kind")))
        .select(
            "column_name",
            "inferred_kind",
            "canonical_kind",
            "differs",
            "n_values",
            "n_empty",
        )
    )
