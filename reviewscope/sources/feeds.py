"""Parsing raw line-delimited JSON feeds into typed rows.

A feed is a DataFrame with one row per line: ``value`` holds the line's text, and feed tables
also carry ``line_id``, ``file_name``, ``line_no`` and ``arrived_at``. Two ways to parse:

* strict: any bad line fails the job, as a batch reader with a declared schema would. The
  failure is raised inside the tasks, so nothing is collected to check first.
* quarantine: good objects become rows, bad lines become quarantine rows with a reason, and the
  job never fails on data.

Both are narrow transformations (no shuffle), so parsing scales with the number of tasks. Each
line is parsed exactly once: the parsed variant and each field's type name are columns of their
own, and no filter is placed between them and the generator that emits the rows. A filter on a
line-level column would be pushed below those columns with their expressions inlined, which
parses the line again for every reference.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.json_objects import (BLANK, GOOD, array_checks, array_elements, first_char,
                                                kinds_match, objects_of, outcome_of,
                                                parse_whole, type_names)
from reviewscope.schemas import BUSINESS_CITY_FIELDS, REVIEW_FIELDS

LINE_COLUMNS = ["line_id", "file_name", "line_no", "arrived_at"]
# Start of the error a strict read raises on a bad line.
BAD_LINE_MESSAGE = "bad feed line"
_SPARK_TYPE = {"string": "string", "number": "double", "integer": "bigint"}


@cache
def _stages(fields: tuple, allow_arrays: bool, column: str) -> tuple[list[dict[str, Column]], Column]:
    """Helper columns of feed lines, each stage using those before it, and the expression of a line's records.

    They are the same for every feed with these fields. Making them takes longer than parsing a small
    file, so they are kept.
    """
    types = type_names("_json", "_head", fields)
    stages = [{"_json": parse_whole(column), "_head": first_char(column)}, {f"_t_{name}": t for name, t in types.items()},
              {"_fits": kinds_match({n: f"_t_{n}" for n in types}, fields)}]
    array_parts = ()
    if allow_arrays:
        all_objects, all_fit = array_checks("_head", "_elements", fields)
        stages += [{"_elements": F.when(F.col("_head") == "[", array_elements("_json"))}, {"_arr_objects": all_objects, "_arr_fits": all_fit}]
        array_parts = ("_arr_objects", "_arr_fits")
    stages.append({"outcome": outcome_of(column, "_json", "_head", "_fits", *array_parts)})
    return stages, objects_of("_json", "_head", "_elements" if allow_arrays else None, fields, allow_arrays)


def _stage(lines: DataFrame, fields, allow_arrays: bool, column: str = "value") -> tuple[DataFrame, Column]:
    """Lines with ``outcome`` and helper columns, and the expression of their records.

    An object that repeats a key is valid JSON and its last value counts, for which the session
    must let variants hold such objects.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stages, records = _stages(tuple(map(tuple, fields)), allow_arrays, column)
    for columns in stages:
        lines = lines.withColumns(columns)
    return lines, records


def _bad_entry(fields) -> Column:
    """One entry for a bad line: its reason and null fields."""
    return F.array(F.struct(F.col("outcome").alias("outcome"),
                            *[F.lit(None).cast(_SPARK_TYPE[kind]).alias(name) for name, kind in fields]))


def line_outcomes(lines: DataFrame, fields, allow_arrays: bool = True, column: str = "value") -> DataFrame:
    """Every line of a feed with its ``outcome``: 'blank', 'good', 'malformed', 'not_object'
    or 'wrong_type'."""
    staged, _ = _stage(lines, fields, allow_arrays, column)
    return staged.select(*lines.columns, "outcome")


def feed_entries(lines: DataFrame, fields, keep=tuple(LINE_COLUMNS), allow_arrays: bool = True,
                 strict: bool = False, column: str = "value") -> DataFrame:
    """One row per object of every good line and one row per bad line; blank lines give none.

    Columns: ``keep``, ``object_pos`` (position in the line, from 0), ``outcome`` ('good' or
    the bad reason) and the typed ``fields`` (null on bad lines). With ``strict``, a bad line
    fails the job instead.
    """
    staged, records = _stage(lines, fields, allow_arrays, column)
    if strict:
        where = F.col("line_id").cast("string") if "line_id" in lines.columns else F.lit("?")
        other = F.raise_error(F.concat(F.lit(BAD_LINE_MESSAGE + " "), F.coalesce(where, F.lit("?")),
                                       F.lit(": "), F.col("outcome")))
    else:
        other = _bad_entry(fields)
    entries = (F.when(F.col("outcome") == GOOD, records)
               .when(F.col("outcome") == BLANK, F.slice(records, 1, 0))
               .otherwise(other))
    exploded = staged.select(*keep, F.posexplode(entries).alias("object_pos", "entry"))
    return exploded.select(*keep, "object_pos", "entry.outcome",
                           *[F.col(f"entry.{name}").alias(name) for name, _ in fields])


def parse_strict(lines: DataFrame, fields, keep=("line_id",), allow_arrays: bool = True,
                 column: str = "value") -> DataFrame:
    """Typed rows of a feed; a bad non-blank line fails the job that reads the result.

    Blank lines give no row. Each object of a good line gives one row with the columns in
    ``keep`` (default ``line_id``) and the typed ``fields``.
    """
    entries = feed_entries(lines, fields, keep, allow_arrays, strict=True, column=column)
    return entries.select(*keep, *[name for name, _ in fields])


def parse_quarantine(lines: DataFrame, fields, allow_arrays: bool = True,
                     with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of a feed without failing on bad lines.

    ``rows`` holds one row per object of every good line, with ``line_id`` and the typed
    fields (and ``file_name``, ``line_no``, ``arrived_at``, ``object_pos`` when
    ``with_position``). ``quarantine`` holds every other non-blank line with ``line_id``,
    ``file_name``, ``line_no`` and ``reason``.
    """
    entries = feed_entries(lines, fields, LINE_COLUMNS, allow_arrays)
    keep = LINE_COLUMNS + ["object_pos"] if with_position else ["line_id"]
    rows = entries.where(F.col("outcome") == GOOD).select(*keep, *[name for name, _ in fields])
    quarantine = entries.where(F.col("outcome") != GOOD).select(
        "line_id", "file_name", "line_no", F.col("outcome").alias("reason"))
    return rows, quarantine


def read_reviews_feed(review_lines: DataFrame) -> DataFrame:
    """The review feed as typed review rows with ``line_id``; fails on any bad line."""
    return parse_strict(review_lines, REVIEW_FIELDS)


def read_businesses_feed(business_lines: DataFrame) -> DataFrame:
    """The business feed as (line_id, business_id, city); fails on any bad line.
    Other fields are ignored whatever their type."""
    return parse_strict(business_lines, BUSINESS_CITY_FIELDS)


def extract_json_fields(lines: DataFrame, fields, column: str = "value", keep=("line_id",)) -> DataFrame:
    """``keep`` columns and the typed ``fields`` pulled from the JSON text in ``column`` of every
    non-blank row, each of which must be one JSON object; any other row fails the job."""
    return parse_strict(lines, fields, keep=keep, allow_arrays=False, column=column)


def read_json_lines(spark: SparkSession, path: str, fields) -> DataFrame:
    """Typed rows of line-delimited JSON files with a declared schema; fails on any bad line.
    Blank lines are skipped and a line may hold an array of objects."""
    lines = spark.read.text(path)
    return parse_strict(lines, fields, keep=())
