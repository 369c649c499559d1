"""Values-JSON files: one JSON array of arrays per file, header first.

Census-style sources answer with a single JSON document such as
``[["NAME","state"],["Alder County","01"], ...]``.  Every cell is read as text
(numbers keep their digits, ``null`` stays null) and matched to the header by
name, whatever the column order.

The parse is one ``from_json`` per file body, so files are parsed in parallel,
one task per group of files; nothing is collected.  A file is *parsable* when
the whole body is a JSON array whose elements are all arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES_SCHEMA = "array<array<string>>"

# Workflows whose landed files are values-JSON documents.
JSON_WORKFLOWS = ("STATE_NAMES", "COUNTY_NAMES", "POPULATION_BY_RACE", "HOUSEHOLD_INCOME")


def parse_values(body: Column) -> Column:
    """``array<array<string>>`` of the document, null unless it is an array of arrays."""
    # a reader stops at the end of the first document; an end mark behind it shows that nothing else follows
    marked = F.from_json(
        F.concat(F.lit("["), body, F.lit(',[["#end"]]]')), f"array<{VALUES_SCHEMA}>", {"allowSingleQuotes": "false"}
    )

    def whole(parts: Column) -> Column:
        ended = (F.size(parts) == 2) & (F.get(F.get(F.get(parts, 1), 0), 0) == "#end")
        return ended & F.forall(F.get(parts, 0), lambda row: row.isNotNull())

    # a filter over an array of one keeps the parsed text a single expression
    return F.get(F.get(F.filter(F.array(marked), whole), 0), 0)


def with_values(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``values``, ``header`` and ``data_rows`` columns to a frame of file bodies.

    The values are exploded from an array of one.  Otherwise Spark would move a filter on them, and the
    parsing with it, to before the files are spread, where one task can hold them all.
    """
    return (
        files.select("*", F.explode(F.array(parse_values(F.col(body)))).alias("values"))
        .withColumn("header", F.get(F.col("values"), 0))
        .withColumn(
            "data_rows",
            F.when(F.col("values").isNotNull(), F.size("values") - 1).cast("bigint"),
        )
    )


def header_is(header: Column, names: Sequence[str]) -> Column:
    """True when the header's names are exactly the given set (case-sensitive)."""
    expected = F.array(*[F.lit(n) for n in sorted(set(names))])
    have = F.sort_array(F.array_distinct(header))
    return F.coalesce(have == expected, F.lit(False))


def places(names: Sequence[str]) -> Column:
    """Where ``header`` has each name, from 1; 0 when it is absent.

    Found once per file, so that its rows need no search for their cells.
    """
    return F.struct(*[F.array_position("header", name).cast("int").alias(name) for name in dict.fromkeys(names)]).alias("places")


def explode_rows(parsed: DataFrame, keep: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per data row: ``keep`` columns, ``row_no`` (1-based), ``row`` and the ``places`` of the named cells."""
    data = F.slice(F.col("values"), 2, F.greatest(F.size("values") - 1, F.lit(0)))
    return parsed.select(*keep, places(names), "values").select(
        *keep,
        "places",
        F.posexplode(data).alias("row_pos", "row"),
    ).withColumn("row_no", F.col("row_pos") + 1).drop("row_pos")


def cell(name: str) -> Column:
    """The cell of ``row`` under one of the names in ``places``; null when the header lacks it."""
    return F.get(F.col("row"), F.col("places").getField(name) - 1)


def column_exists(name: str, header: Column | None = None) -> Column:
    header = F.col("header") if header is None else header
    return F.array_contains(header, name)
