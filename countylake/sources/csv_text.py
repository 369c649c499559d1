"""CSV file bodies held as text: comma separated, a header line first.

Fields may be double-quoted, with a doubled quote inside.  A record is one
line; a body that does not end in a newline was cut off in transfer.  Lines are
split into fields with a regular expression that only splits on commas outside
quotes, so parsing stays in the JVM and runs per line in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.sources.values_json import places

_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed.

    Most lines hold no quotes; they are split at each comma, which takes a fraction of the time.
    """
    clean = F.when(line.contains("\r"), F.regexp_replace(line, r"\r$", "")).otherwise(line)
    quoted = F.transform(F.split(clean, _OUTSIDE_QUOTES_COMMA, -1), unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(clean, ",", -1))


def body_lines(body: Column) -> Column:
    """The pieces between newlines; a final piece without newline counts."""
    pieces = F.split(body, "\n", -1)
    return F.when(
        body.endswith("\n"), F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    ).otherwise(pieces)


def is_cut_off(body: Column) -> Column:
    return ~body.endswith("\n")


def explode_records(
    files: DataFrame, keep: list[str], names: Sequence[str], rename: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row per data line: ``keep`` columns, ``row_no``, ``row`` and the ``places`` of the named cells.

    ``rename`` changes the header's names before the given ones are looked up.
    """
    header = split_fields(F.get(F.col("_lines"), 0))
    with_header = files.select(*keep, body_lines(F.col("body")).alias("_lines")).select(
        *keep, "_lines", (F.transform(header, rename) if rename else header).alias("header")
    )
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    return with_header.select(*keep, "_lines", places(names)).select(
        *keep, "places", F.posexplode(data).alias("row_pos", "_line")
    ).select(
        *keep,
        "places",
        (F.col("row_pos") + 1).alias("row_no"),
        split_fields(F.col("_line")).alias("row"),
    )


def normalize_name(name: Column) -> Column:
    """Spaces and hyphens become ``_``, then lower case; nothing else changes."""
    return F.lower(F.regexp_replace(name, r"[ \-]", "_"))


#: Texts that a typed column accepts; all else in such a column rejects the file.
TYPE_PATTERNS = {"bigint": r"^-?[0-9]+$", "double": r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}
US_DATE = "MM/dd/yyyy"


def typed_value(text: Column, type_name: str) -> Column:
    """The value of a text under a declared type, null if it does not fit; ``us_date`` is a date written MM/DD/YYYY."""
    if type_name == "string":
        return text
    if type_name == "us_date":
        return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_timestamp(text, F.lit(US_DATE)).cast("date"))
    return F.when(text.rlike(TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def declared_rows(files: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the files that fit a declared schema, and ``file_name, reject_reason`` of all others.

    ``files`` hold one ``body`` each.  Columns are found by their normalised names, in any order, and others are
    ignored.  An empty field or ``NA`` is null.  A file that is cut off, lacks a column, or has a
    record with another number of fields or a value that does not fit its type is rejected whole.
    """
    def record_of(line: Column) -> Column:
        return F.transform(split_fields(line), lambda value: F.when((value != "") & (value != "NA"), value))

    # each step is exploded from an array of one, so that a body is cut up once however often later steps name its parts
    pieces = files.select(*keep, is_cut_off(F.col("body")).alias("cut"), F.explode(F.array(F.split("body", "\n", -1))).alias("lines"))
    header = F.transform(split_fields(F.get("lines", 0)), normalize_name)
    headed = pieces.select(*keep, "cut", "lines", F.explode(F.array(header)).alias("header"))
    parts = F.struct(
        F.size("header").alias("width"),
        F.array(*[F.array_position("header", name).cast("int") for name, _ in columns]).alias("places"),
        # nothing follows the last newline of a complete body
        F.transform(F.slice("lines", 2, F.greatest(F.size("lines") - 2, F.lit(0))), record_of).alias("records"),
    )
    parsed = headed.select(*keep, "cut", F.explode(F.array(parts)).alias("file")).select(*keep, "cut", "file.*")

    def text(record: Column, at: int) -> Column:
        return F.get(record, F.get(F.col("places"), at) - 1)

    def misfit(record: Column) -> Column:
        bad = F.lit(False)
        for at, (_, type_name) in enumerate(columns):
            if type_name != "string":
                bad |= text(record, at).isNotNull() & typed_value(text(record, at), type_name).isNull()
        return bad

    checked = parsed.withColumn(
        "reject_reason",
        F.when(F.col("cut"), "cut_off")
        .when(F.array_contains("places", 0), "missing_column")
        .when(F.exists("records", lambda r: F.size(r) != F.col("width")), "wrong_number_of_fields")
        .when(F.exists("records", misfit), "value_does_not_fit_type"),
    )
    rejected = checked.where("reject_reason is not null").select("file_name", "reject_reason")
    rows = checked.where("reject_reason is null").select(*keep, "places", F.posexplode("records").alias("row_pos", "record"))
    return rows.select(
        *keep,
        (F.col("row_pos") + 1).alias("row_no"),
        *[typed_value(text(F.col("record"), at), type_name).alias(name) for at, (name, type_name) in enumerate(columns)],
    ), rejected
