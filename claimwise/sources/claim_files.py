"""Delivered export files, one row per text line: splitting, validating and typing lines.

A file arrives as rows ``(file_name, line_no, line, received_at)``; line 1 is
its header and fields map to columns by header name, so files that list their
columns in another order parse the same way. Every step is a column
expression: fields are split with one regular expression that honours CSV
quoting, the header reaches each line through an equi-join on the file name
(a small table of one row per file, broadcast by the optimizer when its
measured size allows it), and typing uses safe casts, so no Python runs per
line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS

# One CSV field: a quoted field with doubled quotes inside, or an unquoted run
# without commas that does not begin with a quote; it must start the line or
# follow a comma and end the line or precede a comma. Possessive repeats keep
# the match from recursing over long quoted fields.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)(?=,|$)'
# A whole number, and a decimal number with an optional exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = "NaN"

LABELED_PREFIX = "claims_labeled_"
OPEN_PREFIX = "claims_open_"

ID = "id"
TARGET = "loss"
CANONICAL = [ID, *CAT_COLUMNS, *CONT_COLUMNS, TARGET]
_CAT_SLICE = (2, len(CAT_COLUMNS))
_CONT_SLICE = (2 + len(CAT_COLUMNS), len(CONT_COLUMNS))

FIELD_COUNT = "field_count"
BAD_ID = "bad_id"
BAD_NUMBER = "bad_number"

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
])


def split_fields(line: Column) -> Column:
    """array<string> of a line's fields: quotes removed, an empty field is null, quoted or not."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"')
        return F.when(f.isin("", '""'), F.lit(None).cast("string")).when(f.startswith('"'), inner).otherwise(f)

    return F.transform(raw, unquote)


def is_integer_text(s: Column, type_name: str = "bigint") -> Column:
    """True for a whole number that fits the integer type (64 bits by default)."""
    return s.rlike(INTEGER_PATTERN) & s.try_cast(type_name).isNotNull()


def is_number_text(s: Column) -> Column:
    """True for a decimal number or NaN."""
    return (s == NAN_TEXT) | s.rlike(NUMBER_PATTERN)


def file_kind(file_name: Column) -> Column:
    return (F.when(file_name.startswith(LABELED_PREFIX), F.lit("labeled"))
            .when(file_name.startswith(OPEN_PREFIX), F.lit("open")))


def export_date(file_name: Column) -> Column:
    """The yyyymmdd date written in the file name."""
    return F.try_to_timestamp(F.regexp_extract(file_name, r"_([0-9]{8})_", 1), F.lit("yyyyMMdd")).cast("date")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, header fields and where each known column sits."""
    names = F.array(*[F.lit(c) for c in CANONICAL])
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", F.col("line").alias("header_line"))
            .withColumn("header", split_fields(F.col("header_line")))
            .withColumn("header_fields", F.size("header"))
            .withColumn("slots", F.transform(names, lambda n: F.array_position(F.col("header"), n).cast("int") - 1)))


def classified(lines: DataFrame) -> DataFrame:
    """Every line with its file's header and flags: empty, header repeat or data line."""
    lines = lines.select("file_name", "line_no", "line", "received_at")
    joined = lines.join(headers(lines), "file_name", "left")
    is_empty = F.col("line") == ""
    repeat = (F.col("line_no") > 1) & (F.col("line") == F.col("header_line"))
    return (joined
            .withColumn("is_empty", is_empty)
            .withColumn("is_header_repeat", F.coalesce(repeat, F.lit(False)))
            .withColumn("is_data", (F.col("line_no") > 1) & ~is_empty & ~F.col("is_header_repeat")))


def _rejection(fields: Column, values: Column) -> Column:
    id_text = values.getItem(0)
    numbers = F.slice(values, _CONT_SLICE[0], _CONT_SLICE[1] + 1)
    bad_number = F.exists(numbers, lambda v: v.isNotNull() & ~is_number_text(v))
    id_ok = id_text.isNotNull() & is_integer_text(id_text)
    return (F.when(F.col("header_fields").isNull() | (F.size(fields) != F.col("header_fields")), F.lit(FIELD_COUNT))
            .when(~id_ok, F.lit(BAD_ID))
            .when(bad_number, F.lit(BAD_NUMBER)))


def to_double(v: Column) -> Column:
    """A validated number field as double; NaN stays NaN."""
    return F.when(v == NAN_TEXT, F.lit(float("nan"))).otherwise(v.try_cast("double"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines split by header into canonical order, with a rejection reason or null.

    Columns: file_name, line_no, received_at, kind, export_date, fields
    (field count), reason, id, cats, conts, loss.
    """
    data = classified(lines).filter("is_data").withColumn("_fields", split_fields(F.col("line")))
    # The split fields are referenced twice here so that the optimizer keeps
    # them as one computed value instead of re-splitting the line per element.
    fields = F.col("_fields")
    values = F.when(F.size(fields) >= 0, F.transform("slots", lambda i: F.get(fields, i)))
    data = data.withColumn("_values", values)
    # The typed values leave through a generator: filters on them (such as
    # "accepted lines only") stay above it instead of being pushed down and
    # re-evaluating the whole parse once per reference.
    typed = F.struct(
        F.size("_fields").alias("fields"),
        _rejection(F.col("_fields"), F.col("_values")).alias("reason"),
        F.col("_values").getItem(0).try_cast("bigint").alias("id"),
        F.slice("_values", _CAT_SLICE[0], _CAT_SLICE[1]).alias("cats"),
        F.transform(F.slice("_values", _CONT_SLICE[0], _CONT_SLICE[1]), to_double).alias("conts"),
        to_double(F.col("_values").getItem(len(CANONICAL) - 1)).alias("loss"),
    )
    return data.select(
        "file_name", "line_no", "received_at",
        file_kind(F.col("file_name")).alias("kind"),
        export_date(F.col("file_name")).alias("export_date"),
        F.inline(F.array(typed)),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted lines in the ingest layout; loss is null for open-claim files."""
    return (parsed.filter(F.col("reason").isNull())
            .select("file_name", "line_no", "received_at", "id", "cats", "conts",
                    F.when(F.col("kind") == "labeled", F.col("loss")).cast("double").alias("loss"),
                    "kind"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, reason and field count."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "fields")


def as_claims_table(rows: DataFrame, labeled: bool) -> DataFrame:
    """Accepted rows with the claims tables' columns: id, cat1…, cont1…[, loss]."""
    cols = [F.col("id")]
    cols += [F.col("cats").getItem(i).alias(c) for i, c in enumerate(CAT_COLUMNS)]
    cols += [F.col("conts").getItem(i).alias(c) for i, c in enumerate(CONT_COLUMNS)]
    if labeled:
        cols.append(F.col("loss"))
    return rows.select(*cols)


def complete_rows(rows: DataFrame) -> DataFrame:
    """Accepted rows with no null or NaN in any parsed column (loss is ignored for open files)."""
    no_null_cat = ~F.exists("cats", lambda v: v.isNull())
    no_missing_cont = ~F.exists("conts", lambda v: v.isNull() | F.isnan(v))
    loss_ok = (F.col("kind") != "labeled") | (F.col("loss").isNotNull() & ~F.isnan("loss"))
    return rows.filter(F.col("id").isNotNull() & no_null_cat & no_missing_cont & loss_ok)
