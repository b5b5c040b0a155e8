"""Legacy CSV export lines parsed into raw complaint records.

The exports arrive as a table of text lines (file, line number, text), so
parsing is a per-row expression: no file has to be read by a single task, and
a malformed record is quarantined with its reason instead of shifting later
columns.  Line 1 of each file is the header.  Quoting follows the usual CSV
rules: a field in double quotes may contain commas, and a doubled quote inside
it stands for one quote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.sources.feed import latest_versions, parse_timestamp
from complaintlake.sources.schemas import DOUBLE_COLUMNS, INT_COLUMNS, RAW_COLUMNS, TIMESTAMP_COLUMNS

# Tokens read as a missing value.
NULL_TOKENS = ["", "NA", "N/A", "null", "None"]

# One field: a quoted run (doubled quotes inside) or an unquoted run without commas or quotes.
# Possessive quantifiers keep matching linear on long narratives.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*$"
_FIELD_AFTER_COMMA = rf",({_FIELD})"


def split_fields(line):
    """The fields of a well-quoted CSV line, unquoted; null when the quoting is broken."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    unquoted = F.transform(
        quoted,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return F.when(line.rlike(_LINE), unquoted)


@dataclass
class CsvIngest:
    records: DataFrame
    quarantine: DataFrame


def parse_exports(lines: DataFrame, expected_fields: int = len(RAW_COLUMNS)) -> CsvIngest:
    """Typed raw complaint rows keyed by (export_file, line_no), and the quarantined lines with reasons."""
    body = lines.filter(F.col("line_no") != 1)
    # The split array is read by every field below; exploding a one-element array
    # materialises it once per line, where a plain column could be re-evaluated
    # for each reference after the optimizer merges the projections.
    fields = body.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("_f"))
    raw_values = {c: F.col("_f")[i] for i, c in enumerate(RAW_COLUMNS)}
    values = {c: F.when(~v.isin(NULL_TOKENS), v) for c, v in raw_values.items()}

    typed = {}
    bad_number = F.lit(False)
    for c in RAW_COLUMNS:
        v = values[c]
        if c in INT_COLUMNS:
            typed[c] = v.try_cast("int")
            bad_number = bad_number | (v.isNotNull() & typed[c].isNull())
        elif c in DOUBLE_COLUMNS:
            typed[c] = v.try_cast("double")
            bad_number = bad_number | (v.isNotNull() & typed[c].isNull())
        elif c in TIMESTAMP_COLUMNS:
            typed[c] = parse_timestamp(v)
        else:
            typed[c] = v
    reason = (
        F.when(F.col("_f").isNull(), F.lit("unbalanced quotes"))
        .when(F.size("_f") != expected_fields, F.format_string("expected %d fields, found %d", F.lit(expected_fields), F.size("_f")))
        .when(bad_number, F.lit("a numeric field does not parse"))
        .when(typed["complaint_date"].isNull(), F.lit("complaint_date is not yyyy-MM-dd HH:mm:ss"))
    )
    checked = fields.withColumn("_reason", reason)
    records = checked.filter(F.col("_reason").isNull()).select(
        "export_file", "line_no", *[typed[c].alias(c) for c in RAW_COLUMNS]
    )
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "export_file", "line_no", "line", F.col("_reason").alias("reason")
    )
    return CsvIngest(records=records, quarantine=quarantine)


def latest_export_records(records: DataFrame) -> DataFrame:
    """One row per complaint id: the one with the highest (export_file, line_no)."""
    ordered = latest_versions(records, order=[F.col("export_file").desc(), F.col("line_no").desc()])
    return ordered.select(*RAW_COLUMNS)
