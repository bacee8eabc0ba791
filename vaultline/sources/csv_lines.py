"""Parse landing lines into typed staging rows and judge each line.

Rules (the same for every entity):

* blank or whitespace-only lines are skipped (neither accepted nor rejected);
* fields are separated by commas; a double-quoted field may hold commas and ``""`` for a
  quote; an empty field or ``""`` is NULL; nothing is trimmed;
* a line is rejected for the first failure, checked in this order: the field count
  ('field_count'; a line whose quoting cannot be split into fields counts here too), then
  the columns from left to right: a NULL first column ('null_key:c'), a value not of the
  column's type ('bad_type:c'), or text over its byte limit ('too_long:c');
* integers are an optional minus and digits within 64 bits; timestamps are
  'YYYY-MM-DD HH:MM:SS' with an optional 1-9 digit fraction, truncated to microseconds;
  booleans are true, false, t, f, 1 or 0 in any case.

Everything is a built-in expression (a regular expression tokenizer, ``try_cast`` and
byte lengths), so parsing stays in generated JVM code and runs where the lines are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.sources.landing import entity_of, is_blank
from vaultline.specs import STAGING, Field, StagingTable

# Possessive quantifiers never go back, so a field or line of any length takes one pass and no stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Applied to the line with a comma put in front, so every match consumes its separator.
TOKEN_PATTERN = r",(" + _FIELD + r")"
LINE_PATTERN = r"\A(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
BOOLEAN_SPELLINGS = ("true", "false", "t", "f", "1", "0")
TRUE_SPELLINGS = ("true", "t", "1")


def _field(tokens: Column, i: int) -> Column:
    """The i-th field (0-based) of a tokenized line, unquoted; empty and ``""`` are NULL."""
    token = F.try_element_at(tokens, F.lit(i + 1))
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
    value = F.when(token.startswith('"'), inner).otherwise(token)
    return F.when(value != "", value)


def _typed(raw: Column, field: Field) -> Column:
    if field.kind == "bigint":
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    if field.kind == "timestamp":
        return F.when(raw.rlike(TIMESTAMP_PATTERN), F.substring(raw, 1, 26).try_cast("timestamp_ntz"))
    if field.kind == "boolean":
        low = F.lower(raw)
        return F.when(low.isin(*BOOLEAN_SPELLINGS), low.isin(*TRUE_SPELLINGS))
    return raw


def _failure(raw: Column, typed: Column, field: Field, is_key: bool) -> Column:
    checks = []
    if is_key:
        checks.append((raw.isNull(), f"null_key:{field.name}"))
    checks.append((raw.isNotNull() & typed.isNull(), f"bad_type:{field.name}"))
    if field.max_bytes is not None:
        checks.append((F.octet_length(raw) > field.max_bytes, f"too_long:{field.name}"))
    out = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, reason in checks[1:]:
        out = out.when(cond, F.lit(reason))
    return out


def parse_lines(lines: DataFrame, spec: StagingTable) -> DataFrame:
    """Non-blank lines of ``spec``'s files with typed columns and ``reason`` (NULL if accepted).

    Columns: file, line_no, raw_line, reason, then the staging columns.
    """
    mine = lines.where((entity_of() == spec.name) & ~is_blank())
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(TOKEN_PATTERN), 1)
    split = mine.select("file", "line_no", F.col("line").alias("raw_line"),
                        F.col("line").rlike(LINE_PATTERN).alias("well_formed"), tokens.alias("tokens"))
    staged = split.select("file", "line_no", "raw_line", "well_formed",
                          F.size("tokens").alias("n_fields"),
                          *[_field(F.col("tokens"), i).alias(f"raw_{i}") for i in range(len(spec.fields))])
    typed = [_typed(F.col(f"raw_{i}"), f) for i, f in enumerate(spec.fields)]
    reason = F.when(~F.col("well_formed") | (F.col("n_fields") != len(spec.fields)), F.lit("field_count"))
    for i, f in enumerate(spec.fields):
        reason = F.coalesce(reason, _failure(F.col(f"raw_{i}"), typed[i], f, is_key=(i == 0)))
    return staged.select("file", "line_no", "raw_line", reason.alias("reason"),
                         *[t.alias(f.name) for t, f in zip(typed, spec.fields)])


def accepted_rows(parsed: DataFrame, spec: StagingTable) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*spec.columns)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "raw_line", "reason")


def stage(lines: DataFrame, name: str) -> DataFrame:
    """Typed rows of the accepted lines of one entity's files."""
    spec = STAGING[name]
    return accepted_rows(parse_lines(lines, spec), spec)


def all_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of every entity with their reasons."""
    frames = [rejected_rows(parse_lines(lines, spec)) for spec in STAGING.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
