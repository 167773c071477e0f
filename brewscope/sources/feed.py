"""Raw purchase drops: field parsing, acceptance, quarantine and per-file reports.

Drops arrive as CSV text. Each field is trimmed of white space and of one pair of
enclosing double quotes, and empty text is NULL. Ids are an optional minus and
digits within 64 bits; dates are real yyyy-MM-dd dates; a total has at most 8
integer and 2 fraction digits, a rating at most 1 and 2. A line is accepted when
every non-NULL field parses and purchase_id, purchase_date and shopper_id are
present; ranges are not checked here (a rating of 6 is accepted).

All parsing is built-in column expressions, so it runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["purchase_id", "purchase_date", "product_id", "shopper_id", "total", "rating"]
REQUIRED = ("purchase_id", "purchase_date", "shopper_id")
# Text shape and target type of each field.
FIELD_RULES = {
    "purchase_id": (r"^-?[0-9]+$", "bigint"),
    "purchase_date": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "date"),
    "product_id": (r"^-?[0-9]+$", "bigint"),
    "shopper_id": (r"^-?[0-9]+$", "bigint"),
    "total": (r"^-?[0-9]{1,8}(\.[0-9]{1,2})?$", "decimal(10,2)"),
    "rating": (r"^-?[0-9](\.[0-9]{1,2})?$", "decimal(3,2)"),
}
LINE_KEY = ["feed_file", "line_no"]


# The white space trimmed around a field: the ASCII space, tab, line feed, vertical tab,
# form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"


def clean_text(c: Column) -> Column:
    """Trim white space and one pair of enclosing quotes; empty text becomes NULL.

    Built from string functions rather than a regular expression: the optimizer
    inlines this expression wherever a parsed field is used, so it must be cheap.
    """
    t = F.btrim(c, F.lit(_WHITE_SPACE))
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.nullif(F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t), F.lit(""))


def parsed_value(text: Column, field: str) -> Column:
    """The typed value of cleaned `text`, NULL when it does not parse."""
    pattern, target = FIELD_RULES[field]
    return F.when(text.rlike(pattern), text.try_cast(target))


def with_parsed_fields(feed: DataFrame) -> DataFrame:
    """Add for each field `<f>__text` (cleaned), `<f>__value` (typed) and `<f>__bad`
    (non-NULL text that does not parse), plus `parse_ok`."""
    cols = {}
    for f in FIELDS:
        text = clean_text(F.col(f))
        value = parsed_value(text, f)
        cols[f"{f}__text"] = text
        cols[f"{f}__value"] = value
    staged = feed.withColumns(cols)
    flags = {
        f"{f}__bad": F.col(f"{f}__text").isNotNull() & F.col(f"{f}__value").isNull() for f in FIELDS
    }
    staged = staged.withColumns(flags)
    ok = F.lit(True)
    for f in FIELDS:
        ok = ok & ~F.col(f"{f}__bad")
    for f in REQUIRED:
        ok = ok & F.col(f"{f}__value").isNotNull()
    return staged.withColumn("parse_ok", ok)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered (feed_file, line_no).

    Rows that share a (feed_file, line_no) are copies of one delivered line, so a
    distinct over whole rows keeps one per line. It groups on the row itself with a
    hash aggregate, partial on the map side, where keeping one row per key would need
    a sort-based aggregate over the string fields.
    """
    return feed.distinct()


def parse_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines with every field parsed (see `with_parsed_fields`).

    A job that takes both the accepted and the rejected lines should materialise
    this once (checkpoint it) and split the stored columns: a filter on `parse_ok`
    over the lazy frame is pushed below the parsing and inlines every field's
    cleaning into one very large predicate.
    """
    return with_parsed_fields(distinct_lines(feed))


def drops_from_lines(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "feed_file",
        "line_no",
        "ingested_at",
        *[F.col(f"{f}__value").alias(f) for f in FIELDS],
        "parse_ok",
    )


def accepted_from_lines(parsed: DataFrame) -> DataFrame:
    return drops_from_lines(parsed).where("parse_ok").drop("parse_ok")


def quarantine_from_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("parse_ok")).select(
        "feed_file",
        "line_no",
        "ingested_at",
        rejection_reason().alias("reason"),
        raw_line().alias("raw_line"),
    )


def load_purchase_drops(feed: DataFrame) -> DataFrame:
    """Typed purchase rows with a parse verdict, one per distinct feed line."""
    return drops_from_lines(parse_lines(feed))


def accepted_purchases(feed: DataFrame) -> DataFrame:
    """Accepted distinct lines as purchase rows, keeping their source line."""
    return accepted_from_lines(parse_lines(feed))


def feed_type_violations(feed: DataFrame) -> DataFrame:
    """Per field, stored rows (copies included) whose text does not parse."""
    parsed = with_parsed_fields(feed)
    counts = parsed.agg(*[F.count_if(F.col(f"{f}__bad")).alias(f"{f}_type") for f in FIELDS])
    stack = ", ".join(f"'{f}_type', `{f}_type`" for f in FIELDS)
    return counts.selectExpr(
        "'purchase_feed' AS table_name",
        f"stack({len(FIELDS)}, {stack}) AS (rule_name, violation_rows)",
    ).select("table_name", "rule_name", F.col("violation_rows").cast("long"))


def rejection_reason() -> Column:
    """The first failing field, in field order: `<f>_type` or `<f>_missing`."""
    reason = F.lit(None).cast("string")
    for f in reversed(FIELDS):
        this = F.when(F.col(f"{f}__bad"), F.lit(f"{f}_type"))
        if f in REQUIRED:
            this = this.when(F.col(f"{f}__text").isNull(), F.lit(f"{f}_missing"))
        reason = this.otherwise(reason)
    return reason


def raw_line(feed_cols: list[str] = FIELDS) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in feed_cols])


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Distinct lines that cannot become purchases, with the first reason."""
    return quarantine_from_lines(parse_lines(feed))


def feed_load_report(feed: DataFrame) -> DataFrame:
    """Per delivered file: lines stored, distinct, accepted and rejected."""
    parsed = with_parsed_fields(feed)
    per_line = parsed.groupBy("feed_file", "line_no").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("copies"),
        F.bool_and("parse_ok").alias("ok"),
    )
    return per_line.groupBy("feed_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.sum("copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.count_if(F.col("ok")).cast("long").alias("accepted_lines"),
        F.count_if(~F.col("ok")).cast("long").alias("rejected_lines"),
    )


# Reference SQL (DuckDB) for the queries of this module. The SQL cleans text with a
# regular expression: the text inside one pair of enclosing quotes, or the whole text,
# without outer white space.
_CLEAN = r'(?s)^\s*"(.*)"\s*$|^\s*(.*?)\s*$'


def _clean_sql(col: str) -> str:
    return f"""nullif(regexp_replace({col}, '{_CLEAN}', '\\1\\2'), '')"""


def _value_sql(col: str) -> str:
    pattern, target = FIELD_RULES[col]
    t = _clean_sql(col)
    return f"(CASE WHEN regexp_full_match({t}, '{pattern[1:-1]}') THEN TRY_CAST({t} AS {target.upper()}) END)"


def _parsed_sql(source: str) -> str:
    cols = ",\n".join(
        f"{_clean_sql(f)} AS {f}__text, {_value_sql(f)} AS {f}__value" for f in FIELDS
    )
    bad = ",\n".join(f"({f}__text IS NOT NULL AND {f}__value IS NULL) AS {f}__bad" for f in FIELDS)
    ok = " AND ".join([f"NOT {f}__bad" for f in FIELDS] + [f"{f}__value IS NOT NULL" for f in REQUIRED])
    return f"""(SELECT *, {ok} AS parse_ok FROM (
        SELECT *, {bad} FROM (SELECT *, {cols} FROM {source})))"""


_DISTINCT_FEED = "(SELECT DISTINCT * FROM purchase_feed)"

LOAD_PURCHASE_DROPS_SQL = f"""
SELECT feed_file, line_no, ingested_at, {", ".join(f"{f}__value AS {f}" for f in FIELDS)}, parse_ok
FROM {_parsed_sql(_DISTINCT_FEED)}
"""

FEED_TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'purchase_feed' AS table_name, '{f}_type' AS rule_name, count_if({f}__bad) AS violation_rows "
    f"FROM {_parsed_sql('purchase_feed')}"
    for f in FIELDS
)


def _reason_sql() -> str:
    whens = []
    for f in FIELDS:
        whens.append(f"WHEN {f}__bad THEN '{f}_type'")
        if f in REQUIRED:
            whens.append(f"WHEN {f}__text IS NULL THEN '{f}_missing'")
    return "CASE " + " ".join(whens) + " END"


FEED_QUARANTINE_SQL = f"""
SELECT feed_file, line_no, ingested_at, {_reason_sql()} AS reason,
       concat_ws(',', {", ".join(f"coalesce({f}, '')" for f in FIELDS)}) AS raw_line
FROM {_parsed_sql(_DISTINCT_FEED)} WHERE NOT parse_ok
"""

FEED_LOAD_REPORT_SQL = f"""
WITH lines AS (
    SELECT feed_file, line_no, min(ingested_at) AS ingested_at, count(*) AS copies, bool_and(parse_ok) AS ok
    FROM {_parsed_sql('purchase_feed')} GROUP BY feed_file, line_no
)
SELECT feed_file, min(ingested_at) AS ingested_at, CAST(sum(copies) AS BIGINT) AS stored_rows,
       count(*) AS distinct_lines, count_if(ok) AS accepted_lines, count_if(NOT ok) AS rejected_lines
FROM lines GROUP BY feed_file
"""
