"""The five reports run straight from raw pipe-delimited sales lines.

These are the project's original command-line reports: read headerless extract
lines, keep a day range, total per key, rank, and write one tab-separated text
file. Lines that qualify (the fields the report needs are non-empty) but hold
an unparsable number are rejected and counted instead of summed; with `strict`,
one such line stops the report before it writes anything to `output`.

One pass over the raw lines produces both the per-key totals and the reject
count: rejected lines are aggregated into the null-key group of the same
`groupBy`. The small totals table is written to the run's work folder and read
back, so the raw input is scanned once and nothing but K rows and one count
ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import DEFAULT_END, DEFAULT_START
from tillroll.functions.formatting import item_label, money_text
from tillroll.functions.parsing import (
    evaluated_once,
    field,
    parse_int,
    parse_amount,
    reaches,
    split_fields,
    strip_final_cr,
)
from tillroll.operators.filters import check_day_range, check_k
from tillroll.operators.joins import with_floor_space
from tillroll.operators.ranking import top_k
from tillroll.sinks.text import read_totals, write_report, write_totals
from tillroll.sources.extracts import split_records

OK, REJECT, SKIP = "ok", "reject", "skip"


@dataclass
class ReportRun:
    """Outcome of a report run: ranked rows, rejected line count, output file folder."""

    result: DataFrame
    rejected: int
    output: str
    skipped_store_lines: int = 0


def _status(candidate: Column, day: Column, start: int, end: int, values_ok: Column) -> Column:
    """ok / reject / skip for one record under the report qualification rules."""
    check_day_range(start, end)
    return (
        F.when(~candidate, F.lit(SKIP))
        .when(day.isNull(), F.lit(REJECT))
        .when(~day.between(start, end), F.lit(SKIP))
        .when(~values_ok, F.lit(REJECT))
        .otherwise(F.lit(OK))
    )


def _totals_with_rejects(
    spark: SparkSession, classified: DataFrame, key: str, measures: dict[str, Column], staging: str, strict: bool
) -> tuple[DataFrame, int]:
    """Per-key measures over ok records and the number of rejected records.

    `classified` has columns `status`, `key` and the measure inputs. The
    aggregate is written to `staging` and read back, so later steps reuse it
    without rescanning the raw lines.
    """
    ok = F.col("status") == OK
    grouped = (
        evaluated_once(classified).where(F.col("status") != SKIP)
        .groupBy(F.when(ok, F.col(key)).alias(key))
        .agg(*[m.alias(n) for n, m in measures.items()],
             F.count_if(F.col("status") == REJECT).alias("_rejected"))
    )
    grouped.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    row = staged.where(F.col(key).isNull()).select("_rejected").first()
    rejected = int(row[0]) if row is not None else 0
    if strict and rejected:
        raise ValueError(f"{rejected} lines in range hold a number that does not parse")
    return staged.where(F.col(key).isNotNull()).drop("_rejected"), rejected


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select(split_fields(strip_final_cr(F.col("value"))).alias("f"))


def store_net_paid_report(
    spark: SparkSession, lines: DataFrame, output: str, work: str,
    k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END, strict: bool = False,
) -> ReportRun:
    """Top k stores by net paid from raw lines, printed smallest total first."""
    check_k(k)
    f = _fields(lines)
    day, store, paid = parse_int(field("f", 0)), parse_int(field("f", 7)), parse_amount(field("f", 20))
    candidate = field("f", 0).isNotNull() & field("f", 7).isNotNull() & field("f", 20).isNotNull()
    classified = f.select(
        _status(candidate, day, start, end, store.isNotNull() & paid.isNotNull()).alias("status"),
        store.alias("ss_store_sk"), paid.alias("ss_net_paid"),
    )
    ok = F.col("status") == OK
    totals, rejected = _totals_with_rejects(
        spark, classified, "ss_store_sk",
        {"net_paid": F.sum(F.when(ok, F.col("ss_net_paid"))).cast("decimal(22,2)")}, f"{work}/totals", strict,
    )
    top = top_k(totals, k, [F.col("net_paid").desc(), F.col("ss_store_sk").desc()])
    order = [F.col("net_paid").asc(), F.col("ss_store_sk").asc()]
    write_report(top, output, [F.col("ss_store_sk"), money_text("net_paid")], order)
    return ReportRun(top.orderBy(*order), rejected, output)


def item_quantity_report(
    spark: SparkSession, lines: DataFrame, output: str, work: str,
    k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END, strict: bool = False,
) -> ReportRun:
    """Top k items by quantity from raw lines, labelled, largest first."""
    check_k(k)
    f = _fields(lines)
    day, item, qty = parse_int(field("f", 0)), parse_int(field("f", 2)), parse_int(field("f", 10))
    candidate = field("f", 0).isNotNull() & field("f", 2).isNotNull() & field("f", 10).isNotNull()
    classified = f.select(
        _status(candidate, day, start, end, item.isNotNull() & qty.isNotNull()).alias("status"),
        item.alias("ss_item_sk"), qty.alias("ss_quantity"),
    )
    ok = F.col("status") == OK
    totals, rejected = _totals_with_rejects(
        spark, classified, "ss_item_sk",
        {"quantity": F.sum(F.when(ok, F.col("ss_quantity").cast("bigint")))}, f"{work}/totals", strict,
    )
    order = [F.col("quantity").desc(), F.col("ss_item_sk").desc()]
    top = top_k(totals, k, order).select("ss_item_sk", item_label("ss_item_sk").alias("item_label"), "quantity")
    write_report(top, output, [F.col("item_label"), F.col("quantity")], order)
    return ReportRun(top.orderBy(*order), rejected, output)


DAY_TOTALS_SCHEMA = T.StructType([
    T.StructField("ss_sold_date_sk", T.IntegerType()),
    T.StructField("net_paid_inc_tax", T.DecimalType(22, 2)),
])


def day_net_paid_inc_tax_report(
    spark: SparkSession, lines: DataFrame, output: str, work: str,
    k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END, strict: bool = False, full_width: bool = True,
) -> ReportRun:
    """Top k days by net paid including tax from whitespace-separated records.

    Every qualifying day's total is first saved as tab-separated text under
    `work`/day_totals (a side output others can reuse); the ranking reads it
    back. Records must reach the last field, the profit, unless `full_width` is off.
    """
    check_k(k)
    records = split_records(lines.select("value"))
    f = records.select(split_fields(F.col("record")).alias("f"))
    day, amount = parse_int(field("f", 0)), parse_amount(field("f", 21))
    candidate = field("f", 0).isNotNull() & field("f", 21).isNotNull()
    if full_width:
        candidate &= reaches("f", 22)
    classified = f.select(
        _status(candidate, day, start, end, amount.isNotNull()).alias("status"),
        day.alias("ss_sold_date_sk"), amount.alias("ss_net_paid_inc_tax"),
    )
    ok = F.col("status") == OK
    totals, rejected = _totals_with_rejects(
        spark, classified, "ss_sold_date_sk",
        {"net_paid_inc_tax": F.sum(F.when(ok, F.col("ss_net_paid_inc_tax"))).cast("decimal(22,2)")}, f"{work}/totals", strict,
    )
    side = f"{work}/day_totals"
    write_totals(totals.select("ss_sold_date_sk", "net_paid_inc_tax"), side)
    saved = read_totals(spark, side, DAY_TOTALS_SCHEMA)
    order = [F.col("net_paid_inc_tax").desc(), F.col("ss_sold_date_sk").desc()]
    top = top_k(saved, k, order)
    write_report(top, output, [F.col("ss_sold_date_sk"), money_text("net_paid_inc_tax")], order)
    return ReportRun(top.orderBy(*order), rejected, output)


def daily_counts_report(
    spark: SparkSession, lines: DataFrame, output: str, work: str,
    start: int = DEFAULT_START, end: int = DEFAULT_END, strict: bool = False, full_width: bool = True,
) -> ReportRun:
    """Sale lines per day from raw lines, ordered by day.

    A line counts when its day is present and it reaches the amount fields
    (some field at position 20 or later is non-empty), or whatever its width with
    `full_width` off.
    """
    f = _fields(lines)
    day = parse_int(field("f", 0))
    candidate = field("f", 0).isNotNull()
    if full_width:
        candidate &= reaches("f", 20)
    classified = f.select(_status(candidate, day, start, end, F.lit(True)).alias("status"),
                          day.alias("ss_sold_date_sk"))
    ok = F.col("status") == OK
    totals, rejected = _totals_with_rejects(
        spark, classified, "ss_sold_date_sk", {"sales_count": F.count_if(ok)}, f"{work}/totals", strict,
    )
    order = [F.col("ss_sold_date_sk").asc()]
    write_report(totals, output, [F.col("ss_sold_date_sk"), F.col("sales_count")], order)
    return ReportRun(totals.orderBy(*order), rejected, output)


def floor_space_report(
    spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame, output: str, work: str,
    k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END, strict: bool = False,
) -> ReportRun:
    """K stores ranked by floor space, then net paid, from both raw extracts.

    Sales qualify as in the store net-paid report; groups totalling exactly 0
    are dropped. A store line gives (key, floor space) from fields 0 and 7;
    a blank or short line, or one whose key or floor space is missing or not
    a plain integer, is skipped and counted. Other store fields are not read. A key with several floor spaces
    takes the largest; a store without one ranks with floor space 0.
    """
    check_k(k)
    f = _fields(sales_lines)
    day, store, paid = parse_int(field("f", 0)), parse_int(field("f", 7)), parse_amount(field("f", 20))
    candidate = field("f", 0).isNotNull() & field("f", 7).isNotNull() & field("f", 20).isNotNull()
    classified = f.select(
        _status(candidate, day, start, end, store.isNotNull() & paid.isNotNull()).alias("status"),
        store.alias("ss_store_sk"), paid.alias("ss_net_paid"),
    )
    ok = F.col("status") == OK
    totals, rejected = _totals_with_rejects(
        spark, classified, "ss_store_sk",
        {"net_paid": F.sum(F.when(ok, F.col("ss_net_paid"))).cast("decimal(22,2)")}, f"{work}/totals", strict,
    )
    totals = totals.where(F.col("net_paid") != 0)

    sf = _fields(store_lines)
    key, floor = parse_int(field("f", 0)), parse_int(field("f", 7))
    good = key.isNotNull() & floor.isNotNull()
    floors_path = f"{work}/floors"
    (sf.groupBy(F.when(good, key).alias("s_store_sk"))
     .agg(F.max(F.when(good, floor)).alias("s_floor_space"), F.count_if(~good).alias("_skipped"))
     .write.mode("errorifexists").parquet(floors_path))
    floors_all = spark.read.parquet(floors_path)
    skipped_row = floors_all.where(F.col("s_store_sk").isNull()).select("_skipped").first()
    skipped = int(skipped_row[0]) if skipped_row is not None else 0
    floors = floors_all.where(F.col("s_store_sk").isNotNull()).select(
        "s_store_sk", "s_floor_space", F.lit(True).alias("has_store_row"))

    rows = with_floor_space(totals, floors).select("ss_store_sk", "floor_space", "net_paid")
    order = [F.col("floor_space").desc(), F.col("net_paid").desc(), F.col("ss_store_sk").desc()]
    top = top_k(rows, k, order)
    write_report(top, output, [F.col("ss_store_sk"), F.col("floor_space"), money_text("net_paid")], order)
    return ReportRun(top.orderBy(*order), rejected, output, skipped)


# The raw-line reports in plain SQL over the table `store_sales_text`, with the
# default parameters. `{cleaned}` is the line without its final carriage return.
_SPLIT_LINES = """
  SELECT string_split(CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1)
                           ELSE value END, '|') AS f
  FROM store_sales_text
"""

STORE_NET_PAID_REPORT_SQL = f"""
WITH f AS ({_SPLIT_LINES}),
c AS (SELECT NULLIF(f[1], '') AS d, NULLIF(f[8], '') AS s, NULLIF(f[21], '') AS p FROM f),
t AS (
  SELECT CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS store,
         CASE WHEN regexp_full_match(p, '-?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST(p AS DECIMAL(12,2)) END AS paid
  FROM c WHERE d IS NOT NULL AND s IS NOT NULL AND p IS NOT NULL
)
SELECT * FROM (
  SELECT store AS ss_store_sk, SUM(paid) AS net_paid FROM t
  WHERE day BETWEEN 2450815 AND 2451179 AND store IS NOT NULL AND paid IS NOT NULL
  GROUP BY store ORDER BY net_paid DESC, ss_store_sk DESC LIMIT 10
) ORDER BY net_paid, ss_store_sk
"""

ITEM_QUANTITY_REPORT_SQL = f"""
WITH f AS ({_SPLIT_LINES}),
c AS (SELECT NULLIF(f[1], '') AS d, NULLIF(f[3], '') AS i, NULLIF(f[11], '') AS q FROM f),
t AS (
  SELECT CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(i, '-?[0-9]+') THEN TRY_CAST(i AS INTEGER) END AS item,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qty
  FROM c WHERE d IS NOT NULL AND i IS NOT NULL AND q IS NOT NULL
)
SELECT item AS ss_item_sk, 'ss_item_sk:' || CAST(item AS VARCHAR) AS item_label,
       CAST(SUM(qty) AS BIGINT) AS quantity
FROM t
WHERE day BETWEEN 2450815 AND 2451179 AND item IS NOT NULL AND qty IS NOT NULL
GROUP BY item ORDER BY quantity DESC, ss_item_sk DESC LIMIT 10
"""

DAILY_COUNTS_REPORT_SQL = f"""
WITH f AS ({_SPLIT_LINES}),
t AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS day
  FROM f
  WHERE NULLIF(f[1], '') IS NOT NULL
    AND len(list_filter(f[21:], lambda x: x <> '')) > 0
)
SELECT day AS ss_sold_date_sk, COUNT(*) AS sales_count FROM t
WHERE day BETWEEN 2450815 AND 2451179
GROUP BY day ORDER BY day
"""

DAY_NET_PAID_INC_TAX_REPORT_SQL = """
WITH r AS (
  SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS rec FROM store_sales_text
), f AS (SELECT string_split(rec, '|') AS f FROM r WHERE rec <> ''),
t AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(f[22], '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(f[22] AS DECIMAL(12,2)) END AS amt
  FROM f
  WHERE NULLIF(f[1], '') IS NOT NULL AND NULLIF(f[22], '') IS NOT NULL
    AND len(list_filter(f[23:], lambda x: x <> '')) > 0
)
SELECT day AS ss_sold_date_sk, SUM(amt) AS net_paid_inc_tax FROM t
WHERE day BETWEEN 2450815 AND 2451179 AND amt IS NOT NULL
GROUP BY day ORDER BY net_paid_inc_tax DESC, ss_sold_date_sk DESC LIMIT 10
"""

FLOOR_SPACE_REPORT_SQL = f"""
WITH f AS ({_SPLIT_LINES}),
c AS (SELECT NULLIF(f[1], '') AS d, NULLIF(f[8], '') AS s, NULLIF(f[21], '') AS p FROM f),
t AS (
  SELECT CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS store,
         CASE WHEN regexp_full_match(p, '-?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST(p AS DECIMAL(12,2)) END AS paid
  FROM c WHERE d IS NOT NULL AND s IS NOT NULL AND p IS NOT NULL),
totals AS (
  SELECT store, SUM(paid) AS net_paid FROM t
  WHERE day BETWEEN 2450815 AND 2451179 AND store IS NOT NULL AND paid IS NOT NULL
  GROUP BY store HAVING SUM(paid) <> 0),
sf AS (
  SELECT string_split(CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, '|') AS f
  FROM store_text),
floors AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS k, MAX(TRY_CAST(f[8] AS INTEGER)) AS floor_space FROM sf
  WHERE regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[8], '-?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL
  GROUP BY 1)
SELECT store AS ss_store_sk, CAST(COALESCE(floor_space, 0) AS INTEGER) AS floor_space, net_paid
FROM totals LEFT JOIN floors ON store = k
ORDER BY floor_space DESC, net_paid DESC, ss_store_sk DESC LIMIT 10
"""
