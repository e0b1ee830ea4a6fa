"""Dealer purchase order jobs over ``dealer_orders``: typed ingest with a
quarantine for rows that do not parse, and removal of repeated rows.

Raw orders arrive as quoted delimited text; every field is read as text so
codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions.dates import parse_pattern
from pitwise.operators import dedup as DD
from pitwise.sources.files import csv_scan
from pitwise.sources.tables import read_table

TEXT_COLUMNS = ["dealer_code", "sap_order_code", "code", "create_time", "invoice_type", "order_total_money", "invoice_money"]
CREATE_TIME_PATTERN = "M/d/yyyy HH:mm:ss"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?$"


def dealer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dealer_orders")


def read_dealer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw dealer orders from quoted delimited text with a header, all fields as text."""
    return csv_scan(spark, path, all_text=True)


def _money(c: Column) -> tuple[Column, Column]:
    """(decimal value, problem) for a money text: blank is null; more than two
    decimals, more digits than the type holds or no number is a problem."""
    t = F.trim(c)
    blank = c.isNull() | (t == "")
    ok = t.rlike(MONEY_PATTERN)
    value = F.when(blank, F.lit(None)).when(ok, t.try_cast("decimal(18,2)"))
    problem = F.when(~blank & value.isNull(), F.lit("bad money"))
    return value.cast("decimal(18,2)"), problem


def type_dealer_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed orders and the quarantined rows with a reason.

    create_time is month first ``M/D/YYYY HH:MM:SS``; money becomes
    decimal(18,2). A row whose create_time or money does not parse is
    quarantined (all text kept, plus ``reason``). Repeated rows are kept.
    """
    ct = parse_pattern(F.col("create_time"), CREATE_TIME_PATTERN)
    total, total_bad = _money(F.col("order_total_money"))
    invoice, invoice_bad = _money(F.col("invoice_money"))
    reason = F.concat_ws(
        "; ",
        F.when(ct.isNull(), F.lit("bad create_time")),
        F.when(total_bad.isNotNull(), F.lit("bad order_total_money")),
        F.when(invoice_bad.isNotNull(), F.lit("bad invoice_money")),
    )
    staged = raw.select(*[F.col(c) for c in TEXT_COLUMNS], ct.alias("__ct"), total.alias("__total"), invoice.alias("__inv"), reason.alias("__reason"))
    good = staged.where(F.col("__reason") == "").select(
        "dealer_code", "sap_order_code", "code", F.col("__ct").alias("create_time"), "invoice_type",
        F.col("__total").alias("order_total_money"), F.col("__inv").alias("invoice_money"),
    )
    bad = staged.where(F.col("__reason") != "").select(*TEXT_COLUMNS, F.col("__reason").alias("reason"))
    return good, bad


def dealer_orders_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None, quarantine_dir: str | None = None, text_path: str | None = None) -> DataFrame:
    """Typed dealer orders, from the delimited text at ``text_path`` if given, else
    from the table; with output folders, the typed table and the quarantine are
    written as parquet."""
    good, bad = type_dealer_orders(read_dealer_csv(spark, text_path) if text_path else dealer_orders(spark, data_dir))
    if output_dir:
        good.write.parquet(output_dir)
    if quarantine_dir:
        bad.write.parquet(quarantine_dir)
    return good


def dedup_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows that occur exactly once over all seven columns."""
    return DD.drop_all_duplicates(dealer_orders(spark, data_dir))
