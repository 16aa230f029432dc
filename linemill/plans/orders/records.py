"""Order log parsing, validation and formatting. Each line is one product bought in a checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.formats import format_record
from linemill.functions.numbers import fixed_point, order_total, to_double, to_int
from linemill.functions.times import to_millisecond_time, year_month
from linemill.operators.records import (
    LONG_LINE,
    SHORT_LINE,
    RecordLayout,
    as_text,
    validate_lines,
    parse_delimited,
)

ORDER_LAYOUT = RecordLayout(
    {
        "user_id": as_text,
        "order_time": to_millisecond_time,
        "title": as_text,
        "unit_price": to_double,
        "purchase_num": to_int,
        "product_id": as_text,
    }
)

_REJECTION_REASONS = {
    SHORT_LINE: "field_count",
    LONG_LINE: "field_count",
    "order_time": "time",
    "unit_price": "price",
    "purchase_num": "quantity",
}


def parse_order_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid lines into typed orders, adding ``year_month`` and ``total_price``.

    If ``strict``, an unparseable price or quantity in an otherwise valid line fails the job.
    """
    strict_fields = ("unit_price", "purchase_num") if strict else ()
    return _with_derived_columns(
        parse_delimited(lines, ORDER_LAYOUT, strict_fields).drop("line", "fields")
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders on all six source fields to remove resent lines."""
    return _with_derived_columns(orders.select(*ORDER_LAYOUT.fields).distinct())


def get_rejected_orders(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_order_lines`` rejects, with the first failure ``reason``."""
    rejected = validate_lines(lines, ORDER_LAYOUT).filter(F.isnotnull("problem"))
    with_reasons = rejected.replace(_REJECTION_REASONS, subset="problem")
    return with_reasons.select(*lines.columns, F.col("problem").alias("reason"))


def format_order_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines with a fixed-format ``record``, rounding the price to two decimals."""
    month = year_month(F.col("order_time"))
    price = fixed_point(ORDER_LAYOUT.written("unit_price"), 2)
    record = format_record(
        ["user_id", month, "title", price, "purchase_num", "product_id"]
    )
    return parse_delimited(lines, ORDER_LAYOUT).select(
        *lines.columns, record.alias("record")
    )


def _with_derived_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "year_month": year_month(F.col("order_time")),
            "total_price": order_total(F.col("unit_price"), F.col("purchase_num")),
        }
    )
