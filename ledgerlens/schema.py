"""Schemas and fixed vocabularies of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven ledger columns, in their stored order.
LEDGER_COLUMNS = (
    "date",
    "category",
    "payment_mode",
    "description",
    "amount_paid",
    "cashback",
    "month",
)

MONEY = T.DecimalType(12, 2)
# Type of an exact sum of money: Spark widens DECIMAL(12,2) by 10 digits.
MONEY_TOTAL = T.DecimalType(22, 2)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount_paid", MONEY),
        T.StructField("cashback", MONEY),
        T.StructField("month", T.StringType()),
    ]
)

# Header line of a monthly CSV export, one name per ledger column in order.
CSV_HEADER = (
    "Date",
    "Category",
    "Payment Mode",
    "Description",
    "Amount Paid",
    "Cashback",
    "Month",
)

# Full English month names, January first.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Full English weekday names in the order the reports present them.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
