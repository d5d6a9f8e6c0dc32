"""Label lists of the landing spec and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 landed fields of the landing spec, in spec order.
LANDED_FIELDS = [
    "person_name",
    "acct_num",
    "card_company",
    "card_number",
    "txn_datetime",
    "merch_name",
    "merch_cat",
    "txn_amount",
    "currency",
    "pay_meth",
    "city",
    "txn_type",
    "bill_cyc",
    "txn_status",
]

# Listed labels of the coded columns.
MERCHANT_CATEGORIES = ["Grocery", "Electronics", "Clothing", "Dining", "Travel", "Health"]
PAYMENT_METHODS = ["UPI", "Credit Card", "Debit Card", "Mobile Payment", "Bank Transfer", "NEFT", "RTGS"]
TXN_TYPES = ["Purchase", "Refund", "Withdrawal", "Deposit"]
TXN_STATUSES = ["Approved", "Declined", "Pending", "Reversed"]
CURRENCIES = ["INR"]
MONTHS = [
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
]

LABEL_LISTS = {
    "merch_cat": MERCHANT_CATEGORIES,
    "pay_meth": PAYMENT_METHODS,
    "txn_type": TXN_TYPES,
    "txn_status": TXN_STATUSES,
    "currency": CURRENCIES,
    "bill_cyc": MONTHS,
}

APPROVED, DECLINED, PENDING, REVERSED = TXN_STATUSES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_form(c: str | Column) -> Column:
    """A name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def is_status(status: str, c: str | Column = "txn_status") -> Column:
    """True where the status equals ``status`` exactly (case and spaces matter).

    NULL for a NULL status, which filters, ``count_if`` and ``when`` treat as
    false; a plain equality also lets the filter reach the Parquet scan.
    """
    return _col(c) == F.lit(status)
