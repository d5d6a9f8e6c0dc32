"""Landed transactions without personal data, for analysts.

Names, accounts and card numbers become keyed one-way tokens (BLAKE2b with a secret).
Equal values give equal tokens, so joins and groups still work. Without the secret no
value can be tried out, not even all possible card numbers.

The tokens are made in Python so that the secret stays out of query plans and event
logs, where the arguments of built-in functions are written down.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL_FIELDS = ["person_name", "acct_num", "card_number"]
MIN_SECRET_BYTES = 16
TOKEN_BYTES = 16


def mask_personal_fields(df: DataFrame, secret: bytes, fields: list[str] = PERSONAL_FIELDS) -> DataFrame:
    """``df`` with tokens in place of ``fields``, all other columns as they are.

    The same value and secret give the same token in every batch and run, but another
    one in another column. NULL stays NULL. ``secret`` needs 16 bytes or more.
    """
    if len(secret or b"") < MIN_SECRET_BYTES:
        raise ValueError(f"masking needs a secret of {MIN_SECRET_BYTES} bytes or more")
    key = hashlib.sha256(secret).digest()

    def tokens_of(field: str):
        purpose = hashlib.sha256(field.encode()).digest()[: hashlib.blake2b.PERSON_SIZE]

        @F.pandas_udf("string")
        def token(values: pd.Series) -> pd.Series:
            def one(value: str) -> str:
                return hashlib.blake2b(value.encode(), digest_size=TOKEN_BYTES, key=key, person=purpose).hexdigest()

            tokens = {v: one(v) for v in values.dropna().unique()}
            return pd.Series([tokens.get(v) for v in values], dtype=object)

        return token(field)

    return df.select(*[tokens_of(c).alias(c) if c in fields else F.col(f"`{c}`") for c in df.columns])
