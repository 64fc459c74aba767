"""Extracts for analysts: people and bank accounts as keyed tokens that can be counted and joined, not traced back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_date, cast_decimal
from feedyard.plans.reports import landing_lines
from feedyard.session import fresh_dir, fresh_name

#: Bytes in a block of SHA-256, the length to which HMAC pads its key.
BLOCK = 64


def keyed_token(spark: SparkSession, secret: str):
    """A function (kind, value) -> HMAC-SHA-256 of a text column under ``secret``, in hexadecimal; NULL stays NULL.

    Values of different kinds never share a token. The two padded keys reach
    the executors as the row of a subquery, not as literals, so that neither
    query plans nor event logs show them.
    """
    key = secret.encode()
    if not key:
        raise ValueError("masking needs a secret")
    if len(key) > BLOCK:
        raise ValueError(f"the secret may have {BLOCK} bytes at most")
    key = key.ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner_pad binary, outer_pad binary")
    inner, outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def token(kind: str, value: Column) -> Column:
        message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    return token


def masked_payments(spark: SparkSession, payment_rows: DataFrame, secret: str) -> DataFrame:
    """Write the payment lines of the landing folder as a table without names, addresses, messages or identifiers; returns the table.

    Equal people (nine digits of the social security number, however written),
    payee accounts (bank and account number) and holders have equal tokens in
    every run with the same secret. A missing identifier, or a social security
    number without nine digits, has none.
    """
    token = keyed_token(spark, secret)
    ssn = F.regexp_replace("ssn", "[^0-9]", "")
    bank, account, holder = F.coalesce(F.trim("payee_aba"), F.lit("")), F.trim("payee_bnk_acct"), F.trim("holder_id")
    # The length in front keeps pairs apart that read alike when joined.
    pair = F.concat(F.length(bank).cast("string"), F.lit(":"), bank, account)
    extract = landing_lines(payment_rows, "payments").select(
        F.col("src_file").alias("load_file"), cast_date("cycle_date").alias("cycle_dt"), "pymnt_method",
        F.col("operating_unit").alias("wrktg_oprtg_unit_id"), F.col("reason_type").alias("rsn_typ"), "state",
        cast_decimal("request_amt", 18, 2).alias("req_amt"),
        F.when(F.length(ssn) == 9, token("person", ssn)).alias("person_token"),
        F.when(account != "", token("bank", pair)).alias("bank_token"),
        F.when(holder != "", token("holder", holder)).alias("holder_token"),
    )
    name = fresh_name("payments_extract")
    extract.write.option("path", fresh_dir(spark, "payments-extract")).saveAsTable(name)
    return spark.table(name)
