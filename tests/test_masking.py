"""Masked payment extracts. Identifiers and secrets are made up for the test."""

import contextlib
import hashlib
import hmac
import io

import pytest

from feedyard.plans.masking import keyed_token, masked_payments

TEXT = ["src_file", "cycle_date", "pymnt_method", "operating_unit", "reason_type", "state", "request_amt", "ssn", "payee_aba", "payee_bnk_acct", "holder_id", "name1"]
SECRET = "made-up secret"


def _rows(spark, *values):
    full = [("inbound/payments/m/a.csv", "2025-01-02", "CHK", "u", "r", "NY", "1.50", *v, "Ann Example") for v in values]
    return spark.createDataFrame([*full, ("inbound/payments_old/a.csv", *full[0][1:])], ", ".join(f"{c} string" for c in TEXT))


def test_tokens_are_equal_exactly_when_values_are(spark):
    rows = _rows(spark, ("900-12-3456", "12", "3", " h1"), ("900123456", "1", "23", "h1 "), ("90012345", None, "3", ""), ("9001234567", " ", " 3 ", None), (None, "12", " ", "900123456"))
    found = masked_payments(spark, rows.coalesce(1), SECRET).collect()
    assert len(found) == 5
    person, bank, holder = ([r[c] for r in found] for c in ("person_token", "bank_token", "holder_token"))
    assert person[0] == person[1] and person[2:] == [None] * 3
    assert bank[2] == bank[3] and len(set(bank[:3])) == 3 and bank[4] is None
    assert holder[0] == holder[1] and holder[2:4] == [None, None] and holder[4] not in (None, person[0])
    again, other = (masked_payments(spark, rows.coalesce(1), s).collect() for s in (SECRET, SECRET + "!"))
    assert again == found and not {r.person_token for r in other if r.person_token} & set(person)


@pytest.mark.parametrize("secret", ["s", "sécret", "x" * 64])
def test_token_is_a_standard_keyed_hash(spark, secret):
    df = spark.createDataFrame([("é1",), (None,)], "v string").coalesce(1)
    found = [r[0] for r in df.select(keyed_token(spark, secret)("k", df.v)).collect()]
    assert found == [hmac.new(secret.encode(), "k:é1".encode(), hashlib.sha256).hexdigest(), None]


def test_unusable_secrets_are_refused(spark):
    for secret in ("", "x" * 65):
        with pytest.raises(ValueError):
            keyed_token(spark, secret)


def test_neither_files_nor_plans_show_secret_or_identifiers(spark):
    table = masked_payments(spark, _rows(spark, ("900123456", "021", "777888999", "holder-5")), SECRET)
    written = b"".join(open(f.removeprefix("file://"), "rb").read() for f in table.inputFiles())
    df = spark.createDataFrame([("v",)], "v string")
    tokens = df.select(keyed_token(spark, SECRET)("k", df.v))
    tokens.collect()
    plans = io.StringIO()
    with contextlib.redirect_stdout(plans):
        for mode in ("extended", "formatted", "codegen"):
            tokens.explain(mode)
    pads = [bytes(b ^ p for b in SECRET.encode()) for p in (0x36, 0x5C)]
    for shown in (SECRET, *(p.hex() for p in pads), *(p.hex(" ") for p in pads), *(p.decode("latin-1") for p in pads)):
        assert shown.lower() not in plans.getvalue().lower()
    for word in (SECRET, "900123456", "777888999", "holder-5", "Ann Example"):
        assert word.encode() not in written
