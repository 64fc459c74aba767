"""Properties of the load path over generated input.

Text survives a CSV round trip, renaming and casting keep the row count, and a
load's rows do not depend on how lines are split into files. Every value here
is generated for the test.
"""

import csv
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.operators.mapping import apply_mapping
from feedyard.session import fresh_dir
from feedyard.sources.landing import landing_files, read_csv_by_name
from feedyard.spec import Field

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

# Any text a field may hold, commas, quotes, line feeds and non-ASCII included
# (no carriage returns or NUL, which a CSV line cannot carry as data).
field_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"), max_size=12)
amount_text = st.one_of(
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
    st.sampled_from(["", " 1.5 ", "1,234.50", "$5", "(5.00)", "NaN", "1e3", "abc"]),
)


def _csv(header, rows) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue()


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@SETTINGS
@given(rows=st.lists(st.tuples(field_text, field_text, field_text), min_size=1, max_size=8))
def test_text_survives_csv_round_trip(spark, rows):
    root = fresh_dir(spark, "prop-roundtrip")
    _write(root, "in/a.csv", _csv(["x", "y", "z"], rows))
    files = landing_files(spark, root, "in/")
    got = read_csv_by_name(spark, root, files, ["x", "y", "z"], multiline=True).select("x", "y", "z").collect()
    want = [tuple(v if v != "" else None for v in r) for r in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@SETTINGS
@given(values=st.lists(st.tuples(amount_text, field_text), max_size=30))
def test_mapping_keeps_every_row(spark, values):
    df = spark.createDataFrame(values, "amount string, day string")
    fields = [Field(1, "amount", "amt", "decimal(20,2)"), Field(2, "day", "dt", "date"), Field(3, "amount", "raw", "string")]
    out = apply_mapping(df, fields)
    assert out.count() == len(values)
    assert out.where(F.col("raw").isNull()).count() == sum(1 for a, _ in values if a is None)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.text(alphabet="0123456789,\" ab", max_size=6), amount_text), min_size=1, max_size=12),
    split=st.lists(st.integers(min_value=0, max_value=3), min_size=12, max_size=12),
)
def test_rows_do_not_depend_on_file_split(spark, rows, split):
    whole = fresh_dir(spark, "prop-whole")
    parts = fresh_dir(spark, "prop-parts")
    _write(whole, "in/all.csv", _csv(["account", "check_amount"], rows))
    by_file = {}
    for r, f in zip(rows, split):
        by_file.setdefault(f, []).append(r)
    for f, part in by_file.items():
        # Alternate the header order, so binding by name is exercised as well.
        if f % 2:
            _write(parts, f"in/sub/part{f}.csv", _csv(["check_amount", "account"], [(b, a) for a, b in part]))
        else:
            _write(parts, f"in/part{f}.csv", _csv(["account", "check_amount"], part))
    fields = [Field(1, "account", "acct", "string"), Field(2, "check_amount", "chk_amt", "decimal(20,2)")]

    def load(root):
        raw = read_csv_by_name(spark, root, landing_files(spark, root, "in/"), ["account", "check_amount"], multiline=True)
        return sorted(map(tuple, apply_mapping(raw, fields).collect()), key=repr)

    assert load(whole) == load(parts)
