"""Schema operators on small frames built here; their values are made up for the test."""

from pyspark.sql import functions as F

from feedyard.operators.mapping import apply_mapping, drop_null_fields, filter_rows, match_schema, only_files, select_fields, split_choices
from feedyard.operators.audit import describe, schema_profile
from feedyard.spec import Field


def test_apply_mapping_renames_casts_and_fills_missing(spark):
    df = spark.createDataFrame([("0007", "12.345", "2025-02-30", "x")], "account string, check_amount string, transaction_date string, extra string")
    fields = [Field(1, "account", "acct", "string"), Field(2, "check_amount", "chk_amt", "decimal(20,2)"),
              Field(3, "transaction_date", "tran_dt", "date"), Field(4, "payee", "payee", "string")]
    out = apply_mapping(df, fields)
    assert out.columns == ["acct", "chk_amt", "tran_dt", "payee"]
    r = out.first()
    assert r["acct"] == "0007" and str(r["chk_amt"]) == "12.35" and r["tran_dt"] is None and r["payee"] is None


def test_select_fields_skips_absent(spark):
    df = spark.createDataFrame([("a", "b", "c")], "ssn string, name1 string, request_amt string")
    assert select_fields(df, ["ssn", "name1", "nope", "request_amt"]).columns == ["ssn", "name1", "request_amt"]


def test_drop_null_fields_keeps_rows_and_empty_strings(spark):
    df = spark.createDataFrame([("a", None, ""), ("a", None, None)], "x string, y string, z string")
    out = drop_null_fields(df)
    assert out.columns == ["x", "z"] and out.count() == 2
    empty = spark.createDataFrame([], "x string, y string")
    assert drop_null_fields(empty).columns == ["x", "y"]


def test_match_schema_casts_shared_columns_only(spark):
    df = spark.createDataFrame([("f", "1.005", "2024-01-02")], "src_file string, chk_amt string, tran_dt string")
    out = match_schema(df, {"chk_amt": "decimal(20,2)", "tran_dt": "date", "acct": "string"})
    assert out.columns == ["src_file", "chk_amt", "tran_dt"]
    assert dict(out.dtypes) == {"src_file": "string", "chk_amt": "decimal(20,2)", "tran_dt": "date"}


def test_split_choices_keeps_numeric_text_as_text(spark):
    lines = ['{"key":"1","ref":7}', '{"key":"2","ref":"007"}', '{"key":"3","ref":null}', '{"key":"4","ref":"JRN1"}']
    df = spark.createDataFrame([(x,) for x in lines], "value string").select(F.parse_json("value").alias("v"))
    typed = df.select(F.variant_get("v", "$.key", "string").alias("key"), F.variant_get("v", "$.ref", "variant").alias("ref"))
    out = split_choices(typed, ["ref"])
    assert out.columns == ["key", "ref_long", "ref_string"]
    got = {r["key"]: (r["ref_long"], r["ref_string"]) for r in out.collect()}
    assert got == {"1": (7, None), "2": (None, "007"), "3": (None, None), "4": (None, "JRN1")}


def test_filter_rows_callable_and_column_agree(spark):
    df = spark.createDataFrame([("a", "1"), ("b", None), ("a", None), (None, "1")], "account string, cashed string")
    by_fn = filter_rows(df, lambda r: r["account"] == "a" and r["cashed"] is not None)
    by_col = filter_rows(df, (F.col("account") == "a") & F.col("cashed").isNotNull())
    assert sorted(by_fn.collect()) == sorted(by_col.collect()) == [("a", "1")]


def test_only_files_matches_whole_keys(spark):
    df = spark.createDataFrame([("in/1.csv",), ("in/11.csv",), ("in/sub/11.csv",), ("in/a+b c.csv",)], "load_file string")
    kept = [r[0] for r in only_files(df, ["in/11.csv", "in/a+b c.csv"]).collect()]
    assert sorted(kept) == ["in/11.csv", "in/a+b c.csv"]


def test_schema_profile_and_describe(spark):
    df = spark.createDataFrame([("a", 1.5), (None, 2.5), ("b", None)], "t string, n double").select("t", F.col("n").cast("decimal(20,2)").alias("n"))
    prof = {r["column_name"]: r for r in schema_profile(df).collect()}
    assert prof["t"]["non_null"] == 2 and prof["t"]["nulls"] == 1 and prof["n"]["data_type"] == "decimal(20,2)"
    d = {r["column_name"]: r for r in describe(df).collect()}
    assert d["n"]["cnt"] == 2 and abs(d["n"]["mean"] - 2.0) < 1e-9 and d["n"]["min_value"] == "1.50"
    assert d["t"]["mean"] is None and d["t"]["max_value"] == "b"
