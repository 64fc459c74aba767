"""Physical plans: the load path stays one narrow stage in the JVM.

The landing file written here is made up for the test.
"""

import os

from pyspark.sql import functions as F

from feedyard.operators.mapping import apply_mapping
from feedyard.sources.landing import landing_files, read_csv_by_name
from feedyard.spec import Field


def test_load_projection_has_no_shuffle_or_python(spark, workdir):
    path = os.path.join(workdir, "in/checks/a.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write("account,check_amount\n0001,1.00\n")
    files = landing_files(spark, workdir, "in/checks/").collect()
    files_df = spark.createDataFrame(files)
    raw = read_csv_by_name(spark, workdir, files_df, ["account", "check_amount"])
    typed = apply_mapping(raw.withColumn("load_datetime", F.current_timestamp()), [
        Field(1, None, "load_file", "string"), Field(2, None, "load_datetime", "timestamp"),
        Field(3, "account", "acct", "string"), Field(4, "check_amount", "chk_amt", "decimal(20,2)"),
    ])
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert typed.count() == 1


def test_report_filter_reaches_the_scan(spark, tables_dir):
    from feedyard.plans.reports import checks_by_account_status

    plan = checks_by_account_status(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):].split("]", 1)[0]
    assert "StringStartsWith(src_file,inbound/checks/)" in pushed
