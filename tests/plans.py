"""The plan of a DataFrame as text, for tests of what a query moves between tasks."""

import contextlib
import io
import re


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_method(df) -> int:
    """Bytes of the largest method that is generated for a query. The JVM doesn't compile those of more than 8,000."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue()))
