"""Steps that every order line passes stay small enough for the JVM to compile them."""

from strata.schemas import BRONZE_SCHEMAS
from strata.sources.delimited import fields_of, parse_lines
from tests.plans import largest_method


def test_parsing_lines(spark, tmp_path):
    # An order line made up for the test.
    line = "SO1,P-1,1,20240101,20240102,20240103,5,1,5"
    spark.createDataFrame([(line,)], "line string").write.parquet(f"{tmp_path}/lines")
    for schema in BRONZE_SCHEMAS.values():
        parsed = parse_lines(spark.read.parquet(f"{tmp_path}/lines"), fields_of(schema), keep=("line",))
        assert largest_method(parsed) < 8000
