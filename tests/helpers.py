"""Small helpers shared by the tests."""


def column_values(spark, col_expr, values, schema="s STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_expr).collect()]
