from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import number_within


def test_number_within_matches_row_number(spark):
    # Made-up rows for the test: one hot group, one small one.
    rows = [("hot", i, i % 7) for i in range(500)] + [("cold", i, 0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o long, t int")
    got = {(r.g, r.o): r.n for r in number_within(df, ["g"], ["t", "o"], partitions=6).collect()}
    want = {(r.g, r.o): r.n for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy("t", "o"))).collect()}
    assert got == want
