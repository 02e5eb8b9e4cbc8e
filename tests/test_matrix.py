from quarry.operators.matrix import matrix_add


def test_sparse_matrix_add(spark):
    # Made-up sparse matrices for the test; absent cells count as zero.
    a = spark.createDataFrame([(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0)], "i long, j long, value double")
    b = spark.createDataFrame([(0, 0, 4.0), (2, 2, 5.0), (1, 1, -3.0)], "i long, j long, value double")
    got = {(r.i, r.j): r.value for r in matrix_add(a, b).collect()}
    assert got == {(0, 0): 5.0, (0, 2): 2.0, (1, 1): 0.0, (2, 2): 5.0}
