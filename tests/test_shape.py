from schedkit.operators.shape import drop_matching


def test_columns_dropped_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "x_1 int, X_2 int, max_x_3 int, goods int")
    assert drop_matching(df, "x_").columns == ["max_x_3", "goods"]
    assert drop_matching(df, "x_", ignore_case=False).columns == ["X_2", "max_x_3", "goods"]
    assert drop_matching(df, "none").collect() == df.collect()
