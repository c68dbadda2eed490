"""Session helpers."""

from courtline import session


def test_partitioned_writes_do_not_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE parted (id long, part long) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/t'")
    try:
        insert = "INSERT INTO parted SELECT id, id % 65 FROM range(0, 6500, 1, 1)"
        assert "Sort [" in spark.sql(f"EXPLAIN {insert}").first()[0]
        with session.open_partitions(spark, 65):
            assert "Sort [" not in spark.sql(f"EXPLAIN {insert}").first()[0]
            spark.sql(insert)
        assert "Sort [" in spark.sql(f"EXPLAIN {insert}").first()[0]
        written = spark.table("parted")
        assert written.count() == 6500 and len(written.inputFiles()) == 65
    finally:
        spark.sql("DROP TABLE parted")
