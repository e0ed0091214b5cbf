"""File-system helpers."""

from sitelens import fs


def test_helpers(spark, scratch):
    base = f"{scratch}/table"
    assert not fs.exists(spark, base)
    assert fs.list_subdirs(spark, base) == []
    spark.createDataFrame([(1,)], "n int").write.parquet(f"{base}/batch_id=0")
    spark.createDataFrame([(2,)], "n int").write.parquet(f"{base}/batch_id=1")
    assert fs.exists(spark, base)
    assert sorted(fs.list_subdirs(spark, base)) == ["batch_id=0", "batch_id=1"]
    marker = f"{scratch}/marker"
    assert fs.read_text(spark, marker) is None
    assert fs.write_text_once(spark, marker, "/some/table")
    assert not fs.write_text_once(spark, marker, "/other/table")
    assert fs.read_text(spark, marker) == "/some/table"
    assert fs.qualify(spark, base).endswith("/table")
