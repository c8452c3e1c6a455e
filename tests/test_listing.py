"""Listing export files uses a bounded number of tasks."""

from flockroll.sources.export_files import list_export_files


def test_listing_task_count_does_not_grow_with_file_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for unit_id in range(100 * cores):
        (tmp_path / f"{unit_id}_0.csv").write_text("Full Name\n")
    files_df = list_export_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= cores
    assert sorted(row.unit_id for row in files_df.collect()) == list(range(100 * cores))
