import pytest

from cellspark.plans import cycle_jobs
from cellspark.session import saved_path
from cellspark.sources.sinks import if_saved


def test_each_call_keeps_its_own_output(spark, small_dir, odd_dir):
    first = cycle_jobs.build_cycle_table(spark, odd_dir)
    rows = first.count()
    other = cycle_jobs.build_cycle_table(spark, small_dir)
    cycle_jobs.build_cycle_table(spark, odd_dir)
    assert first.count() == rows
    assert not set(first.inputFiles()) & set(other.inputFiles())


def test_saved_state_belongs_to_one_folder(spark, small_dir, odd_dir):
    assert saved_path(spark, small_dir, "models") != saved_path(spark, odd_dir, "models")
    assert saved_path(spark, small_dir + "/", "models") == saved_path(spark, small_dir, "models")


def test_only_a_missing_path_counts_as_not_saved(spark, tmp_path):
    assert if_saved(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    (tmp_path / "damaged.parquet").write_text("made up for the test: no Parquet data")
    with pytest.raises(Exception):
        if_saved(lambda: spark.read.parquet(str(tmp_path / "damaged.parquet")).collect())
