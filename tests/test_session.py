"""Work folders that only one step needs."""

import pytest

from ledgerlake.session import passing_work, stored, work_dir
from ledgerlake.sinks import storage


def test_passing_work_goes_and_results_stay(spark):
    result = work_dir(spark, "kept")
    with passing_work(spark):
        copy = stored(spark.range(5), "copy")
        inner = copy.inputFiles()[0].rsplit("/", 1)[0]
        copy.write.parquet(result)
    assert not storage.exists(spark, inner)
    assert spark.read.parquet(result).count() == 5
    with pytest.raises(RuntimeError), passing_work(spark):
        failed = stored(spark.range(5), "failed").inputFiles()[0]
        raise RuntimeError("stopped")
    assert not storage.exists(spark, failed)
