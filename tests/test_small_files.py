"""Test that ingesting a landing folder of many small files takes only a few tasks."""

from collections import Counter

from tests.support import to_csv_text, sale, capture_task_metrics
from tillhouse.streaming.loads import drain_landing_folder


def test_stream_does_not_launch_one_task_per_file(spark, warehouse, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for i in range(300):
        (landing_dir / f"{i}.csv").write_text(to_csv_text([sale(str(i))]))
    original_conf = spark.conf.getAll
    with capture_task_metrics(spark, tmp_path) as tasks:
        drain_landing_folder(landing_dir, warehouse, tmp_path / "checkpoint")
    assert warehouse.nds.sales.read().count() == 300
    assert max(Counter(stage for stage, _ in tasks).values()) < 30
    assert spark.conf.getAll == original_conf
    assert spark.getActiveSession().conf.getAll == original_conf
