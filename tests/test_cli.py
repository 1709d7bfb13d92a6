from conftest import data_root
from quill.__main__ import main
from quill.jobs import accepts_output, batch_jobs


def test_registry_lists_jobs():
    jobs = batch_jobs()
    assert "product_ratings" in jobs and "forest_comparison" in jobs
    assert accepts_output(jobs["product_ratings"]) and not accepts_output(jobs["class_weights"])


def test_runs_one_job(spark, capsys):
    assert main(["class_weights", data_root("sf0.001"), "--show", "5"]) == 0
    assert "weight" in capsys.readouterr().out


def test_output_folder_receives_table_and_summary(spark, capsys):
    import os
    import tempfile
    out = tempfile.mkdtemp(prefix="quill-cli-")
    assert main(["product_ratings", data_root("sf0.001"), "--output", out, "--show", "1"]) == 0
    assert os.path.isdir(os.path.join(out, "product_ratings"))
    summary = spark.read.json(os.path.join(out, "summaries", "product_ratings")).first()
    assert summary["count_total"] == spark.read.parquet(os.path.join(out, "product_ratings")).count()
