"""The shared working folder and the command line."""

import json
import os

from reviewscope.__main__ import main
from reviewscope.session import new_output_dir, work_dir
from tests.conftest import data_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder and os.path.isdir(folder.replace("file:", ""))
    first, second = new_output_dir(spark, "report"), new_output_dir(spark, "report")
    assert first != second and first.startswith(folder)


def test_command_line_summary(spark, scratch):
    tables = data_dir("sf0.001")
    summary_out = os.path.join(scratch, "summary")
    main(["summary", "--reviews", os.path.join(tables, "reviews.parquet"), "--format", "parquet",
          "--output", summary_out])
    part = [f for f in os.listdir(summary_out) if f.startswith("part-")]
    with open(os.path.join(summary_out, part[0]), encoding="utf-8") as f:
        summary = json.loads(f.read())
    assert list(summary) == ["n_review", "n_review_2018", "n_user", "top10_user", "n_business", "top10_business"]
    assert summary["n_review"] == spark.read.parquet(os.path.join(tables, "reviews.parquet")).count()


def test_command_line_cities_and_layouts(spark, scratch):
    tables = data_dir("sf0.001")
    reviews_path = os.path.join(tables, "reviews.parquet")
    cities_out = os.path.join(scratch, "cities")
    main(["cities", "--reviews", reviews_path, "--businesses", os.path.join(tables, "businesses.parquet"),
          "--format", "parquet", "--output", cities_out, "--top", "3"])
    part = [f for f in os.listdir(cities_out) if f.startswith("part-")]
    with open(os.path.join(cities_out, part[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "city,stars" and len(lines) == 4
    layouts_out = os.path.join(scratch, "layouts")
    main(["layouts", "--reviews", reviews_path, "--format", "parquet", "--output", layouts_out,
          "--partitions", "4", "--strategy", "hash"])
    part = [f for f in os.listdir(layouts_out) if f.startswith("part-")]
    with open(os.path.join(layouts_out, part[0]), encoding="utf-8") as f:
        report = json.loads(f.read())
    assert report["customized"]["n_partition"] == 4 and len(report["customized"]["n_items"]) == 4
