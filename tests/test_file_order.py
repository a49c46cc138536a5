"""Tests for assigning row numbers in text file order."""

from shelfcast.sources.text_files import file_split, number_in_file_order
from tests.compare import get_physical_plan
from tests.rows import collect_sorted


def test_assigns_row_numbers_without_shuffle(spark, tmp_path, as_if_large):
    (tmp_path / "a.txt").write_text("x\ny\n")
    (tmp_path / "b.txt").write_text("z\n")
    numbered = number_in_file_order(
        spark.read.text(str(tmp_path)).select("*", file_split()), "n"
    )
    assert "Exchange" not in get_physical_plan(numbered).partition("FileScan")[0]
    assert collect_sorted(numbered) == [("x", 1), ("y", 2), ("z", 3)]
