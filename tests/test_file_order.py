"""Tests for the physical plan of line numbering across files."""

from hazecast.sources.csv_lines import read_lines
from tests.helpers import get_physical_plan


def test_join_is_eliminated_when_line_id_is_unused(spark, tmp_path):
    (tmp_path / "b.csv").write_text("z\n")
    (tmp_path / "a.csv").write_text("y\nx\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert dict(lines_df.select("line_id", "line_text").collect()) == {
        1: "y",
        2: "x",
        3: "z",
    }
    assert "Join" not in get_physical_plan(lines_df.select("line_text"))
