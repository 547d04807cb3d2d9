"""Tests for loading custom licences from files. The licence texts are synthetic."""

from hazecast.llm.queries import licence_report
from tests.llm.helpers import documents, collect_sorted

LICENCE_TERMS = (
    "1. You may copy this programme.\n\n2. Keep this licence with every copy.\n"
)


def test_licence_folder_extends_builtin_catalogue(spark, tmp_path):
    folder = tmp_path / "licences"
    folder.mkdir()
    (folder / "House-1.0+.txt").write_text(
        f"Copyright (c) <year> <owner>\n\n{LICENCE_TERMS}"
    )
    (folder / "Short terms").write_text("Do as you please.")
    (folder / "Empty.txt").write_text("")
    rows = [
        (1, "© 2020 Jo\nYOU MAY COPY THIS PROGRAM; keep this license\nwith every copy"),
        (2, LICENCE_TERMS.replace("may", "may not")),
        (3, "do as you please"),
        (4, "SPDX-License-Identifier: MIT"),
        (5, ""),
        (6, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = licence_report(spark, str(tmp_path), str(folder)).select(
        "doc_id", "licence"
    )
    expected = ["House-1.0+", None, "Short terms", "MIT", None, None]
    assert collect_sorted(result_df) == list(enumerate(expected, 1))
