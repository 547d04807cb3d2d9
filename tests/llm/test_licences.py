from hazecast.llm.licence_texts import iter_licence_texts
from hazecast.llm.licences import scan_licences
from hazecast.sources.small import create_small_dataframe
from tests.llm.helpers import documents, make_text, uses_python_udf

LICENCE_TEXTS = dict(reversed(list(iter_licence_texts())))
MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Each case is (text, expected licence, expected notices). Copyright holders and years are fictional.
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Nobody, Inc.\n\n{MIT}\n", "MIT", ["MIT"]),
    (MIT.upper().replace("\n", "\r\n * ").replace('"', "“"), "MIT", ["MIT"]),
    (MIT.replace("sublicense", "sub-licence"), "MIT", ["MIT"]),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (
        "© 2031 Nobody\nAll rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "(b)"),
        "BSD-3-Clause",
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
    ),
    (
        BSD.replace("above copyright", "above\ncopyright"),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (BSD.replace("HOLDER OR", "OWNER OR"), "BSD-3-Clause", ["BSD-3-Clause"]),
    (f"{make_text(200_000, 1)}\nLicenced under CC BY-NC 4.0.", None, ["CC-BY-NC-4.0"]),
    (
        f"{make_text(9, 2)}\n \n{LICENCE_TEXTS['Apache-2.0']}\n\n{make_text(9, 3)}",
        None,
        ["Apache-2.0"],
    ),
    ("// SPDX-License-Identifier: MPL-2.0\nint x;", None, ["MPL-2.0"]),
    (
        "Copyright 2031 Nobody. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        [ALL_RIGHTS_RESERVED],
    ),
    ("It was not released under the MIT License.", None, []),
    (None, None, []),
    ("", None, []),
    ("?!\n\n", None, []),
]


def test_matches_licence_variants_but_not_modified_terms(spark):
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    result_df = scan_licences(documents(spark, [*rows, rows[0], (None, MIT)]))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [(rows_by_id[i].licence, rows_by_id[i].notices) for i, _ in rows] == [
        c[1:] for c in CASES
    ]
    assert rows_by_id[None].digest == rows_by_id[1].digest != rows_by_id[3].digest
    assert result_df.count() == len(CASES) + 1 and not uses_python_udf(result_df)


def test_custom_catalogue_works_without_broadcast(spark, as_if_large):
    licences = [
        ("B", "Use it wilfully."),
        ("A", "use it willfully"),
        ("Empty", "..."),
        ("No", None),
    ]
    catalogue_df = create_small_dataframe(
        spark, licences, "licence string, text string"
    )
    result_df = scan_licences(
        documents(spark, [(1, "USE IT, WILFULLY!"), (2, "")]), catalogue_df
    )
    actual = {row.doc_id: (row.licence, row.notices) for row in result_df.collect()}
    assert actual == {1: ("A", ["A", "B"]), 2: (None, [])}
    assert scan_licences(documents(spark, []), catalogue_df).count() == 0
