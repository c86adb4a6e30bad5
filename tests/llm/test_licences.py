"""The copyright holders and the altered licence terms here are made up for the tests."""

from __future__ import annotations

import textwrap

from tests.llm.support import (
    documents,
    generate_text,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.licence_texts import FULL_TEXTS
from touchline.llm.licences import with_licences

CATALOGUE_SCHEMA = "licence string, text string"


def scan_licences(
    spark, texts, catalogue_df=None
) -> list[tuple[str | None, list[str]]]:
    result_df = with_licences(documents(spark, enumerate(texts)), catalogue_df)
    return [(row.text_licence, row.licences) for row in sorted(result_df.collect())]


def test_detects_full_texts_regardless_of_formatting_spelling_and_copyright_header(
    spark,
):
    def reformat(text: str) -> str:
        respelt = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("http:", "https:")
            .replace('"', "“")
        )
        wrapped = "\n\n".join(
            textwrap.fill(paragraph, 50) for paragraph in respelt.upper().split("\n\n")
        )
        with_header = (
            f"Copyright (c) 2019-2024 Example Ltd.\nAll rights reserved.\n\n{wrapped}"
        )
        return textwrap.indent(with_header, " * ").replace("\n", "\r\n")

    assert scan_licences(spark, map(reformat, FULL_TEXTS.values())) == [
        (name, [name]) for name in FULL_TEXTS
    ]


def test_ignores_modified_terms_and_incidental_mentions(spark):
    texts = [
        FULL_TEXTS["MIT"].replace("free of charge", "for a fee"),
        FULL_TEXTS["MIT"] + " Not for military use.",
        "It is not released under the MIT License.",
    ]
    assert scan_licences(spark, texts) == [(None, [])] * 3


def test_licence_scan_detects_notices_in_sample_corpus(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: ",".join(
            name
            for notice, name in notices.items()
            if notice in (text or "").split("\n")
        )
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    assert (
        dict(
            queries.licence_scan(spark, medium_dir)
            .select("doc_id", "licences")
            .collect()
        )
        == expected
    )


def test_edge_case_rows(spark, large_scale_plans):
    entries = [
        ("B", "Share it."),
        ("A", "share it"),
        ("A", "share it"),
        ("C", "Keep\nit"),
        (None, "x"),
        ("D", "?"),
    ]
    catalogue_df = with_conflicting_columns(
        table(spark, [*entries, ("E", None)], CATALOGUE_SCHEMA)
    )
    cases = [
        (1, None, None, []),
        (2, "", None, []),
        (2, "SHARE IT!", "A", ["A", "B"]),
        (None, "keep it", "C", ["C"]),
        (None, "keep it", "C", ["C"]),
        (None, "x", None, []),
        (
            3,
            f"{generate_text(200_000, 0)}\n\nkeep\nit\n\nshare it",
            None,
            ["A", "B", "C"],
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "licence", "licences"
    )
    result_df = with_licences(docs_df, catalogue_df)
    assert sorted(result_df.columns) == sorted([*docs_df.columns, "text_licence"])
    actual = result_df.select("doc_id", "text", "text_licence", "licences").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(cases, key=str)
    assert scan_licences(spark, ["share it"], table(spark, [], CATALOGUE_SCHEMA)) == [
        (None, [])
    ]
    assert scan_licences(spark, []) == []
