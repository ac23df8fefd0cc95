import textwrap

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_id, create_corpus_df, generate_text
from tillbook.llm.license_scan import scan_licenses
from tillbook.llm.license_templates import NOTICES, Template, default_templates
from tillbook.llm.queries import read_corpus_table, license_scan


def test_identifies_each_template_regardless_of_surrounding_text(spark):
    templates = default_templates() * 10
    notices = [
        textwrap.fill(template.wording, 50, subsequent_indent="# ")
        for template in templates
    ]
    texts = [
        f"{generate_text(n, n % 300)}\n{notice}\n{generate_text(-n, n % 41)}"
        for n, notice in enumerate(notices)
    ]
    actual = collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert actual == [(n, [template.license]) for n, template in enumerate(templates)]


def test_reports_wording_differences_and_rejects_changes_in_meaning(spark):
    # The altered notices are synthetic test data.
    texts = [
        NOTICES["MIT"].replace("any person", "anyone at all"),
        NOTICES["MIT"].replace("is hereby granted", "is hereby not granted"),
        "Released under the GNU General Public License, version 4.",
        "This is not licensed under the MIT License.",
        "Renew your driving license under the new rules; all human rights matter.",
    ]
    rows_by_id = collect_by_id(scan_licenses(create_corpus_df(spark, enumerate(texts))))
    (finding,) = rows_by_id[0].findings
    assert (finding.license, finding.missing_words) == ("MIT", ["any", "person"])
    assert finding.added_words == ["anyone", "at", "all"]
    assert [rows_by_id[n].licenses for n in range(1, 5)] == [[]] * 4


def test_detects_licenses_in_attributions_metadata_fields_and_titles(spark):
    # The attributions are synthetic test data.
    expected = {
        "Photo: CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Map (cc-by-sa-4.0), icons CC0 1.0": ["CC-BY-SA-4.0", "CC0-1.0"],
        "Creative\nCommons Attribution-NoDerivatives 4.0": ["CC-BY-ND-4.0"],
        "License: MIT": ["MIT"],
        '{"license": "Apache-2.0"}': ["Apache-2.0"],
        "Apache License, Version 2.0": ["Apache-2.0"],
        "Do not sell. LGPL-3.0": ["LGPL-3.0"],
        "MIT License, ISC License, CC BY 4.0": ["CC-BY-4.0", "ISC", "MIT"],
    }
    result_df = scan_licenses(create_corpus_df(spark, enumerate(expected)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(expected.values())
    )


def test_rejects_false_positive_license_names(spark):
    # The sentences are synthetic test data. Varying the padding shifts block boundaries across the license names.
    texts = [
        "They studied at MIT. License fees rose.",
        "Without a license, MIT cannot run Apache 2.0 on its servers.",
        "This is not distributed under the terms of the GNU Lesser General Public License, version 3.",
        *[
            f"XGPL-3.0{' ' * padding}copyright{' ' * padding}copyright{' ' * padding}GPL 2.5"
            for padding in range(40, 70)
        ],
    ]
    assert collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, enumerate(texts))), "licenses"
    ) == [([],)] * len(texts)


def test_handles_edge_case_rows_and_multiple_licenses_at_end_of_long_text(spark):
    long_text = f"İ {generate_text(1, 200_000)} RELEASED UNDER THE MIT LICENCE. Pictures under CC BY-NC 4.0."
    rows = (
        scan_licenses(
            create_corpus_df(spark, [(1, None), (2, ""), (2, ""), (None, long_text)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:3] for row in rows[1:]] == [
        (1, [], "none"),
        (2, [], "none"),
        (2, [], "none"),
    ]
    assert rows[0][:3] == (None, ["CC-BY-NC-4.0", "MIT"], "noncommercial")
    statements = [
        long_text[finding.start : finding.end] for finding in rows[0].findings
    ]
    assert statements == ["UNDER THE MIT LICENCE", "under CC BY-NC 4.0"]


def test_supports_custom_templates_and_keywords(spark):
    notice = "Share this freely among the members of the club."
    result_df = scan_licenses(
        create_corpus_df(spark, [(1, f"Minutes. {notice}")]),
        [Template("Club", notice)],
        ["club"],
    )
    assert collect_sorted_rows(result_df, "licenses", "category") == [
        (["Club"], "other")
    ]


def test_matches_substring_search_on_sample_data(spark, sample_data):
    statements = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    docs = collect_sorted_rows(
        read_corpus_table(spark, sample_data / "sf0.1", "documents"), "doc_id", "text"
    )
    expected = [
        (n, [name for name, phrase in statements.items() if phrase in text.lower()])
        for n, text in docs
    ]
    assert (
        collect_sorted_rows(
            license_scan(spark, sample_data / "sf0.1"), "doc_id", "licenses"
        )
        == expected
    )
