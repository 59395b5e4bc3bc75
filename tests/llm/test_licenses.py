"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, lit

from dewline.llm.known_licenses import LONG_LICENSES, TEXTS
from dewline.llm.licenses import find_licenses, license_catalog, scan_licenses
from tests.llm.corpus import DOCS_SCHEMA, collect_by_doc_id, documents, generate_text
from tests.rows import create_df, collect_sorted

CATALOG_SCHEMA = "license STRING, category STRING, text STRING"
# Location of the full texts of long licenses on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_matching_ignores_formatting_holders_and_spelling_variants_but_not_wording(
    spark,
):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    reworded_bsd = (
        bsd.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    uppercase_mit = textwrap.fill(mit.upper(), 40)
    commented_apache = textwrap.indent(TEXTS["Apache-2.0"], "# ", bool).replace(
        "http", "https"
    )
    cases = {
        f"The MIT Licence (MIT)\n\nCopyright © 2021 A. Body\n\n{uppercase_mit}": [
            "MIT"
        ],
        f"Copyright (c) 1999 Some One\r\nAll rights reserved.\r\n\r\n{reworded_bsd}": [
            "BSD-3-Clause"
        ],
        f"{commented_apache}\nx = 1": ["Apache-2.0"],
        f"{generate_text(50_000, 1)}\nreleased under GPLv3": ["GPL-3.0-only"],
        f"Intro\n\nThis work is licensed\nunder CC BY-NC 4.0.\n\n{generate_text(9, 2)}": [
            "CC-BY-NC-4.0"
        ],
        mit.replace("free of charge", "for a fee"): [],
        "This is not released under the MIT License.": [],
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses"
    ) == list(cases.values())


def test_matching_allows_holder_names_in_clauses(spark):
    bsd = TEXTS["BSD-3-Clause"].replace("the copyright holder", "Acme Ltd.")
    bsd = bsd.replace("THE COPYRIGHT HOLDERS", "ACME").replace(
        "THE COPYRIGHT HOLDER", "ACME"
    )
    texts = [
        bsd,
        TEXTS["ISC"].replace("THE AUTHOR", "ACME"),
        bsd.replace("BE LIABLE", "BE SAD"),
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert collect_by_doc_id(result_df, "licenses") == [["BSD-3-Clause"], ["ISC"], []]


def test_finds_full_licenses_within_but_not_across_documents(spark):
    mit, isc = TEXTS["MIT"], TEXTS["ISC"]
    texts = [f"Notes\n{mit}\nA bundled part:\n{isc}\nBye", *mit.split("\n\n", 1)]
    texts.append(f"{mit.splitlines()[0]}\n" * 20_000 + mit)
    docs_df = create_df(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1)
    assert collect_sorted(
        find_licenses(docs_df), "doc_id", "first_line", "last_line", "license"
    ) == [
        (0, 2, 15, "MIT"),
        (0, 17, 26, "ISC"),
        (3, 20_001, 20_014, "MIT"),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the published texts are not on this machine",
)
def test_matches_long_licenses_by_digest(spark):
    file_names = "Apache-2.0 Artistic CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3"
    texts = [
        (SYSTEM_LICENSES_DIR / name).read_text()
        for name in [*file_names.split(), "MPL-1.1", "MPL-2.0"]
    ]
    modified_texts = [text.replace(" not ", " ") for text in texts]
    digests_df = license_catalog(spark).filter("text IS NULL")
    result_df = scan_licenses(documents(spark, texts + modified_texts), digests_df)
    expected = [[known_license.identifier] for known_license in LONG_LICENSES]
    assert collect_by_doc_id(result_df, "licenses") == expected + [[]] * len(
        modified_texts
    )


def test_catalog_accepts_digest_instead_of_text(spark):
    rows = [
        ("A", "x", None, hashlib.sha256(b"oursalone").hexdigest()),
        ("B", "x", None, "no hex"),
    ]
    catalog_df = create_df(spark, f"{CATALOG_SCHEMA}, digest STRING", rows)
    result_df = scan_licenses(documents(spark, ["Ours alone.", "no hex"]), catalog_df)
    assert collect_by_doc_id(result_df, "licenses") == [["A"], []]


def test_each_catalog_text_matches_only_its_own_license(spark):
    license_texts_df = (
        license_catalog(spark).filter("text IS NOT NULL").withColumn("doc_id", lit(0))
    )
    assert (
        scan_licenses(license_texts_df)
        .filter(col("licenses") != array("license"))
        .collect()
        == []
    )


def test_matches_include_line_ranges(spark):
    docs_df = documents(
        spark, ["a\nAll rights reserved.\n\nSPDX-License-\nIdentifier: ISC\n\nb"]
    )
    assert collect_sorted(
        find_licenses(docs_df), "first_line", "last_line", "category"
    ) == [
        (2, 2, "restricted"),
        (4, 5, "permissive"),
    ]


def test_handles_edge_case_rows(spark, any_scale):
    catalog_rows = [
        ("B", "x", "Ours."),
        ("A", "x", "OURS"),
        ("A", "x", "OURS"),
        ("C", "y", ""),
        ("D", "y", None),
    ]
    rows = [
        (None, "ours"),
        (1, None),
        (2, ""),
        (3, "ours"),
        (3, "ours"),
        (3, "theirs"),
        (4, "?\n\n"),
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"key": lit(7), "licenses": lit("stale")}
    )
    catalog_df = create_df(spark, CATALOG_SCHEMA, catalog_rows)
    assert collect_sorted(
        scan_licenses(docs_df, catalog_df), "doc_id", "licenses", "categories", "key"
    ) == [
        (None, ["A", "B"], ["x"], 7),
        *[(unmatched_id, [], [], 7) for unmatched_id in (1, 2, 3)],
        *[(3, ["A", "B"], ["x"], 7)] * 2,
        (4, [], [], 7),
    ]
    assert scan_licenses(docs_df.filter("false"), catalog_df).collect() == []
