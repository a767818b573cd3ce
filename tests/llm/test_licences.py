import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import create_df
from ticketlens.llm import jobs
from ticketlens.llm.licence_texts import LONG_TEXT_DIGESTS, MIT, TEXTS
from ticketlens.llm.licences import scan_licences

# Directory and file names of the common licence texts on Debian-based systems.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
LICENCE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0-Perl": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2-only": "GFDL-1.2",
    "GFDL-1.3-only": "GFDL-1.3",
    "GPL-1.0-only": "GPL-1",
    "GPL-2.0-only": "GPL-2",
    "GPL-3.0-only": "GPL-3",
    "LGPL-2.0-only": "LGPL-2",
    "LGPL-2.1-only": "LGPL-2.1",
    "LGPL-3.0-only": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def detect_licences(spark, texts):
    results = (
        scan_licences(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [row.licence for row in results]


def test_matching_ignores_cosmetic_changes(spark):
    # The copyright holders are fictional.
    transforms = [
        str.swapcase,
        lambda text: textwrap.indent(textwrap.fill(text, 23), " * "),
        lambda text: text.replace("\n", "\r\n").replace('"', "“").replace(",", " ;"),
        lambda text: text.replace("icense", "icence").replace(" and ", " & "),
        lambda text: text.replace(" HOLDER", "\nOWNER").replace("http:", "https:"),
        lambda text: f"# Copyright (c) 2031 Example\n# All rights reserved.\n{text}\n© Someone",
    ]
    texts = [transform(text) for text in TEXTS.values() for transform in transforms]
    assert detect_licences(spark, texts) == [
        licence for licence in TEXTS for _ in transforms
    ]
    assert detect_licences(
        spark, [f"The MIT License (MIT)\nCopyright 2031 Someone\n{MIT}"]
    ) == ["MIT"]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system has no licence texts"
)
def test_matches_long_licences_by_digest(spark):
    texts, expected = [], []
    for licence, filename in LICENCE_FILES.items():
        text = (SYSTEM_LICENCES / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        british_text = re.sub(r"\bProgram\b", "Programme", text).replace(
            "icense", "icence"
        )
        texts += [
            text,
            terms,
            british_text.replace("authoriz", "authoris"),
            f"{text}No resale.",
        ]
        expected += [licence, licence, licence, None]
    assert detect_licences(spark, texts) == expected
    assert set(LONG_TEXT_DIGESTS.values()) == LICENCE_FILES.keys()


def test_spelling_variants_have_same_digest(spark):
    british_text = """acknowledgement analogue analyse artefact authorisation calibre cancelled catalogue
        centre emphasised favourite fulfil licences fulfilment judgement labelling labour modelled
        non-commercial offence per cent practise programme means signalling whilst wilful"""
    american_text = """acknowledgment analog analyze artifact authorization caliber canceled catalog
        center emphasized favorite fulfill licenses fulfillment judgment labeling labor modeled
        noncommercial offense percent practice program means signaling while willful"""
    first, second = scan_licences(
        create_documents_df(spark, enumerate([british_text, american_text]))
    ).collect()
    assert first.canonical_sha256 == second.canonical_sha256


def test_modified_wording_does_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "No commercial use.",
        MIT[:-20],
    ]
    assert detect_licences(spark, texts) == [None] * 3


def test_detects_notices_per_line_in_sample_data(spark, medium_dir):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    normalised = {
        re.sub(r"\W", "", notice.lower()): licence
        for notice, licence in notices.items()
    }
    expected = []
    for row in sample_rows(medium_dir):
        lines = {re.sub(r"\W", "", line.lower()) for line in row["text"].split("\n")}
        expected.append(
            (
                row["doc_id"],
                sorted(normalised[line] for line in lines & normalised.keys()),
            )
        )
    assert sum(len(matches) for _, matches in expected) > 10
    assert collect_sorted_tuples(
        jobs.licence_scan(spark, medium_dir), "doc_id", "notices"
    ) == sort_rows(expected)


def test_handles_edge_case_rows_with_custom_catalogue(spark, no_broadcasts):
    catalogue = [
        ("House-B", "Ours."),
        ("House-A", "OURS"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue_df = create_df(spark, "licence string, text string", catalogue)
    rows = [*make_edge_case_rows(), (50, "ours!"), (51, "Theirs\nours\nours")]
    results = scan_licences(
        with_conflicting_columns(create_documents_df(spark, rows)), catalogue_df
    ).collect()
    matches = [
        (r.doc_id, r.licence, r.notices) for r in results if r.licence or r.notices
    ]
    digests = {row.doc_id: row.canonical_sha256 for row in results}
    assert len(results) == len(set(rows))
    assert sort_rows(matches) == [(50, "House-A", ["House-A"]), (51, None, ["House-A"])]
    assert digests[1] == digests[2] == digests[3] == hashlib.sha256(b"").hexdigest()
    assert digests[50] == hashlib.sha256(b"ours").hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).count() == 0
