import math
import textwrap

import pytest

from holdfast.llm import jobs, licenses
from holdfast.llm.license_templates import PROPRIETARY, TEMPLATES
from tests.comparing import assert_rows
from tests.llm.building import make_df, generate_text

FILES_SCHEMA = "doc_id long, path string, text string"
TEMPLATE_INDEX = licenses.TemplateIndex()
MIT, APACHE, GPL = (TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "GPL-3.0"))


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_as_comment_in_long_file(name):
    for template in (*TEMPLATES[name], f"SPDX-License-Identifier: {name}"):
        comment = "\n".join(
            f" * {line}" for line in textwrap.wrap(" ".join(template.split()), 70)
        )
        text = f"{generate_text(1, 900)}\n/*\n * Copyright 2021 A. Person\n *\n{comment}\n */\nint x;"
        assert TEMPLATE_INDEX.identify(text, 0.6)[0] == name


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This project is released under the MIT licence, see the file.", "MIT"),
        ("Copyright 2020 Acme. All rights reserved.", PROPRIETARY),
        ("All rights reserved.\nLicensed under the Apache License 2.0", "Apache-2.0"),
        ("Licensed under the GPLv2.", "GPL-2.0"),
        ("They renewed their driving license under the new rules.", None),
        ("Ask for permission before you copy the keys.", None),
    ],
)
def test_matches_reworded_notices_but_not_incidental_mentions(text, name):
    assert (TEMPLATE_INDEX.identify(text, 0.6) or [None])[0] == name


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause"])
def test_project_license_takes_precedence_over_bundled_licenses(name):
    template = " ".join(TEMPLATES[name][-1].split()).replace(
        "the copyright holder nor", "Acme nor"
    )
    project_license = template.replace(": ", ":\n\n* ").replace(". ", ".\n\n* ")
    text = f"Copyright Acme.\nAll rights reserved.\n\n{project_license}\n\nWe bundle:\n\n{GPL}\n\n{MIT}"
    match = TEMPLATE_INDEX.identify(text, 0.6)
    assert (match.license, match.bundled) == (name, ["GPL-3.0", "MIT"])
    assert TEMPLATE_INDEX.identify(project_license, 0.6).bundled == []


def test_inverted_index_matches_reference_cosine_similarity():
    text = "licensed under the GNU public license by some author"
    query = TEMPLATE_INDEX.vector(text)
    templates = map(TEMPLATE_INDEX.vector, TEMPLATES["GPL-3.0"])
    expected = max(
        sum(query.get(term, 0) * w for term, w in vector.items())
        for vector in templates
    )
    assert math.hypot(*query.values()) == pytest.approx(1)
    assert max(
        c for name, c in TEMPLATE_INDEX.cosines(text) if name == "GPL-3.0"
    ) == pytest.approx(expected)


def test_root_license_applies_to_all_files(spark, tmp_path):
    make_df(
        spark, [(1, "LICENSE.md", MIT), (2, "x/y/z", "")], FILES_SCHEMA
    ).write.parquet(f"{tmp_path}/f")
    licenses_df = jobs.file_licenses(spark, f"{tmp_path}/f")
    assert_rows(
        licenses_df.select("doc_id", "license", "similarity"),
        [(1, "MIT", 1.0), (2, "MIT", 1.0)],
    )
    assert licenses.detect_licenses(make_df(spark, [], FILES_SCHEMA)).collect() == []
