"""Test licence classification on unseen notice wordings. Authors and texts are synthetic."""

import math
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.licence_notices import NOTICES
from millrace.llm.licences import LicenceModel, train_licence_model, with_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    generate_text,
)
from tests.support import collect_rows

HELD_OUT_NOTICES = {
    'Licensed under the Apache License,\nVersion 2.0 (the "License");': "apache",
    "This little tool is released under the MIT licence; see the file COPYING.": "mit",
    "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are permitted provided that": "bsd",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The parser is licensed under the GNU Lesser General Public License.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Photo by A. Nobody, licensed under CC BY 4.0.": "cc-by",
    "Map data licensed under CC BY-SA 3.0": "cc-by-sa",
    "LICENSED UNDER CC BY-NC 4.0.": "cc-by-nc",
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He lost his driving license under odd circumstances.",
    "The general public has all the rights that the law gives.",
    "Apache helicopters were released from the base.",
]
CONFUSABLE_NOTICES = {
    "SPDX-License-Identifier: ISC": [],
    "SPDX-License-Identifier: OSL-3.0": [],
    "Licensed under the Eclipse Public License, Version 2.0": [],
    "Licensed under the Microsoft Public License.": [],
    "You can redistribute it and/or modify it under the terms of the LaTeX Project License.": [],
    "This work is not in the public domain.": [],
    "The firmware was never released under the GNU GPL.": [],
    "Our terms are incompatible with code released under the MIT License.": [],
    "She trained under MIT professors.": [],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
    "// SPDX-License-Identifier: LGPL-2.1-only": ["lgpl"],
    "# SPDX-License-Identifier: CC-BY-ND-4.0": ["cc-by-nd"],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0-or-later": [
        "gpl",
        "mit",
    ],
    "Code is released under the MIT licence, and pictures are available under CC BY-SA 4.0.": [
        "cc-by-sa",
        "mit",
    ],
    "This dataset is published under a Creative Commons Attribution 3.0 licence.": [
        "cc-by"
    ],
    "The plugin is made available under the terms of the GPLv3.": ["gpl"],
    "These files are provided under the 3-Clause BSD License.": ["bsd"],
    "The engine is covered by the Mozilla Public License 1.1.": ["mpl"],
    "The author has placed this code, which is in the public domain, online.": [
        "public-domain"
    ],
    "Copyright A. Nobody.\nAll rights reserved.\n\nReleased under the BSD license.": [
        "bsd"
    ],
}
# Public licence texts installed on many systems, and their expected families.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
FAMILIES_BY_LICENCE = {
    "Apache-2.0": ["apache"],
    "Artistic": [],
    "BSD": ["bsd"],
    "CC0-1.0": ["public-domain"],
    "GPL-3": ["gpl"],
    "LGPL-3": ["lgpl"],
    "MPL-1.1": ["mpl"],
    "MPL-2.0": ["mpl"],
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = (
        [generate_text(n) for n in range(200)]
        + EDGE_CASE_TEXTS
        + ["All rights reserved."] * 50
    )
    return train_licence_model(make_documents(spark, corpus))


def detect_families(spark, model, texts: list) -> list[list[str]]:
    classified = with_licences(make_documents(spark, texts), model)
    return [families for _, families in collect_rows(classified, "doc_id", "families")]


def test_detects_family_of_known_and_unseen_notices(spark, model):
    expected = HELD_OUT_NOTICES | {
        text: family for family, texts in NOTICES.items() for text in texts
    }
    actual = detect_families(
        spark,
        model,
        [f"{generate_text(1)}\n{text}\n\n{generate_text(2)}" for text in expected],
    )
    assert dict(zip(expected, actual)) == {
        text: [family] for text, family in expected.items()
    }


def test_confirms_family_only_for_explicit_licence_grant(spark, model):
    assert (
        dict(
            zip(
                CONFUSABLE_NOTICES,
                detect_families(spark, model, list(CONFUSABLE_NOTICES)),
            )
        )
        == CONFUSABLE_NOTICES
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="This system ships no licence texts."
)
def test_full_licence_texts_match_only_their_own_family(spark, model):
    texts = [(SYSTEM_LICENCES_DIR / name).read_text() for name in FAMILIES_BY_LICENCE]
    assert (
        dict(zip(FAMILIES_BY_LICENCE, detect_families(spark, model, texts)))
        == FAMILIES_BY_LICENCE
    )


def test_reloaded_model_matches_reference_linear_scoring(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = [
        text
        for text in [*HELD_OUT_NOTICES, *CONFUSABLE_NOTICES, *NON_LICENCE_TEXTS]
        if ".\n" not in text
    ]
    classified = with_licences(
        make_documents(spark, texts), LicenceModel.load(spark, str(tmp_path))
    )
    for text, (_, findings) in zip(
        texts, collect_rows(classified, "doc_id", "findings")
    ):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        features = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        logits = np.sum(
            [model.intercepts, *(model.weights[ngram] for ngram in features)], axis=0
        )
        probabilities = {finding.family: finding.probability for finding in findings}
        assert model.classes[logits.argmax()] in (probabilities or ["unknown"])
        for family, probability in probabilities.items():
            margin = logits[model.classes.index(family)] - logits[0]
            assert margin > 0 and probability == pytest.approx(
                1 / (1 + math.exp(-margin))
            )


def test_ties_prefer_unknown_then_first_family(spark, model):
    for unknown_intercept, expected in ((0.0, []), (-1.0, [model.classes[1]])):
        intercepts = [unknown_intercept] + [0.0] * (len(model.classes) - 1)
        classified = with_licences(
            make_documents(spark, ["xyz"]), model._replace(intercepts=intercepts)
        )
        assert [finding.family for finding in classified.first().findings] == expected


def test_non_licence_texts_have_no_family(spark, model):
    texts = [*NON_LICENCE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1000)]
    assert detect_families(spark, model, texts) == [[]] * len(texts)


def test_classifies_every_paragraph_of_long_text(spark, model):
    filler = "Filler text.\n" * 20_000
    text = f"All rights reserved.\r\n{filler}Released under the MIT License."
    colliding_columns = dict.fromkeys(["findings", "families", "doc_id"], F.lit(None))
    documents = make_documents(spark, [text]).withColumns(colliding_columns)
    classified = with_licences(documents.union(documents), model)
    actual = classified.select(
        "families", "findings.paragraph_no", "findings.similarity"
    )
    assert collect_rows(actual) == [(["mit", "proprietary"], [0, 20_001], [1, 1])] * 2
    assert not [
        node for node in ("Exchange", "Python") if node in physical_plan(classified)
    ]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    row = with_licences(make_documents(spark, ["License: Apache 2.0"]), model).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("apache", False)
    ]
    assert row.families == []


def test_training_on_empty_input_returns_usable_model(spark):
    empty_df = make_documents(spark, [])
    baseline_model = train_licence_model(empty_df)
    assert with_licences(empty_df, baseline_model).collect() == []
    assert detect_families(
        spark, baseline_model, ["Released under the MIT License.", "Hello."]
    ) == [["mit"], []]


def test_detects_licences_in_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
        "All rights reserved": "proprietary",
    }
    texts = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            n,
            ",".join(
                family_by_phrase[phrase]
                for phrase in family_by_phrase
                if phrase in text
            ),
        )
        for n, text in texts
    ]
    assert (
        collect_rows(queries.document_licences(spark, data_dir), "doc_id", "families")
        == expected
    )
