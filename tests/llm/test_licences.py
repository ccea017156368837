"""The notices, their owners and the unknown licences here are made up for the tests."""

import math
import random
import re
from pathlib import Path

import pytest
import regex

from cabledger.llm import licence_notices, licences
from cabledger.llm.licence_templates import (
    CUE_KEYWORDS,
    NAME_PATTERNS,
    NO_LICENCE,
    GRANT_CLAUSES,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_id_order,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values

UNSEEN_NOTICES = {
    "You are welcome to use this code under the MIT license.": "mit",
    "# PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining\n"
    "# a copy of this software and associated documentation files (the Software)": "mit",
    "Made available by Zorb Ltd. under the Apache License 2.0": "apache",
    "Covered by version 3 of the GNU General Public License.": "gpl",
    "Covered by the GNU Lesser General Public License.": "lgpl",
    "Photo by Nobody, CC BY-NC-SA 2.0": "cc-by-nc",
    "Photo by Nobody, CC BY-SA 3.0": "cc-by-sa",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "SPDX-License-Identifier: Zorb-1.0": "unknown",
    "The author dedicates these notes to the public domain.": "public-domain",
    "Copyright 2031 Zorb Ltd, all rights reserved": "proprietary",
    "Copyright 2031 Zorb Ltd. All rights reserved. Released under the BSD licence.": "bsd",
    "Licensed under the Frobnitz Community License.": "unknown",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice appear.": "unknown",
    "Zorb is available under the MIT License and the Apache License.": "apache,mit",
    "SPDX-License-Identifier: MPL-2.0 OR LGPL-3.0-only": "lgpl,mpl",
    "Released under MIT. Parts are licensed under the Frobnitz License.": "mit,unknown",
    "License: Apache": "apache",
    "Zorb is made available under the terms of LICENSE.APACHE or LICENSE.BSD.": "apache,bsd",
    "The Apache 2.0 License http://www.apache.org/licenses/LICENSE-2.0 and 2.": "apache",
    "Zorb's law applies to material that was previously distributed under the GPL.": "",
    "She renewed her licence at the town hall.": "",
    "He showed his driver's license.": "",
    "We run Apache 2.0 on the server.": "",
    "Their blog has a long post about the GPL.": "",
    "Wir fahren mit dem Bus.": "",
    "The public was told that the general had resigned.": "",
}
# Licence versions that aren't among the bundled texts but are installed on many systems.
SYSTEM_LICENCE_FAMILIES = {
    "GPL-1": "gpl",
    "LGPL-2": "lgpl",
    "MPL-1.1": "mpl",
    "GFDL-1.2": "unknown",
}
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def model(spark):
    return licences.fit_licence_model(spark)


def detect_licences(docs, model, **options):
    return licences.licences_per_document(
        docs, licences.find_notices(docs, model, **options)
    )


def families(spark, model, texts):
    return list(
        map(
            ",".join,
            collect_in_id_order(
                detect_licences(corpus(spark, texts), model), "families"
            ),
        )
    )


def compute_reference_confidences(model, paragraph):
    normalized = re.sub(r"[\W_]+", " ", f" {paragraph.lower()} ").replace(
        "licenc", "licens"
    )
    for family, pattern in NAME_PATTERNS:
        normalized = regex.sub(f"(?<= )(?:{pattern})(?= )", f"@{family}", normalized)
    words = re.sub(r"(?<= )(version |v ?)?\d[\d ]*(?= )", "#", normalized).split()
    window_logits = []
    for start in range(
        0, max(len(words) - licences.WINDOW_STRIDE, 1), licences.WINDOW_STRIDE
    ):
        tokens = ["^", *words, "$"][start : start + 2 * licences.WINDOW_STRIDE + 2]
        masked = ["@" if word[0] == "@" else word for word in tokens]
        ngrams = {
            " ".join(masked[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens))
        }
        matched_weights = (
            model.weights[ngram] for ngram in {*tokens, *ngrams} & model.weights.keys()
        )
        window_logits.append(list(map(sum, zip(model.intercepts, *matched_weights))))
    return {
        f: 1 / (1 + math.exp(-max(logits)))
        for f, logits in zip(licences.FAMILIES, zip(*window_logits))
    }


def test_classifies_unseen_notices_by_family(spark, model):
    texts = [
        f"{generate_text(n, 30)}.\n{text}\n\n{generate_text(500 + n, 30)}"
        for n, text in enumerate(UNSEEN_NOTICES)
    ]
    assert dict(zip(UNSEEN_NOTICES, families(spark, model, texts))) == UNSEEN_NOTICES


def test_noise_causes_no_false_negatives_or_false_positives(spark, model):
    rng = random.Random(0)
    words = [
        *"the a of from in is was mit der underheit".split(),
        *generate_text(0, 20).split(),
    ]
    noise = ["$$$ ".join(rng.choices(words, k=size)) for size in range(1, 200, 3)]
    notices = {
        "All rights reserved": "proprietary",
        "Licensed under CC BY 4.0": "cc-by",
        "": "",
    }
    texts = [f"{text}\n{notice}\n{text}" for text in noise for notice in notices]
    assert families(spark, model, texts) == list(notices.values()) * len(noise)


def test_classifies_full_licence_texts_regardless_of_case_and_whitespace(spark, model):
    expected, texts = map(list, zip(*licence_notices.load_licence_texts()))
    gpl_text = next(text for text in texts if "Use with the GNU Affero" in text)
    replacements = {True: "General", False: "Affero General"}
    texts += [
        re.sub(
            r"(?i)(affero )?general(?= public)",
            lambda m: replacements[bool(m[1])],
            gpl_text,
        )
    ]
    texts += [
        f"{gpl_text}\nThe icons are licensed under the GNU Lesser General Public License."
    ]
    expected += ["agpl", "gpl,lgpl"]
    variants = [
        *texts,
        *(" ".join(text.upper().split()) for text in texts),
        *(re.sub(r"\s+", " \n\n", f"{text} {text}") for text in texts),
    ]
    assert families(spark, model, variants) == expected * 3


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_classifies_unseen_versions_of_full_licence_texts(spark, model):
    texts = [
        (SYSTEM_LICENCE_DIR / name).read_text() for name in SYSTEM_LICENCE_FAMILIES
    ]
    assert (
        dict(zip(SYSTEM_LICENCE_FAMILIES, families(spark, model, texts)))
        == SYSTEM_LICENCE_FAMILIES
    )


def test_confidences_match_reference_scorer(spark, model):
    texts = [
        f"{generate_text(n, 7 * n)} {text} {generate_text(n, 50)}"
        for n, text in enumerate(UNSEEN_NOTICES)
    ]
    texts += UNSEEN_NOTICES
    notices = licences.find_notices(
        corpus(spark, texts), model, min_confidence=0, min_match=0
    )
    rows = notices.collect()
    assert len(rows) > 40 * len(licences.FAMILIES)
    for row in rows:
        assert row.confidence == pytest.approx(
            compute_reference_confidences(model, row.text)[row.predicted]
        )


def test_family_requires_min_confidence_and_template_match(spark, model):
    docs = corpus(spark, ["Released under the MIT License."])
    (notice,) = licences.find_notices(docs, model).collect()
    assert (notice.licence, notice.template_match) == ("mit", 1)
    assert 0.9 < notice.confidence <= 1
    for strict_options in ({"min_confidence": 1.1}, {"min_match": 1.1}):
        unconfirmed_df = licences.find_notices(docs, model, **strict_options)
        assert count_values(unconfirmed_df, "predicted", "licence") == {
            ("mit", "unknown"): 1
        }


def test_every_grant_clause_and_notice_contains_a_cue_keyword():
    sources = (GRANT_CLAUSES, licence_notices.NOTICES)
    texts = [
        text
        for source in sources
        for family_texts in source.values()
        for text in family_texts
    ]
    assert all(re.search("|".join(CUE_KEYWORDS), text.lower()) for text in texts)


def test_handles_edge_cases_and_empty_input(spark, model):
    multi_licence_text = "Licensed under CC BY 4.0.\nReleased under the MIT License.\nAll rights reserved."
    long_text = (
        generate_text(1, 100_000) + " Licensed under the Apache License, Version 2.0."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, multi_licence_text),
        (2, long_text),
        (2, long_text),
        (None, "GNU GPL"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "licence", "paragraph", "grams", "owner", "lower"
    )
    result_df = detect_licences(docs, model).selectExpr(
        "least(doc_id, 10) AS id", "licence", "string(families)"
    )
    assert count_values(result_df, *result_df.columns) == {
        (1, "multiple", "[cc-by, mit]"): 1,
        (2, "apache", "[apache]"): 2,
        (10, "gpl", "[gpl]"): 1,
        (10, NO_LICENCE, "[]"): len(EDGE_CASE_TEXTS),
    }
    assert detect_licences(make_empty_corpus(spark), model).isEmpty()


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert licences.LicenceModel.load(spark, str(tmp_path / "model")) == model


def test_scan_uses_no_python_udf_or_shuffle(spark, small_dir, model):
    notices = licences.find_notices(
        spark.read.parquet(f"{small_dir}/documents.parquet"), model
    )
    plan = notices._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", plan)
