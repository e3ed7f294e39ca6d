from __future__ import annotations

import random
import re
from itertools import count

import pyarrow.parquet as pq
import pytest

from tendermart.llm import queries
from tendermart.llm.license_templates import TEMPLATES
from tendermart.llm.licenses import compute_num_bands, scan_licenses
from tests.llm.samples import generate_text, table, collect_row_counts


def shingles(text: str) -> list:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def every_window(own: list, wording: list) -> list[list]:
    """Return sliding windows over the document shingles (``own``).

    Each window spans three strides; two strides cover the template (``wording``) plus 25%.
    """
    stride = next(2**n for n in count() if 2 * 2**n >= int(1.25 * len(wording)) - 1)
    return [own[start : start + 3 * stride] for start in range(0, len(own) + 1, stride)]


def brute_force_containments(rows, window_fn=every_window) -> dict:
    def compute_max_containment(own: list, wording: list) -> float:
        template_set = set(wording)
        return max(
            len(template_set.intersection(window)) for window in window_fn(own, wording)
        ) / len(template_set)

    shingled_templates = [shingles(text) for _, text in TEMPLATES]
    containments = {
        (doc_id, template_id): compute_max_containment(doc_shingles, template_shingles)
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for template_id, template_shingles in enumerate(shingled_templates)
    }
    return {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }


def collect_containments(matches_df) -> dict:
    return {(row.doc_id, row.template): row.containment for row in matches_df.collect()}


def test_scan_matches_brute_force_for_modified_templates_at_any_offset(spark):
    rng, rows = random.Random(6), []
    for _, text in TEMPLATES * 12:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(
            (
                len(rows),
                " ".join(
                    [
                        generate_text(rng, rng.randrange(200)),
                        *words,
                        generate_text(rng, 9),
                    ]
                ),
            )
        )
    expected = brute_force_containments(rows)
    assert len(expected) > 100 and min(expected.values()) < 0.85
    assert collect_containments(scan_licenses(table(spark, rows))) == expected


def test_flags_best_match_among_related_licenses(spark):
    lgpl_text = max((text for name, text in TEMPLATES if name == "LGPL-3.0"), key=len)
    matches = scan_licenses(
        table(spark, [(1, f"All rights reserved. {lgpl_text}")])
    ).collect()
    assert {row.license for row in matches if row.best} == {
        "LGPL-3.0",
        "LicenseRef-All-Rights-Reserved",
    }
    assert "GPL-3.0" in {row.license for row in matches}


def test_detects_notices_with_real_world_formatting(spark):
    notices = {
        "under the MIT\u00a0License": "MIT",
        "CC\u2009BY\u2011SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution\u2013ShareAlike 4.0 International": "CC-BY-SA-4.0",
        "©ALL\u3000RIGHTS\u200bRESERVED。": "LicenseRef-All-Rights-Reserved",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause",
        """* Redistribution and use in source and binary forms, with or without
         * modification, are permitted provided that the following conditions
         * are met:""": "BSD-2-Clause",
    }
    matches_df = scan_licenses(table(spark, enumerate(notices))).filter("best")
    assert sorted(collect_row_counts(matches_df.select("doc_id", "license"))) == list(
        enumerate(notices.values())
    )


def test_scan_matches_brute_force_for_long_templates_near_threshold(spark):
    rng, rows = random.Random(7), []
    for text in [text for _, text in TEMPLATES if len(text.split()) > 100] * 25:
        words = text.split()
        for position in rng.sample(
            range(len(words)), rng.randint(4, 9) * len(words) // 100
        ):
            words[position] = rng.choice(["changed", f"{words[position]} and more", ""])
        rows.append(
            (
                len(rows),
                " ".join(
                    [
                        generate_text(rng, rng.randrange(900)),
                        *words,
                        generate_text(rng, 99),
                    ]
                ),
            )
        )
    expected = brute_force_containments(rows)
    assert len(rows) >= 100 and min(expected.values()) < 0.81
    assert collect_containments(scan_licenses(table(spark, rows))) == expected


def test_handles_edge_cases(spark):
    notice = "under “THE MIT-License”"
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, notice),
        (4, notice),
        (None, notice),
        (5, "word " * 1_000_000 + notice),
        (6, f"{notice} " * 3),
    ]
    matches_df = scan_licenses(table(spark, rows)).select(
        "doc_id", "license", "first_word", "last_word"
    )
    expected = [
        (4, "MIT", 1, 3),
        (None, "MIT", 1, 3),
        (5, "MIT", 1_000_001, 1_000_003),
        (6, "MIT", 1, 3),
    ]
    assert collect_row_counts(matches_df) == dict.fromkeys(expected, 1)
    assert scan_licenses(table(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.15, 0.4, 0.9])
def test_num_bands_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = compute_num_bands(similarity, 1e-6)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-6
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_query_matches_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_containments(
        zip(documents["doc_id"], documents["text"]),
        lambda doc_shingles, _: [doc_shingles],
    )
    assert (
        expected
        and collect_containments(queries.document_licenses(spark, sample_dir))
        == expected
    )
