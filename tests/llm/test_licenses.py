"""Tests for license detection. The copyright holders and random templates are synthetic."""

import random
import re
import textwrap
from itertools import accumulate, pairwise, product
from pathlib import Path

import pytest

from tests.llm.support import (
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm.license_templates import (
    LICENSE_TEXTS,
    load_standard_templates,
    get_standard_license_texts,
)
from tickertone.llm.licenses import scan_licenses
from tickertone.llm.queries import license_scan

TEMPLATE_SCHEMA = "license string, text string"
REWORDED_NOTICE = "Provided under the GNU General Public License, version 3."


def reference_passages(text, name, template_text, threshold):
    bigrams = list(pairwise(text.split()))
    template_bigrams = list(pairwise(template_text.split()))
    line_breaks = {0, *accumulate(len(line.split()) for line in text.split("\n"))}
    starts = [
        n
        for n, bigram in enumerate(bigrams)
        if n in line_breaks or bigram == template_bigrams[0]
    ]
    stops = [
        n + 1
        for n, bigram in enumerate(bigrams)
        if n + 2 in line_breaks or bigram == template_bigrams[-1]
    ]
    for (start, next_start), (prev_stop, stop) in product(
        pairwise([*starts, len(bigrams)]), pairwise([0, *stops])
    ):
        span_bigrams = set(bigrams[start:stop])
        dice = (
            2
            * len(span_bigrams & set(template_bigrams))
            / (len(span_bigrams) + len(set(template_bigrams)))
        )
        if (
            dice >= threshold
            and span_bigrams != set(bigrams[next_start:stop])
            and span_bigrams != set(bigrams[start:prev_stop])
        ):
            yield (-dice, start - stop, name), set(range(start, stop))


def suppress_overlaps(passages):
    return [
        (rank, positions)
        for rank, positions in passages
        if not any(
            other_rank < rank and 2 * len(positions & other_positions) > len(positions)
            for other_rank, other_positions in passages
        )
    ]


def reference_matches(text, templates, threshold):
    best_scores = {}
    candidates = [
        match
        for template in templates
        for match in suppress_overlaps(
            list(reference_passages(text, *template, threshold))
        )
    ]
    for (negated_dice, _, name), _ in suppress_overlaps(candidates):
        best_scores[name] = max(best_scores.get(name, 0), -negated_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_scan_matches_brute_force(spark, threshold):
    rng = random.Random(3)

    def generate_phrase(max_words):
        return " ".join(rng.choices("abcdefg", k=rng.randint(2, max_words)))

    templates = [(f"L{n % 9}", generate_phrase(14)) for n in range(14)]
    fragments = [
        *(template_text for _, template_text in templates),
        *(generate_phrase(3) for _ in range(14)),
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "\n", "\n\n"])
            for _ in range(n % 5)
        )
        for n in range(300)
    ]
    texts.append(f"{templates[0][1]} " * 300)
    result_df = scan_licenses(
        documents(spark, enumerate(texts)),
        make_df(spark, TEMPLATE_SCHEMA, templates),
        threshold,
    )
    expected = [reference_matches(text, templates, threshold) for text in texts]
    assert collect_sorted_rows(result_df, "doc_id", "matches") == list(
        enumerate(expected)
    )


def test_detects_every_builtin_template_embedded_in_text(spark):
    templates = get_standard_license_texts()
    texts = [
        f"{generate_text(n, 40)}\n\n{textwrap.fill(text, 50)}\n\n{generate_text(-n, 40)}"
        for n, (_, text) in enumerate(templates)
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), load_standard_templates(spark)
    )
    assert collect_sorted_rows(result_df, "doc_id", "license", "dice") == [
        (n, name, 1.0) for n, (name, _) in enumerate(templates)
    ]


def wrap_paragraphs(text):
    paragraphs = re.split(
        r"(?<=[.:]) (?=\d\. |The above|Th\w+ [Ss]oftware is provided)",
        " ".join(text.split()),
    )
    return "\n\n".join(textwrap.fill(paragraph, 50) for paragraph in paragraphs)


def collect_license_matches(spark, texts):
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), load_standard_templates(spark)
    )
    return [
        matches for _, matches in collect_sorted_rows(result_df, "doc_id", "matches")
    ]


def test_detects_multi_paragraph_licenses_in_long_text(spark):
    texts = [
        f"{generate_text(1, 2000)}\n\n{wrap_paragraphs(text)}\n\n{generate_text(2, 2000)}"
        for text in LICENSE_TEXTS.values()
    ]
    assert collect_license_matches(spark, texts) == [
        [(name, 1.0)] for name in LICENSE_TEXTS
    ]


def test_detects_notices_mid_line(spark):
    notices = [
        ". Released under the MIT License.",
        " is released under the MIT License and",
    ]
    notices += [
        ". Released under the MIT License" * 3000,
        f". {REWORDED_NOTICE}",
        ". Code under the MIT License.",
    ]
    texts = [
        f"{generate_text(1, 300)}{notice} {generate_text(2, 300)}" for notice in notices
    ]
    assert collect_license_matches(spark, texts) == [
        *[[("MIT", 1.0)]] * 3,
        [("GPL-3.0", 0.875)],
        [],
    ]


def test_license_outranks_all_rights_reserved_and_does_not_suppress_adjacent_notice(
    spark,
):
    reworded = wrap_paragraphs(
        LICENSE_TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Someone nor")
    )
    texts = [
        f"Copyright 2020 Someone.\nAll rights reserved.\n\n{reworded}\n\n{generate_text(1, 500)}"
    ]
    texts.append(
        f"{REWORDED_NOTICE}\n{wrap_paragraphs(LICENSE_TEXTS['MIT'])}\n{generate_text(1, 500)}"
    )
    names = [
        [name for name, _ in matches]
        for matches in collect_license_matches(spark, texts)
    ]
    assert names == [
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ["MIT", "GPL-3.0"],
    ]


def test_edge_case_rows_and_spelling_variants(spark):
    commented = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["MIT"].upper().replace("SELL", "LEND"), 60), " * "
    )
    rows = [
        (None, "Released under the MIT licence"),
        (1, None),
        (2, ""),
        (3, "the license of the rights holder"),
    ]
    rows += [
        (4, f"/* Copyright (c) 2020 Someone\r\n{commented}"),
        (5, "Copyright 2020 Someone. All rights reserved."),
    ]
    rows += [(6, f"{generate_text(0, 100_000)}\nLICENSED under CC BY-NC 4.0!")] * 2
    invalid_templates_df = make_df(
        spark,
        TEMPLATE_SCHEMA,
        [(None, "the license of the rights holder"), ("X", None), ("Y", "license")],
    )
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)),
        load_standard_templates(spark).union(invalid_templates_df),
    )
    expected = [
        "MIT",
        None,
        None,
        None,
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]
    assert [
        name for _, name in collect_sorted_rows(result_df, "doc_id", "license")
    ] == expected


def test_empty_tables(spark):
    assert (
        scan_licenses(documents(spark, []), load_standard_templates(spark)).count() == 0
    )
    assert collect_sorted_rows(
        scan_licenses(
            documents(spark, [(1, "a b")]), make_df(spark, TEMPLATE_SCHEMA, [])
        )
    ) == [(1, None, None, [])]


def test_flags_only_sample_documents_that_mention_a_license(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents")
    notices = {f"{text.rstrip('.')}." for _, text in get_standard_license_texts()}
    result_df = license_scan(spark, sample_dir)
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            result_df.filter("license IS NOT NULL"), "doc_id"
        )
    }
    assert (
        flagged_ids
        >= {row["doc_id"] for row in rows if notices & set(row["text"].split("\n"))}
        != set()
    )
    assert flagged_ids <= {
        row["doc_id"]
        for row in rows
        if "icense" in row["text"] or "rights" in row["text"]
    }
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_detects_notice_after_copyright_statement(spark):
    texts = [
        "Copyright (c) 2020 Acme, licensed under the MIT License.",
        "Copyright 2020 Acme - SPDX-License-Identifier: MIT",
        "Copyright 2021 Acme Ltd | All rights reserved",
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(texts)),
        load_standard_templates(spark),
        bigrams_per_scan=1500,
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (0, "MIT"),
        (1, "MIT"),
        (2, "LicenseRef-All-Rights-Reserved"),
    ]


def test_distinguishes_gnu_license_headers(spark):
    header_template = """# Copyright (C) 2020 Someone
# {} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {} Public
# License as published by the Free Software Foundation; either
# version {}, or (at your option) any later version."""
    header_args = {
        "AGPL-3.0": ("This program", "Affero General", "3 of the License"),
        "LGPL-3.0": ("This program", "Lesser General", "3 of the License"),
        "LGPL-2.1": ("This library", "Lesser General", "2.1 of the License"),
        "LGPL-2.0": ("This library", "Library General", "2"),
        "GPL-3.0": ("Widget", "General", "3"),
        "GPL-2.0": ("This library", "General", "2 of the License"),
    }
    actual = collect_license_matches(
        spark,
        [
            f"{generate_text(1, 2000)}\n{header_template.format(*args)}"
            for args in header_args.values()
        ],
    )
    assert [[name for name, _ in matches] for matches in actual] == [
        [name] for name in header_args
    ]


def test_detects_system_license_files_with_and_without_appendix(spark):
    license_dir = Path("/usr/share/common-licenses")
    license_by_file = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    license_by_file |= {
        name: name for name in ("LGPL-2.1", "Apache-2.0", "MPL-2.0", "CC0-1.0")
    }
    if not all((license_dir / name).exists() for name in license_by_file):
        pytest.skip("This system has no folder of common licences.")
    full_texts = [(license_dir / name).read_text() for name in license_by_file]
    actual = collect_license_matches(
        spark,
        full_texts
        + [re.split("END OF TERMS|Exhibit A -", text)[0] for text in full_texts],
    )
    names = [
        [name for name, _ in matches if not name.startswith("LicenseRef")]
        for matches in actual
    ]
    assert names == [[name] for name in license_by_file.values()] * 2
