import re
import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
)
from tillbook.llm.license_templates import TEMPLATES
from tillbook.llm.licenses import scan_licenses


def dice_similarity(text, template):
    text_bigrams, template_bigrams = (
        {*ngrams(re.findall(r"[^\W_]+", t.lower()), 2)} for t in (text, template)
    )
    return (
        2
        * len(text_bigrams & template_bigrams)
        / (len(text_bigrams) + len(template_bigrams))
    )


def test_detects_every_template_when_rewrapped_and_embedded(spark):
    generator = RandomTextGenerator()
    wrapper = textwrap.TextWrapper(40, "// ", "// ", break_long_words=False)
    comments = [wrapper.fill(text.upper()) for _, text in TEMPLATES]
    texts = [
        f"{generator.prose(300)} {comment} {generator.prose(300)}"
        for comment in comments
    ]
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, texts)), "license", "similarity"
    )
    assert actual == [(name, 1.0) for name, _ in TEMPLATES]


def test_size_filter_preserves_full_text_matches(spark):
    generator = RandomTextGenerator()
    templates = [
        (f"made-up-{size}", generator.prose(size)) for size in (10, 30, 33, 80, 200)
    ]
    texts = [
        " ".join(text.split()[: 1 + len(text.split()) * percent // 100])
        for _, text in templates
        for percent in range(30, 101, 5)
    ]
    best_matches = [
        max((dice_similarity(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (name, pytest.approx(score)) if score >= 0.7 else (None, None)
        for score, name in best_matches
    ]
    result = scan_licenses(create_documents_df(spark, texts), templates, similarity=0.7)
    assert collect_by_id(result, "license", "similarity") == expected


def test_detects_edited_and_multiple_notices_without_false_positives(spark):
    edited_mit = dict(TEMPLATES[:1])["MIT"].replace("THE AUTHORS", "EXAMPLE LTD")
    dual_licensed = (
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."
    )
    clean_texts = [
        "This work is licensed under the table.",
        "The MIT campus",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        scan_licenses(
            create_documents_df(spark, [edited_mit, dual_licensed, *clean_texts])
        ),
        "licenses",
    )
    assert actual[0] == [
        ("MIT", pytest.approx(dice_similarity(edited_mit, TEMPLATES[0][1])))
    ]
    assert actual[1] == [("Apache-2.0", 1.0), ("CC-BY-NC-4.0", 1.0)]
    assert not any(actual[2:])


def render_license(name, holder):
    return re.sub("(?i)the copyright holders?", holder, dict(TEMPLATES[:3])[name])


def test_long_copyright_holder_does_not_split_embedded_notice(spark):
    # The copyright holders are fictional.
    generator = RandomTextGenerator()
    holders = [
        "Acme Data Systems Inc.",
        "the University of Nowhere, Elsewhere",
        generator.prose(12),
    ]
    cases = [
        (name, text, holder) for name, text in TEMPLATES[1:3] for holder in holders
    ]
    texts = [
        f"{generator.prose(300)} {render_license(name, holder)} {generator.prose(300)}"
        for name, _, holder in cases
    ]
    assert collect_by_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses"
    ) == [
        [(name, pytest.approx(dice_similarity(render_license(name, holder), text)))]
        for name, text, holder in cases
    ]


def test_distinguishes_adjacent_repeated_and_nested_notices(spark):
    generator = RandomTextGenerator()
    cases = [
        ({name_a, name_b}, f"{text_a} {text_b}")
        for name_a, text_a in TEMPLATES[:12]
        for name_b, text_b in TEMPLATES[:12]
    ]
    # The copyright holder is fictional.
    cases.append(
        ({"BSD-3-Clause"}, render_license("BSD-3-Clause", "Acme Data Systems Inc.") * 3)
    )
    nested = TEMPLATES[0][1].replace(
        "The above", "SPDX-License-Identifier: GPL-3.0 The above"
    )
    cases.append(({"MIT", "GPL-3.0"}, nested))
    texts = [
        f"{generator.prose(300)} {notices} {generator.prose(300)}"
        for _, notices in cases
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts)), "licenses")
    assert [{name for name, _ in matches} for matches in actual] == [
        names for names, _ in cases
    ]


def test_text_matches_iff_any_passage_matches(spark):
    generator = RandomTextGenerator(vocabulary=6)
    template = generator.prose(14)
    texts = [
        f"{generator.prose(6)} {generator.edited(template, i % 5)} {generator.prose(6)}"
        for i in range(150)
    ]
    expected = [
        any(
            dice_similarity(" ".join(passage), template) >= 0.85
            for size in range(2, 27)
            for passage in ngrams(text.split(), size)
        )
        for text in texts
    ]
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, texts), [("made-up", template)]),
        "licenses",
    )
    assert list(map(bool, actual)) == expected and len(set(expected)) == 2
