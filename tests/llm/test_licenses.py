"""Test the license scan's filtered join against a brute-force match of blocks and templates."""

import random

from pactline.llm import queries
from pactline.llm.license_templates import NOTICES, Template
from pactline.llm.licenses import scan_licenses, template_words
from tests.llm.support import make_corpus, random_text, with_clashing_columns
from tests.support.compare import to_multiset, get_physical_plan


def test_candidate_filters_drop_no_matches(spark):
    rng = random.Random(0)
    templates = [
        Template(f"t{n}", random_text(rng.randint(3, 8), rng, 25)) for n in range(12)
    ]
    templates += [Template(f"v{n}", random_text(2, rng, 25), True) for n in range(4)]
    texts = [random_text(rng.randrange(70), rng, 40) for _ in range(150)]
    expected = set()
    for doc_id, words in enumerate(map(template_words, texts)):
        for template_id, template in enumerate(templates):
            pattern = template_words(template.text)
            for start in range(len(words)):
                if template.verbatim and words[start : start + 2] == pattern:
                    expected.add((doc_id, start, template_id, 1.0))
                is_block_start = start % 8 == 0 and (
                    start == 0 or start + 8 < len(words)
                )
                containment = len({*pattern} & {*words[start : start + 16]}) / len(
                    {*pattern}
                )
                if not template.verbatim and is_block_start and containment >= 0.7:
                    expected.add((doc_id, start, template_id, containment))
    scanned = scan_licenses(
        make_corpus(spark, enumerate(texts)), templates, threshold=0.7, stride=8
    )
    rows = scanned.collect()
    actual = [
        (r.doc_id, m.start, m.template, m.containment) for r in rows for m in r.matches
    ]
    assert len(rows) == 150 and len(expected) > 100
    assert to_multiset(actual) == to_multiset(expected)
    assert not any(
        node in get_physical_plan(scanned)
        for node in ("Python", "InArrow", "NestedLoop")
    )


def test_scan_handles_notices_phrases_and_edge_cases(spark):
    reworded = NOTICES[0].text.replace("hereby granted", "given").upper()
    rows = [
        (1, reworded),
        (2, "x " * 100_030 + "UNDER\nthe (MIT) license"),
        (3, "mit license under the"),
        (4, "under the MİT license"),
        (5, None),
        (6, ""),
        *[(None, "cc_by_nc")] * 2,
    ]
    scanned = scan_licenses(with_clashing_columns(make_corpus(spark, rows))).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, *r.labels, round(r.score, 2)) for r in scanned
    ) == to_multiset(
        [
            (1, 26, "mit", 0.92),
            (2, 100_034, "mit", 1),
            (3, 4, 0),
            (4, 4, 0),
            (5, 0, 0),
            (6, 0, 0),
            *[(None, 3, "cc-by-nc", 1)] * 2,
        ]
    )


def test_phrase_is_counted_once_at_any_offset(spark, tmp_path):
    texts = [
        "x " * offset + "Apache License, Version 2.0 CC BY-NC" + " y" * 70
        for offset in range(70)
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    labels = "apache-2,cc-by-nc"
    assert to_multiset(queries.license_scan(spark, str(tmp_path))) == to_multiset(
        (offset, offset + 78, 2, offset, offset + 5, labels, labels, 1)
        for offset in range(70)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
