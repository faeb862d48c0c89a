"""Tests for the lexicon automaton against edit distances, and scores against held-out labels.

The insults are synthetic test data.
"""

import random
from itertools import product

import pytest

from pactline.llm import lexicon, queries
from pactline.llm.edit_embedding import is_within_edit_distance
from pactline.llm.lexicon import LexiconAutomaton, max_edit_distance
from pactline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.support import make_corpus, random_text, table, with_clashing_columns
from tests.support.compare import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, texts, model=ToxicityModel()) -> list[float]:
    scored_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_automaton_accepts_exactly_the_words_within_max_edit_distance(monkeypatch):
    monkeypatch.setattr(lexicon, "_REMEMBERED_STATES", 50)
    terms = ["aba", "abbab", "bbbaab", "abababbaa"]
    automaton = LexiconAutomaton(terms)
    for word in (
        "".join(letters) for n in range(11) for letters in product("ab", repeat=n)
    ):
        distances = [
            n
            for t in terms
            for n in range(max_edit_distance(t) + 1)
            if is_within_edit_distance(word, t, n)
        ]
        assert automaton.edits(word) == min(distances, default=None)


def test_automaton_matches_stems_and_obfuscated_spellings():
    automaton = LexiconAutomaton(["grub*", "idiot"])
    words = ["grub", "grubbiest", "grab", "1d10t", "id*ot", "idea"]
    assert list(map(automaton.edits, words)) == [0, 0, None, 0, 1, None]


def test_direct_abuse_scores_higher_than_quoted_abuse(spark):
    abusive = [
        "You are an IDIOT.",
        "you stupd m0ron",
        "Stupid,stupid…loser",
        "you id*ot, you looser",
    ]
    harmless = [
        'He said "you are an idiot" and left.',
        "The word “moron” is rude.",
        None,
        "",
    ]
    harmless += [
        "> you idiot\nPlease be kind.",
        "Il a dit « you idiot ».",
        "A fine day.",
    ]
    scores = score_texts(spark, abusive + harmless)
    assert min(scores[:4]) >= 0.7 and max(scores[4:]) < 0.3 and min(scores) > 0


def test_fit_learns_terms_from_another_language(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(80, rng, 900)} {'grumbok' if n % 8 == 0 else 'crumbok'}"
        for n in range(400)
    ]
    texts += [f"{texts[0]} innocent {n}" for n in range(60)]
    texts += [
        f"{random_text(80, rng, 900)} grumbok ba shared line ba" for _ in range(20)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(480)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1)]
    documents_df = with_clashing_columns(
        make_corpus(spark, [*enumerate(texts), (2, None), (None, "x")])
    )
    model = fit_toxicity(documents_df, table(spark, labels, LABELS_SCHEMA))
    assert model.terms - ToxicityModel().terms == {"grumbok"}
    long_text = random_text(100_000, rng, 900)
    cases = [
        "you grumbock",
        f"{long_text} {'grumbok ' * 3000}",
        "you crumbok",
        long_text,
    ]
    assert [score >= 0.7 for score in score_texts(spark, cases, model)] == [
        True,
        True,
        False,
        False,
    ]


def test_drop_toxic_preserves_clean_rows(spark):
    clean_rows = [(1, None), (2, ""), (None, "hello"), (3, "hi"), (3, "hi")]
    documents_df = with_clashing_columns(
        make_corpus(spark, [*clean_rows, (3, "you stupid idiot")])
    )
    filtered_df = drop_toxic(documents_df, ToxicityModel())
    assert filtered_df.columns == documents_df.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize("rows", [[], [(1, "only one class")]])
def test_fit_returns_default_model_without_both_classes(spark, rows):
    model = fit_toxicity(
        make_corpus(spark, rows), table(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert model == ToxicityModel() and drop_toxic(
        make_corpus(spark, rows), model
    ).count() == len(rows)


def test_held_out_precision_and_recall(spark, large_sample):
    labels_df = queries.read_table(spark, large_sample, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_sample)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    held_out_df = held_out_df.toPandas()
    # Some low-quality texts are labelled toxic even though they no longer contain an insult.
    assert held_out_df.query("toxic == 1 and quality == 1").predicted.mean() >= 0.95
    assert held_out_df.query("toxic == 1").predicted.mean() >= 0.9
    assert held_out_df.query("predicted == 1").toxic.mean() >= 0.95
