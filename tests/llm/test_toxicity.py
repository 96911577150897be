"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm import deobfuscation, toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, make_df

INSULTS = ["idiot", "stupid", "loser", "trash"]
OBFUSCATED_TEXTS = {
    "you 1d10t": "you idiot",
    "I D I O T": "idiot",
    "s.t.u.p.i.d mo": "stupid mo",
    "stuuuuupid": "stupid",
    "l 0 s 3 r": "loser",
    "tr@$h": "trash",
    "tr*sh": "trash",
    "l\u043eser": "loser",
    "st-uuu-p1d": "stupid",
    "mo stu pid ne": "mo stupid ne",
    "you id iot.": "you idiot.",
    "tr@ sh": "trash",
    "tr@@@sh": "trash",
    "\uff29\uff44\uff49\uff4f\uff54": "idiot",
    "i\u200dd\u00adi\u2060ot": "idiot",
    "st\u00fap\u00edd": "stupid",
    "l\u03bf\u0455er": "loser",
    "l/o/s/e/r": "loser",
}


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = Writer(0)
    clean = [(f"you {rng.prose(60)}", 0) for _ in range(200)]
    return clean + [
        (f"{rng.prose(30)} {insult} {rng.prose(30)}", 1) for insult in INSULTS * 12
    ]


@pytest.fixture(scope="module")
def characters(examples) -> deobfuscation.CharacterModel:
    counts = deobfuscation.count_ngrams(pa.array([text for text, _ in examples]))
    return deobfuscation.CharacterModel.from_counts(counts)


def test_restores_obfuscated_text_and_preserves_plain_text(characters):
    assert characters.restore(pa.array(list(OBFUSCATED_TEXTS))).to_pylist() == list(
        OBFUSCATED_TEXTS.values()
    )
    plain_texts = [Writer(1).prose(2000).lower(), "1 3 3 7", "2026-10-01 $5", "idiot!"]
    assert characters.restore(pa.array(plain_texts)).to_pylist() == plain_texts


def test_fragments_are_not_merged_across_texts(characters):
    texts = ["mo stu", "pid ne", "id", "", "iot"]
    assert characters.restore(pa.array(texts)).to_pylist() == texts


def test_chunked_decoding_of_long_words_matches_unchunked(characters, monkeypatch):
    rng = Writer(4)
    words = [
        "".join(rng.choices(list(OBFUSCATED_TEXTS), k=40)).replace(" ", "")
        for _ in range(30)
    ]
    words += [("mo" * 40)[:start] + "5tup1d" for start in range(58, 66)]
    texts = pa.array(
        [*words, "st" + "u" * 700 + "pid", "id" + "." * 200 + "iot", "1a" * 64]
    )
    chunked_result = characters.restore(texts)
    monkeypatch.setattr(deobfuscation, "_STRETCH", 1000)
    assert chunked_result.to_pylist() == characters.restore(texts).to_pylist()
    assert chunked_result[len(words)].as_py() == "stupid"


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_viterbi_finds_minimum_cost_path(characters, monkeypatch, stretch):
    monkeypatch.setattr(deobfuscation, "_STRETCH", stretch)
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, 40)
    positions = np.repeat(np.arange(lengths.sum()), 3)
    code_points = rng.choice([-1, *map(ord, "adio t1")], len(positions)).astype(
        np.int32
    )
    arcs = deobfuscation._Arcs(
        positions, code_points, rng.integers(0, 200, len(positions))
    )

    def cost(path: deobfuscation._Arcs) -> int:
        total, context = path.costs.sum(), 0
        for symbol in [
            *deobfuscation._symbols(path.readings[path.readings >= 0]).tolist(),
            0,
        ]:
            total += characters.costs[context * 32 + symbol]
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    starts = np.cumsum(lengths) - lengths
    best = deobfuscation._viterbi(arcs, lengths, characters.costs)
    best = best.take(np.argsort(best.places))
    for span in map(range, starts, starts + lengths):
        paths = product(*[range(3 * pos, 3 * pos + 3) for pos in span])
        assert cost(best.take(list(span))) == min(
            cost(arcs.take(list(path))) for path in paths
        )


def test_scores_match_noisy_or_of_deobfuscated_words(characters):
    rng = Writer(3)
    weights = dict(zip(INSULTS, (0.3, 0.9, 1.4, 2.0)))
    markers = tuple(f" {insult} " for insult in weights)
    model = toxicity.ToxicityModel(
        characters, markers, np.array([*weights.values()]), base=0.05
    )
    samples = [rng.sample(list(OBFUSCATED_TEXTS), rng.randint(0, 3)) for _ in range(50)]
    plain_texts = [
        " ".join(OBFUSCATED_TEXTS[text] for text in sample) for sample in samples
    ]
    evidence = [
        sum(text.count(word) * weights[word] for word in weights)
        for text in plain_texts
    ]
    expected = 1 - np.exp(-0.05 - np.array(evidence))
    texts = pa.array([" you ".join(sample) for sample in samples])
    assert model.scores(texts) == pytest.approx(expected)


def test_model_trained_on_plain_text_detects_obfuscated_insults(spark, examples):
    train_df = make_df(
        spark,
        "documents",
        enumerate([*(text for text, _ in examples), *EDGE_CASE_TEXTS]),
    )
    labels = [(n, None, label) for n, (_, label) in enumerate(examples)]
    labels += [(None, 1, 1), (0, 1, None)]
    model = toxicity.fit_toxicity_model(train_df, make_df(spark, "labels", labels))
    rng = Writer(2)
    toxic = [f"{rng.prose(20)} {text}" for text in OBFUSCATED_TEXTS] + [
        f"{rng.prose(60_000)} l0ser"
    ]
    clean = [
        rng.prose(60_000),
        "1a" * 100_000,
        "a " * 50_000,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    test_df = make_df(spark, "documents", [(None, text) for text in toxic + clean])
    scores = toxicity.score_toxicity(test_df, model).select("text", "score").collect()
    assert len(scores) == len(toxic + clean)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (text in toxic) for text, score in scores
    )
    restored_df = toxicity.deobfuscate_texts(
        make_df(spark, "documents", [(1, "1D10T")]), model.characters
    )
    assert restored_df.first().restored == "idiot"


def test_accuracy_and_recall_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    df = (
        toxicity.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.predicted, row.toxic) for row in df.collect()]
    assert sum(predicted == label for predicted, label in outcomes) >= 0.95 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > 2 * outcomes.count((0, 1))


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity_model(
        make_df(spark, "documents", []), make_df(spark, "labels", [])
    )
    scored_df = toxicity.score_toxicity(
        make_df(spark, "documents", [(1, "1d10t")]), model
    )
    assert scored_df.first().score == pytest.approx(1 - np.exp(-0.5))
    assert toxicity.score_toxicity(make_df(spark, "documents", []), model).isEmpty()
