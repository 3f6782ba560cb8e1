"""Chances computed by passing messages, against sums over all labellings."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from marquee.llm.line_quality import N_FEATURES, Chains, LineModel
from marquee.llm.personal_data import BESIDE, LABELS, NONE, SAME, Field, Tokens, pattern_labels


def test_line_chances_match_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 6, 2, 6])
    evidence = rng.normal(0, 2, lengths.sum())
    model = LineModel(np.zeros(N_FEATURES), rng.normal(0, 1, (2, 2)))
    good, pairs = Chains(lengths).marginals(model, evidence)
    expected, neighbours, start = [], np.zeros((2, 2)), 0
    for length in lengths:
        lines = evidence[start:start + length]
        start += length
        chance, together, total = np.zeros(length), np.zeros((2, 2)), 0.0
        for labels in product((0, 1), repeat=int(length)):
            weight = np.exp(sum(lines[i] * label for i, label in enumerate(labels)) + sum(model.pairs[p] for p in zip(labels, labels[1:])))
            total += weight
            chance += weight * np.array(labels)
            for pair in zip(labels, labels[1:]):
                together[pair] += weight
        expected.extend(chance / total)
        neighbours += together / total
    assert good == pytest.approx(expected, abs=1e-9)
    assert pairs == pytest.approx(neighbours, abs=1e-9)


def field() -> Field:
    rng = np.random.default_rng(2)
    chances = rng.dirichlet(np.ones(LABELS), 6)
    return Field({f"shape{i}": np.log(row) for i, row in enumerate(chances)}, rng.normal(0, 0.7, (2, LABELS, LABELS)))


def test_token_chances_match_all_labellings():
    # Links without a circle: passed messages then give the exact chances.
    model, shapes = field(), [f"shape{i}" for i in range(6)]
    links = np.array([(0, 1, BESIDE), (1, 2, BESIDE), (1, 4, SAME), (3, 4, BESIDE)])
    weights = np.zeros((6, LABELS))
    for labels in product(range(LABELS), repeat=6):
        score = sum(model.shapes[shape][label] for shape, label in zip(shapes, labels))
        weight = np.exp(score + sum(model.pairs[kind, labels[a], labels[b]] for a, b, kind in links))
        weights[range(6), labels] += weight
    found = model.marginals(shapes, links, np.zeros(6, int), rounds=200)
    assert found == pytest.approx(weights / weights.sum(1, keepdims=True), abs=5e-3)


def test_a_documents_chances_do_not_depend_on_its_neighbours():
    model = field()
    # The first document settles soon; the second is a circle of links that takes longer.
    first, second = np.array([(0, 1, BESIDE)]), np.array([(0, 1, BESIDE), (1, 2, SAME), (0, 2, SAME), (2, 3, BESIDE)])
    shapes = ["shape0", "shape1"], ["shape2", "shape3", "shape4", "shape5"]
    alone = [model.marginals(s, links, np.zeros(len(s), int)) for s, links in zip(shapes, (first, second))]
    together = model.marginals(shapes[0] + shapes[1], np.vstack([first, second + (2, 2, 0)]), np.array([0, 0, 1, 1, 1, 1]))
    assert together == pytest.approx(np.vstack(alone), abs=1e-12)


def test_tokens_meet_every_finding_that_overlaps_them():
    # Made-up places: a long finding, many short ones inside it, and a token after the short ones.
    spans = [(0, 3, 100), *((i, 1, i + 1) for i in range(1, 60)), (90, 2, 95)]
    tokens = Tokens([(70, 75), (92, 99), (100, 110), (120, 121)], [""] * 4, [])
    assert pattern_labels(tokens, spans) == [3, 3, NONE, NONE]
    spans = [(0, 0, 50), *((i, 1, i + 1) for i in range(1, 40)), (45, 2, 70)]
    assert pattern_labels(Tokens([(40, 44), (50, 60)], [""] * 2, []), spans) == [0, 2]
    spans = [(0, 3, 41), *((i, 1, i + 1) for i in range(1, 20)), (44, 2, 70)]
    assert pattern_labels(Tokens([(40, 41), (41, 46)], [""] * 2, []), spans) == [3, 2]
