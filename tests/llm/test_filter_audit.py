"""The filter audit against a version that applies every order to every document. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from marquee.llm.filter_audit import count_texts, filter_effects


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))]


def test_counts_match_patterns():
    rng = random.Random(0)
    for _ in range(60):
        texts = ["".join(rng.choice("ab  \n\tÉ漢A#|😀x") for _ in range(rng.choice([0, 1, 5, 50, 500]))) for _ in range(rng.randint(1, 8))]
        texts.append("q" * rng.choice([63, 64, 65]) + " " + "q" * 65 + "r " + "q" * 65 + " " + "q" * 64)
        data = [text.encode() for text in texts]
        found = count_texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(one) for one in data]))
        assert found.tolist() == [_counts(text) for text in texts]


def test_every_order_matches_brute_force(spark):
    rng = random.Random(1)
    pieces = [" ".join(f"w{i}" for i in range(120)), "same " * 150, "SHOUT " * 20, "a | b", "", "short one", " ".join(f"v{i}" for i in range(130)) + " $"]
    docs = [(i, rng.choice(pieces), rng.choice(["en", "de", None, ""]), "s") for i in range(80)]
    docs += [(81, None, "fr", "s"), (5, docs[5][1], docs[5][2], "s"), (None, pieces[0], "en", None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = filter_effects(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, n string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()

    rank = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", (True, 0)), rank(doc_id))
    expected = defaultdict(lambda: [0] * 6)
    parts = {lang or "" for _, _, lang, _ in docs}
    for doc_id, text, lang, _ in docs:
        words, distinct, capitals, chars, symbols = _counts(text or "")
        fails = {
            letter for letter, failed in
            zip("ABCDE", [words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * chars, symbols > 0, rank(doc_id) > first[text or ""]]) if failed
        }
        good = any(i == doc_id is not None and quality == 1 for i, quality, _ in labels)
        toxic = any(i == doc_id is not None and label == 1 for i, _, label in labels)
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                gone, here = bool(fails & set(order[:step - 1])), letter in fails
                row = expected[lang or "", order, step]
                removed = here and not gone
                for i, value in enumerate([not gone and not here, removed, here and gone, fails == {letter}, removed and good, removed and toxic]):
                    row[i] += value
    assert len(found) == 600 * len(parts) == len(expected)
    shapley = defaultdict(int)
    for (part, order, step), row in expected.items():
        shapley[part, order[step - 1]] += row[1]
    for row in found:
        assert list(row[3:9]) == expected[row.part, row.filter_order, row.step]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_no_documents_have_no_effects(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_effects(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
