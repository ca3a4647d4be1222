import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from jobloom.llm.jobs import katz_scores, read_table
from jobloom.llm.katz import KatzModel, good_turing
from jobloom.llm.sharded import HOP_BITS
from jobloom.llm.words import WORD
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

START = " start"
END = " end"
RESERVE = 1 / 16
SCALE = 1 << 16


def tokens(text):
    return [
        *re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.followers.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.kept = [
            dict(enumerate(value / SCALE for value in good_turing(table, 5)))
            for table in counts_of_counts
        ]
        self.totals = {
            context: word_counts.total() + RESERVE
            for context, word_counts in self.followers.items()
        }
        self.weight = cache(self.weight)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def weight(self, context):
        def get_remaining_mass(history):
            return 1 - math.fsum(
                self.probability(history, word)
                for word in self.followers.get(context, ())
            )

        return get_remaining_mass(context) / (
            get_remaining_mass(context[1:]) if context else 1
        )

    def probability(self, context, word):
        if count := self.followers.get(context, {}).get(word):
            return self.kept[len(context)].get(count, count) / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))


def test_good_turing_discounts_match_formula_and_reserve_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounted = [value / SCALE for value in good_turing(counts_of_counts, 5)]
    assert discounted[1] == pytest.approx((0.6 - 0.21) / 0.79, abs=1e-5)
    assert sum(
        counts_of_counts[c] * (c - discounted[c]) for c in range(1, 6)
    ) == pytest.approx(1000, abs=0.05)
    assert good_turing({1: 3}, 2) == [0, SCALE // 2, 3 * SCALE // 2]


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatz([prose(seed, 80, vocabulary=60) for seed in range(20)], 3)
    words = [*model.followers[()], "never seen"]
    for context in [*list(model.followers)[:200], ("never", "seen")]:
        assert math.fsum(
            model.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order, hop_bits", [(1, HOP_BITS), (4, HOP_BITS), (2, 2)])
def test_saved_model_scores_match_reference(
    spark, out_dir, monkeypatch, order, hop_bits
):
    monkeypatch.setattr("jobloom.llm.sharded.HOP_BITS", hop_bits)
    monkeypatch.setattr("jobloom.llm.katz.BLOCK_BYTES", 20_000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "the " * 70_000,
        *(prose(seed, 200, vocabulary=300) for seed in range(60)),
    ]
    KatzModel.train(documents(spark, train_texts), out_dir, order)
    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[-1],
        "the the the unheard the",
        prose(99, 20_000, vocabulary=400),
    ]
    ids = [-(2**63), *range(len(texts) - 2), None]
    rows = collect_by_doc_id(
        KatzModel(spark, out_dir).score(documents(spark, texts, ids))
    )
    reference = ReferenceKatz(train_texts, order)
    assert [row["doc_id"] for row in rows] == ids
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_sample_data_scores_match_reference(spark, sample_dir):
    texts = [
        row["text"]
        for row in collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    ]
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    reference = ReferenceKatz(
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out], 3
    )
    unigrams = reference.followers[()]
    total = unigrams.total()
    rows = collect_by_doc_id(katz_scores(spark, sample_dir))
    for row, text, is_held_out in zip(rows, texts, held_out_mask, strict=True):
        counts = [unigrams[token] for token in tokens(text)]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out,
            len(counts),
            total,
        )
        assert row["n_known"] == sum(map(bool, counts))
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / (total + len(unigrams) + 1)) for c in counts)
        )
        assert row["score"] == pytest.approx(reference.score(text), rel=1e-9)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_empty_tables(spark, out_dir):
    model = KatzModel.train(documents(spark, []), out_dir, order=2)
    assert [tuple(row) for row in model.score(documents(spark, ["a b"])).collect()] == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).collect() == []
