import re
import textwrap
from collections import Counter

import pytest

from jobloom.llm.jobs import line_quality, read_table
from jobloom.llm.quality import clean_lines
from jobloom.llm.words import WORD
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    prose,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na <&>",
        prose(1, 90_000),
    ]
    rows = collect_by_doc_id(clean_lines(documents(spark, texts)))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(brute_force, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert {row["a.b"] for row in rows} == {row["lines"] for row in rows} == {"mine"}


def test_each_rule_removes_only_matching_lines(spark):
    rule_by_line = {
        "Home | Products | About us | Contact": "navigation",
        "Start > Shoes > Running": "navigation",
        "« Previous page": "navigation",
        "This site uses cookies to work.": "boilerplate",
        "© 2020 Some Shop.": "boilerplate",
        "cheap shoes best price buy now": "punctuation",
        "BUY!! NOW!! REALLY!! CHEAP!!": "punctuation",
        'She asked: "Is it so?"\r': None,
        "これは文です。": None,
        "오늘의 추천 menu.": None,
        "A whole sentence comes first here. then": None,
        "": None,
        prose(3, 60).replace("\n", " ") + " A privacy policy came up.": None,
    }
    body = prose(2, 100)
    rows = collect_by_doc_id(
        clean_lines(documents(spark, [f"{line}\n{body}" for line in rule_by_line]))
    )
    for row, (line, rule) in zip(rows, rule_by_line.items(), strict=True):
        assert row["kept"]
        assert row["clean_text"] == (body if rule else f"{line}\n{body}")
        assert rule is None or row[f"n_{rule}_lines"] == 1


def test_keeps_hard_wrapped_prose_and_removes_keyword_lists(spark):
    sentences = " ".join(
        prose(seed, 10 + 3 * seed).replace(".", "").capitalize() + "."
        for seed in range(12)
    )
    wrapped = [
        eol.join(textwrap.wrap(sentences, width))
        for width, eol in ((60, "\n"), (72, "\r\n"), (100, "\n"))
    ]
    keywords = textwrap.fill(prose(20, 60).replace(".", "").lower(), 72)
    body = prose(2, 100)
    rows = collect_by_doc_id(
        clean_lines(documents(spark, [*wrapped, f"{keywords}\n{body}"]))
    )
    assert [(row["kept"], row["clean_text"]) for row in rows] == [
        (True, text) for text in (*wrapped, body)
    ]


@pytest.mark.parametrize("extra, kept", [(0, True), (1, False)])
def test_keeps_document_when_at_most_half_of_text_is_removed(spark, extra, kept):
    body = prose(4, 27)
    (row,) = collect_by_doc_id(
        clean_lines(documents(spark, [body + "\n" + "x" * (len(body) + extra)]))
    )
    assert (row["base_failed"], row["kept"], row["clean_text"]) == (False, kept, body)


def test_empty_table(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_filter_matches_quality_labels_without_shuffle(spark, sample_dir):
    result = line_quality(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result)
    labelled = result.filter("n_words >= 20").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.05
