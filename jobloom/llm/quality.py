"""Line-level quality filtering: classify each line, drop failing lines, then reject documents that lost too much text.

All processing is row-local, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.arrays import let
from jobloom.llm.batches import chunk_by_bytes, lengths_to_offsets
from jobloom.llm.columns import or_empty, with_struct_fields
from jobloom.llm.words import WORD, Words, split_words, word_count

REPEAT_WINDOW = 8
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Menu and button labels matched against whole lines, in English, German, French and Spanish.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "learn more",
    "share",
    "about us",
    "contact us",
    "startseite",
    "anmelden",
    "weiterlesen",
    "accueil",
    "se connecter",
    "lire la suite",
    "inicio",
    "iniciar sesión",
    "leer más",
)
# Phrases from cookie banners, legal footers and subscription prompts, in the same languages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
)

_SYMBOLS = r"[#*$%&|<>]+"
_NOISE = r"[!?#*$%&<>^~=]{2,}"
_SEPARATOR = r"[|·•►]|\s[/>›]\s"
_UP_TO_LAST_SENTENCE_END = (
    r"""(?s)^.*(?:[.!?…]["')\]”’»]{0,3}(?!\S)|[。！？]|:\s*+\z)"""
)
# A hard-wrapped sentence: lines of typical wrap width, each continued in lowercase, up to the end of the sentence.
_WRAPPED_SENTENCE = r"\A(?:[^\n]{49,99}[\p{L}\d,;-]\r?\n(?=\p{Ll}))+?[^\n]{0,100}?[.!?…][\p{Pe}\p{Pf}\"']{0,3}(?!\S)"
_WRAPPED_LINES = 8
_MENU_ENTRY = (
    rf"(?iu)^[\s\p{{P}}\p{{S}}]*+(?:{'|'.join(NAVIGATION_LINES)})[\s\p{{P}}\p{{S}}]*+$"
)
_BOILERPLATE = (
    "|".join(BOILERPLATE_PHRASES) + r"|^\s*+(?:©|copyright (?:©|\(c\)|\d{4}))"
)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``clean_lines``. The ``*_share`` fields are percentages."""

    min_words: int = 20
    max_repeat_share: int = 30
    max_lost_share: int = 50
    max_noise_share: int = 25
    max_words_per_menu_entry: int = 4
    max_boilerplate_chars: int = 240


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def has_short_entries(n_separators: Column) -> Column:
        return (n_separators >= 2) & (
            word_count(line) - n_separators
            <= rules.max_words_per_menu_entry * (n_separators + 1)
        )

    return let(F.regexp_count(line, F.lit(_SEPARATOR)), has_short_entries) | line.rlike(
        _MENU_ENTRY
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    return (F.length(line) <= rules.max_boilerplate_chars) & F.lower(line).rlike(
        _BOILERPLATE
    )


def _is_badly_punctuated(
    line: Column, lookahead: Column, rules: QualityRules
) -> Column:
    def is_noisy(n_runs: Column) -> Column:
        return (n_runs > 1) & (
            100 * n_runs.cast("long") > rules.max_noise_share * word_count(line)
        )

    sentence_chars = F.length(F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
    is_incomplete = (sentence_chars < F.length(F.trim(line)) / 2) & ~lookahead.rlike(
        _WRAPPED_SENTENCE
    )
    return is_incomplete | let(F.regexp_count(line, F.lit(_NOISE)), is_noisy)


def _classify_lines(lines: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column, i: Column) -> Column:
        lookahead = F.concat_ws(
            "\n", *(F.get(lines, i + offset) for offset in range(_WRAPPED_LINES))
        )
        failed_rule = (
            F.when(~line.rlike(WORD), None)
            .when(_is_navigation(line, rules), "navigation")
            .when(_is_boilerplate(line, rules), "boilerplate")
            .when(_is_badly_punctuated(line, lookahead, rules), "punctuation")
        )
        return F.struct(line.alias("line"), failed_rule.alias("failed"))

    return F.transform(lines, classify_line)


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(
            (left.astype(np.int64) << 32) | right
        ).indices.to_numpy()

    doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    ngram_ids = encode_pairs(doc_indices, words.numbered()[0])
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngram_ids = encode_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    # An n-gram that crosses a document boundary has a unique sequence of document indices, so it never repeats.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _compute_word_stats(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
        words = split_words(chunk)
        word_stats = pc.utf8_length(words.strings).to_numpy(), _flag_repeated_words(
            words
        )
        doc_totals = [
            np.diff(lengths_to_offsets(values)[words.offsets]) for values in word_stats
        ]
        yield pa.StructArray.from_arrays(
            [words.counts, *doc_totals], ["n_words", "word_chars", "n_repeat_words"]
        )


def _build_quality_report(
    text: Column, word_stats: Column, lines: Column, rules: QualityRules
) -> Column:
    def count_chars(entries: Column) -> Column:
        return F.aggregate(
            entries,
            F.lit(0).cast("long"),
            lambda total, entry: total + F.length(F.trim(entry.line)),
        )

    def count_removed_lines(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda entry: entry.failed == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    lines_with_words = F.filter(lines.line, lambda line: line.rlike(WORD))
    removed_chars = count_chars(F.filter(lines, lambda entry: entry.failed.isNotNull()))
    is_repetitive = (
        100 * word_stats.n_repeat_words > rules.max_repeat_share * word_stats.n_words
    )
    base_failed = (word_stats.n_words < rules.min_words) | is_repetitive
    return F.struct(
        word_stats.n_words.alias("n_words"),
        word_stats.word_chars.alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, "")))
        .cast("long")
        .alias("n_symbols"),
        let(lines_with_words, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        word_stats.n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (100 * removed_chars <= rules.max_lost_share * count_chars(lines))
        ).alias("kept"),
        *map(count_removed_lines, LINE_RULES),
        removed_chars.alias("removed_chars"),
        F.array_join(
            F.filter(lines, lambda entry: entry.failed.isNull()).line, "\n"
        ).alias("clean_text"),
    )


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document.

    A line is removed by the first rule it fails and is counted in ``n_<rule>_lines``:

    * navigation: short entries between separators, or a single menu entry;
    * boilerplate: a short line containing a phrase from a cookie banner, legal footer or similar;
    * punctuation: less than half of the line is complete sentences, or it has too many runs such as ``!!`` or ``$$$``.
      A hard-wrapped sentence counts as complete if it continues in lowercase and ends within the next few lines.

    Blank lines are preserved. A document is rejected if ``removed_chars`` is too large a share of its characters, or
    if ``base_failed`` is true: the original text has too few words, or too many words in repeated 8-grams
    (``n_repeat_words``). ``word_chars``, ``n_symbols`` and ``n_dup_lines`` are also computed on the original text.

    Null text is treated as empty and rejected. Rows are evaluated independently, so duplicate rows are preserved. The
    new columns overwrite input columns with the same names; all other columns pass through.
    """
    full_text = or_empty(text)
    word_stats = F.arrow_udf(
        _compute_word_stats, "n_words long, word_chars long, n_repeat_words long"
    )(full_text)
    lines = let(
        F.split(full_text, "\n"), lambda raw_lines: _classify_lines(raw_lines, rules)
    )
    report_inputs = F.struct(word_stats.alias("words"), lines.alias("lines"))
    return with_struct_fields(
        docs,
        let(
            report_inputs,
            lambda x: _build_quality_report(full_text, x.words, x.lines, rules),
        ),
    )
