"""Tests comparing column expressions with plain Python. The malformed HTML and JSON inputs are synthetic."""

import hashlib
import json
import uuid
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.functions import json_values, markup, text, times
from jobloom.functions.ids import is_placeholder, stable_id
from jobloom.operators.parsing import with_parsed_json
from jobloom.sources.outputs import create_small_dataframe
from tests.compare import collect_sorted_rows


def make_text_dataframe(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), "place int, text string")


def evaluate(spark, column_fn, texts):
    return [
        value
        for _, value in collect_sorted_rows(
            make_text_dataframe(spark, texts).select("place", column_fn(F.col("text")))
        )
    ]


def assert_cases(spark, column_fn, cases: dict):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_cleaning_trims_only_unicode_whitespace(spark):
    padded = "\N{IDEOGRAPHIC SPACE}\t a b\N{NO-BREAK SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_cases(
        spark,
        text.cleaned,
        {
            padded: "a b",
            text.WHITE_SPACE: None,
            "": None,
            None: None,
            zero_width: zero_width,
        },
    )


def test_tokenizes_into_lowercase_alphanumeric_terms(spark):
    cases = {
        "Node.JS_20 서버/앱": ["node", "js", "20", "서버", "앱"],
        "İŞ": ["İŞ".lower()],
        "--": [],
        None: [],
    }
    assert_cases(spark, text.terms, cases)


def test_stable_id_formats_md5_as_uuid(spark):
    expected = str(uuid.UUID(hashlib.md5("rel::공고::b".encode()).hexdigest()))
    assert_cases(
        spark, lambda key: stable_id("rel", key, F.lit("b")), {"공고": expected}
    )


def test_detects_placeholder_ids(spark):
    placeholder_cases = dict.fromkeys(
        [None, "", "abc", "job_0-1", "UUID-1", "xxx-x"], True
    )
    assert_cases(
        spark,
        lambda value: is_placeholder(value, "job"),
        placeholder_cases | dict.fromkeys(["a-b", " job_-", "uuid-1"], False),
    )


def test_parses_iso_timestamps(spark):
    valid = [
        "2026-03-08T02:30",
        "2026-03-08 02:30:01.123456789Z",
        "2024-02-29T23:59+23:59",
        "1500-01-01T00:00:00-00:30",
    ]
    invalid = [
        "2026-03-08",
        "2026-3-8T02:30",
        "2026-02-29T00:00",
        "2026-03-08T23:59:60",
        "0000-01-01T00:00",
        "",
        None,
    ]

    def parse_as_utc(iso_string):
        parsed = datetime.fromisoformat(iso_string)
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

    expected = {
        iso_string: parse_as_utc(iso_string) for iso_string in valid
    } | dict.fromkeys(invalid)
    assert_cases(spark, times.iso_instant, expected)
    assert_cases(
        spark, lambda col: times.timestamp_to_ntz(times.iso_instant(col)), expected
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    cases = {
        "2026-01-01T10:00:29.999": datetime(2026, 1, 1, 10),
        "2026-01-01T10:00:30": datetime(2026, 1, 1, 10, 0, 30),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 30),
    }
    assert_cases(
        spark, lambda col: times.window_start(times.iso_instant(col), 30), cases
    )


def test_parses_durations_to_seconds():
    assert [
        times.parse_duration_seconds(duration)
        for duration in ("60s", "2m", "1 hour", "3 days")
    ] == [60, 120, 3600, 259200]
    with pytest.raises(ValueError, match="not a duration"):
        times.parse_duration_seconds("5ms")


def _is_parseable(candidate: str) -> bool:
    try:
        json.loads(candidate, parse_constant=int)
    except ValueError:
        return False
    return True


_JSON_PIECES = [*"{}[],:'10-.e \n", '"', '"a"', "null", "NaN", '{"a":1}']


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_json_validity_matches_python_parser(spark, random):
    candidates = [
        "".join(random.choices(_JSON_PIECES, k=random.randint(0, 5)))
        for _ in range(2000)
    ]
    parsed_df = with_parsed_json(
        make_text_dataframe(spark, candidates), "value", F.col("text")
    )
    validity_by_text = dict(
        collect_sorted_rows(parsed_df.select("text", F.col("value").isNotNull()))
    )
    assert validity_by_text == {
        candidate: _is_parseable(candidate) for candidate in candidates
    }


def test_duplicate_json_keys_keep_last_value(spark):
    parsed_df = with_parsed_json(
        make_text_dataframe(spark, ['{"a": "first", "a": "last", "A": "other"}']),
        "value",
        F.col("text"),
    )
    assert collect_sorted_rows(
        parsed_df.select(json_values.get_string(F.col("value"), "a"))
    ) == [("last",)]


def test_extracts_visible_text(spark):
    cases = {
        "<head><title>no</title></head><BODY class='a>b'>one<br>two</Body>no": "one two",
        "a<nav>x<nav>y</nav>z</nav>b<HEADER><footer>x</footer>y</header>c<navigation>d": "a b c d",
        "a<!-- <nav> -->b<script>'</body><!--'</script>c<style>p>a{}</style>d": "a b c d",
        "&lt;nav&gt; 1 < 2 &amp;amp;&nbsp;\N{IDEOGRAPHIC SPACE}&#9733;": "<nav> 1 < 2 &amp; ★",
        "a</footer>b<script>never closed": "a b",
        "<p " + "x='>' " * 50_000 + ">long tag": "long tag",
        "<body> </body>": "",
    }
    assert_cases(spark, markup.visible_text, cases)


def test_extracts_link_targets(spark):
    html = """
        <A\nHREF = 'one'><a data-href="no" title="href=no >" href=two><abbr href="no"><a name="no"><a href="">
        <!-- <a href="no"> --><script>'<a href="no">'</script><img alt='<a href="no">'><a href="three" href="no">
    """
    assert_cases(spark, markup.link_targets, {html: ["one", "two", "", "three"]})


def test_extract_links_decodes_only_complete_html_entities(spark):
    cases = {
        "<a href='?a&amp;region=1&region=2&copy=3&#x41;&#66'>": [
            "http://a/?a&region=1&region=2&copy=3AB"
        ]
    }
    assert_cases(
        spark, lambda html: markup.extract_links(html, F.lit("http://a/")), cases
    )


@pytest.mark.parametrize(
    "target, expected",
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#", "http://a/b/c/d;p?q#"),
        ("", "http://a/b/c/d;p?q"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("g/../h//i/.", "http://a/b/c/h//i/"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("HTTP://X/./채용", "HTTP://X/채용"),
    ],
)
def test_resolve_url_follows_rfc_3986(target, expected):
    assert markup.resolve_url("http://a/b/c/d;p?q", target) == expected
