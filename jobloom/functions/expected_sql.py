"""DuckDB equivalents of the shared text, time and JSON expressions.

The ``expected_sql`` modules next to the jobs define each job's expected output in plain SQL. They are reference
implementations for the tests and are never run by the jobs themselves.
"""

_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

ISO_TIME = (
    r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
)
VIEW = "event_type = 'job_detail_view'"
BOOKMARK = "event_type = 'bookmark'"
APPLY = "event_type = 'apply_click'"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def trim_to_null(text: str) -> str:
    return f"nullif({trim_whitespace(text)}, '')"


def first_non_empty(*texts: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({text}, '')" for text in texts) + ")"


def concat_non_empty(*texts: str) -> str:
    return "concat_ws(' ', " + ", ".join(f"nullif({text}, '')" for text in texts) + ")"


def words(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{_SPACE}+'), lambda word: word <> '')"


def terms(text: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\pL\pN]+'), lambda run: lower(run))"


def stable_id(text: str) -> str:
    return f"md5({text})::UUID::VARCHAR"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double using its shortest decimal representation, matching Spark."""
    return f"round(({value})::DOUBLE::VARCHAR::DECIMAL(38, 18), {decimals})::DOUBLE"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def parse_timestamp(text: str) -> str:
    with_seconds = rf"regexp_replace({text}, '^(.{{16}})(Z|[+-].*|)$', '\1:00\2')"
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d{ISO_TIME}') AND {text} NOT LIKE '0000%' "
        rf"THEN timezone('UTC', try_cast({with_seconds} || if(regexp_matches({text}, '(Z|[+-]..:..)$'), '', 'Z') "
        "AS TIMESTAMPTZ)) END"
    )


def strict_json(text: str) -> str:
    """Null out invalid JSON. DuckDB accepts trailing commas, NaN and infinity, so check for those outside strings."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END"


def extract_reply_json(text: str) -> str:
    return strict_json(rf"regexp_extract({text}, '(?s)\{{.*\}}')")


def json_type(value: str, path: str) -> str:
    return f"json_type({value}, '$.{path}')"


def _extract_typed(value: str, path: str, json_types: str, sql_type: str) -> str:
    extracted = f"try_cast(json_extract_string({value}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN {json_type(value, path)} IN ({json_types}) THEN {extracted} END"


def string_at(value: str, path: str) -> str:
    return _extract_typed(value, path, "'VARCHAR'", "VARCHAR")


def boolean_at(value: str, path: str) -> str:
    return _extract_typed(value, path, "'BOOLEAN'", "BOOLEAN")


def int_at(value: str, path: str) -> str:
    return _extract_typed(value, path, "'BIGINT', 'UBIGINT'", "INTEGER")


def number_at(value: str, path: str) -> str:
    return _extract_typed(value, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def or_default(value: str, path: str, extract, default: str) -> str:
    return f"CASE WHEN {json_type(value, path)} IS NULL THEN {default} ELSE {extract(value, path)} END"


def extract_score(value: str, path: str) -> str:
    """Extract a model score, returning 0 if the key is absent and null if the value cannot be parsed."""
    text = string_at(value, path)
    from_text = rf"CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast({text} AS DOUBLE) END"
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {json_type(value, path)} IS NULL THEN 0 "
        f"ELSE coalesce({number_at(value, path)}, {from_text}) END"
    )


def is_valid_embedding(embedding: str) -> str:
    return (
        f"coalesce(len({embedding}) = 64 AND len(list_filter({embedding}, lambda x: isfinite(x))) = 64 "
        f"AND len(list_filter({embedding}, lambda x: x <> 0)) > 0, false)"
    )


def cosine(left: str, right: str) -> str:
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"
