"""Text and link extraction for HTML pages.

Markup is scanned in the JVM with possessive regexes, which use linear time and constant stack space for any page
size. Python UDFs are used only to decode character entities and resolve URLs, which Spark has no built-ins for.
"""

import html.entities
import operator
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.arrays import let, prefix_scan
from jobloom.functions.text import WHITE_SPACE

# Page layout elements that contain no information about the job opening.
_BOILERPLATE_TAGS = ("nav", "footer", "header")

# Regex fragments for markup, matching from just after the opening "<".
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = "|".join(
    rf"{name}{_NAME_END}.*?(?:</{name}\s*+>|\z)" for name in ("script", "style")
)
_TAG = rf"(?:/?[a-z]{_ATTRIBUTES}|[!?][^>]*+)(?:>|\z)"
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+)"""
_ENTITY = re.compile(r"&(#)?[A-Za-z0-9]+[;=]?")

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def _split_at_tags(page: Column | str, tag_names: tuple[str, ...]) -> Column:
    """Split ``page`` at the given opening and closing tags into structs of each ``tag`` and the ``text`` after it.

    Other tags, comments, scripts and styles become spaces. No "<!" remains in the text, so it is a safe delimiter.
    """
    tag_pattern = rf"(/?(?:{'|'.join(tag_names)})){_NAME_END}{_ATTRIBUTES}>"
    delimited = F.regexp_replace(
        page, rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{tag_pattern}|{_TAG})", "<!$1>"
    )
    parts = F.split(
        F.concat(F.lit(">"), F.replace(delimited, F.lit("<!>"), F.lit(" "))), "<!"
    )

    def parse_section(part: Column) -> Column:
        tag = F.substring_index(part, ">", 1)
        text = F.substr(part, F.instr(part, ">") + 1)
        return F.struct(F.lower(tag).alias("tag"), text.alias("text"))

    return F.transform(parts, parse_section)


def _extract_body_text(sections: Column) -> Column:
    """Extract the body text (the whole page if there is no body), excluding boilerplate at any nesting depth."""

    def depth_delta(tag: Column) -> Column:
        return (
            F.when(tag.isin(*_BOILERPLATE_TAGS), 1)
            .when(tag.isin(*(f"/{name}" for name in _BOILERPLATE_TAGS)), -1)
            .otherwise(0)
        )

    def build_content_mask(depths: Column) -> Column:
        """Flag sections outside boilerplate. Comparing to the running minimum depth ignores unmatched closing tags."""
        return F.zip_with(
            depths,
            prefix_scan(depths, F.least),
            lambda depth, min_depth: depth == min_depth,
        )

    def find_tag(tags: Column, tag: str, default: Column) -> Column:
        return F.when(
            F.array_contains(tags, tag), F.array_position(tags, tag).cast("int")
        ).otherwise(default)

    tags, count = sections["tag"], F.size(sections)
    content_mask = let(
        prefix_scan(F.transform(tags, depth_delta), operator.add), build_content_mask
    )
    content = F.zip_with(
        sections["text"],
        content_mask,
        lambda text, is_content: F.when(is_content, text),
    )
    start = count + 1 - find_tag(F.reverse(tags), "body", count)
    stop = find_tag(tags, "/body", count + 1)
    return F.array_join(
        F.slice(content, start, F.greatest(stop - start, F.lit(0))), " "
    )


def _decode_entities(pages: pa.Array) -> pa.Array:
    tags, texts = pages.values.flatten()
    decoded = pa.array(
        [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
    )
    sections = pa.StructArray.from_arrays([tags, decoded], ["tag", "text"])
    return pa.ListArray.from_arrays(pages.offsets, sections, mask=pages.is_null())


def visible_text(page: Column | str) -> Column:
    """Extract the visible body text of ``page`` as a single line, excluding boilerplate."""
    decode_udf = F.arrow_udf(
        _decode_entities, "array<struct<tag: string, text: string>>"
    )
    body_text = let(
        decode_udf(_split_at_tags(page, ("body", *_BOILERPLATE_TAGS))),
        _extract_body_text,
    )
    whitespace_to_collapse = r"\p{IsWhite_Space}{2,}|[\p{IsWhite_Space}&&[^ ]]"
    return F.trim(F.regexp_replace(body_text, whitespace_to_collapse, " "))


def link_targets(page: Column | str) -> Column:
    """Extract the raw ``href`` of every ``a`` element, in document order."""
    anchor_pattern = rf"a{_NAME_END}({_ATTRIBUTES})>"
    markup_pattern = F.lit(
        rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{anchor_pattern}|{_TAG})"
    )
    other_attributes = rf"(?:[\s/]++|(?!href\s*+=)[^\s/=]++(?:{_ATTRIBUTE_VALUE})?+)*+"
    href_pattern = (
        rf"""(?is)\A{other_attributes}href\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)).*"""
    )
    anchors = F.array_remove(F.regexp_extract_all(page, markup_pattern, 1), "")
    anchors_with_href = F.filter(
        anchors, lambda attributes: attributes.rlike(href_pattern)
    )
    return F.transform(
        anchors_with_href,
        lambda attributes: F.regexp_replace(attributes, href_pattern, "$1$2$3"),
    )


def _remove_dot_segments(path: str) -> str:
    segments = path.split("/")
    resolved: list[str] = []
    for segment in segments:
        if segment == ".." and resolved and resolved != [""]:
            resolved.pop()
        elif segment not in (".", ".."):
            resolved.append(segment)
    return "/".join(resolved + [""] if segments[-1] in (".", "..") else resolved)


def resolve_url(base: str, target: str) -> str:
    """Resolve ``target`` per RFC 3986. Unlike ``urljoin``, this preserves case, empty segments and a bare ``#``."""
    scheme, authority, path, query, fragment = _URL_PARTS.fullmatch(target).groups("")
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS.fullmatch(
        base
    ).groups("")
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        path = (
            base_path[: base_path.rfind("/") + 1] or ("/" if base_authority else "")
        ) + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query + fragment


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute. Only complete names match, so the ``&reg`` in ``&region=1`` is left as is."""

    def decode(match: re.Match) -> str:
        return (
            html.unescape(match[0])
            if match[1]
            else html.entities.html5.get(match[0][1:], match[0])
        )

    return _ENTITY.sub(decode, value)


def _resolve_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
    links = [
        [
            resolve_url(base, _decode_attribute(target).strip(WHITE_SPACE))
            for target in page_targets or ()
        ]
        for base, page_targets in zip(bases.to_pylist(), targets.to_pylist())
    ]
    return pa.array(links, pa.list_(pa.string()))


def extract_links(page: Column | str, url: Column | str) -> Column:
    """Extract all links from ``page``, decoded, trimmed and resolved against the page's ``url``."""
    return F.arrow_udf(_resolve_urls, "array<string>")(url, link_targets(page))


def url_host(url: Column | str) -> Column:
    """Extract the host of a URL verbatim. ``parse_url`` would reject the unescaped characters found in crawled URLs."""
    return F.regexp_extract(
        url, r"\A(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )
