"""Tests for the crawl jobs, using Python's HTML parser as the reference. Pages and model responses are synthetic."""

from html.parser import HTMLParser
from urllib.parse import urljoin, urlparse

import pytest

from jobloom.errors import InputError
from jobloom.plans.crawl.openings import scraped_posting_store
from jobloom.plans.crawl.pages import (
    OPENING_WORDS,
    career_link_harvest,
    career_page_text,
)
from jobloom.sources.stored import StoredTable
from tests.compare import collect_sorted_rows
from tests.tables import at, numbered, read_lines, read_rows, read_summary


class PageParser(HTMLParser):
    HIDDEN = ("head", "script", "style", "nav", "footer", "header")

    def __init__(self, html: str):
        super().__init__()
        self.targets, self.pieces, self.depth = [], [], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.depth += tag in self.HIDDEN
        self.targets += [
            value.strip() for name, value in attrs if (tag, name) == ("a", "href")
        ]

    def handle_endtag(self, tag):
        self.depth -= tag in self.HIDDEN

    def handle_data(self, data):
        if not self.depth:
            self.pieces += data.split()


def make_career_page(
    kind: str, url: str, fetched_offset: int = 0, company: int = 1, **fields
) -> dict:
    fetch_metadata = {"page_kind": kind, "url": url, "fetched_at": at(fetched_offset)}
    return (
        {"company_id": company, "company_name": f"c{company}"} | fetch_metadata | fields
    )


@pytest.fixture
def pages(sample_dir):
    many_links_html = "".join(
        f"<a href=' ../JOBS/{i % 40}?a=1&amp;b=2\n'>" for i in range(90)
    )
    edge_cases = [
        make_career_page("listing", "https://a.example/x/y/list", html=many_links_html),
        make_career_page(
            "listing",
            "https://a.example/jobs",
            html="<a href='/jobs'><a href='//b.example/jobs'>",
        ),
        make_career_page("listing", "https://a.example/jobs"),
        make_career_page("detail", "long", html="<p>😀 &lt;b&gt;</p>" * 3000),
        make_career_page("detail", "empty", html="<body><nav>menu</nav>&nbsp;</body>"),
    ]
    return numbered("page_id", read_rows(sample_dir, "career_pages") + edge_cases)


def filter_fetched_pages(pages, kind):
    return [
        row for row in pages if row["page_kind"] == kind and row.get("html") is not None
    ]


def test_extracts_posting_links_from_listing_pages(spark, make_data, pages, out_dir):
    expected, page_ids_without_links = [], []
    for row in filter_fetched_pages(pages, "listing"):
        links = [
            link
            for link in dict.fromkeys(
                urljoin(row["url"], href) for href in PageParser(row["html"]).targets
            )
            if link.startswith("http")
            and urlparse(row["url"]).netloc in link
            and link != row["url"]
            if any(keyword in link.lower() for keyword in OPENING_WORDS)
        ]
        expected += [
            (row["page_id"], row["company_id"], position, link)
            for position, link in enumerate(links[:30], 1)
        ]
        page_ids_without_links += [] if links else [row["page_id"]]
    assert (
        collect_sorted_rows(
            career_link_harvest(spark, make_data(career_pages=pages), out_dir)
        )
        == expected
    )
    assert [
        row["page_id"]
        for row in read_lines(f"{out_dir}/reports/listings_without_links")
    ] == page_ids_without_links


def test_extracts_visible_text_from_detail_pages(spark, make_data, pages):
    page_texts = [
        (row, " ".join(PageParser(row["html"]).pieces))
        for row in filter_fetched_pages(pages, "detail")
    ]
    expected = [
        (row["page_id"], row["url"], len(text), text[:6000])
        for row, text in page_texts
        if text
    ]
    assert (
        collect_sorted_rows(career_page_text(spark, make_data(career_pages=pages)))
        == expected
    )


def test_incremental_crawl_inserts_only_new_postings(spark, make_data, out_dir):
    first_crawl = [
        make_career_page("listing", "old list"),
        make_career_page("detail", "one", model_reply='{"job_title": "first"}'),
    ]
    second_crawl = [
        make_career_page("listing", "new list", 9),
        make_career_page("detail", "one", 9, model_reply='{"job_title": "changed"}'),
        make_career_page("detail", "two", 9, model_reply='{"job_title": "second"}'),
        make_career_page("detail", "three", 9, model_reply="no idea"),
        make_career_page(
            "detail",
            "other",
            9,
            company=2,
            model_reply='{"job_title": "not asked for"}',
        ),
    ]
    scraped_posting_store(
        spark, make_data(career_pages=numbered("page_id", first_crawl)), out_dir
    )
    second_crawl_dir = make_data(career_pages=numbered("page_id", second_crawl))
    for saved_count in (1, 0):
        stored_df = scraped_posting_store(
            spark, second_crawl_dir, out_dir, company_ids=[1]
        )
        assert collect_sorted_rows(stored_df, "company_url", "job_title") == [
            ("one", "first"),
            ("two", "second"),
        ]
        assert read_summary(out_dir, "scraped_posting_store") == {
            "saved": saved_count,
            "duplicates": 2 - saved_count,
            "unparsed": 1,
        }
    assert sorted(
        row["job_title"] for row in read_lines(f"{out_dir}/scraped_backup")
    ) == ["first", "second"]
    assert collect_sorted_rows(StoredTable(spark, out_dir, "companies").read()) == [
        ("c1", 1, "new list")
    ]
    with pytest.raises(InputError, match=r"Unknown company ids: \[7\]"):
        scraped_posting_store(spark, second_crawl_dir, out_dir, company_ids=[1, 7])
