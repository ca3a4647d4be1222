"""Map feed postings and crawler records to the catalog schema."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.ids import stable_id
from jobloom.functions.json_values import get_path, get_string
from jobloom.functions.text import (
    bullet_list,
    cleaned,
    filled,
    first_non_empty,
    array_join_non_empty,
    concat_non_empty,
)
from jobloom.operators.parsing import with_pushdown_barrier
from jobloom.plans.catalog.columns import CRAWLER_SOURCE, FEED_SOURCE, TEXT_COLUMNS
from jobloom.sources.inputs import read_input

# Literals used in catalog text: the skills label, the salary unit (10,000 won) and the arrow between steps.
SKILLS_LABEL = "기술스택: "
SALARY_UNIT = "만원"
STEP_SEPARATOR = " → "
# Placeholder for null in the hash input of a generated id. Stored ids depend on this value.
NULL_IN_ID = "None"

# Maps each catalog column to its source keys in crawler records, in priority order.
CRAWLER_KEYS = {
    "title": ("job_title", "title"),
    "company": ("company_name", "company"),
    "location": ("region", "location"),
    "job_type": ("categories", "job_type"),
    "occupation": ("categories",),
    "career_type": ("employment_type", "experience", "career_type"),
    "education": ("education",),
    "salary": ("salary",),
    "description": ("job_description", "description"),
    "requirements": ("requirements", "required_skills"),
    "preferred": ("preferred",),
    "benefits": ("benefits",),
    "process": ("process",),
    "deadline": ("employment_deadline", "deadline"),
    "url": ("company_url", "url"),
}

# The equivalent mapping for the columns that identify a feed record.
_FEED_KEYS = {
    "id": ("job_id", "id"),
    "title": ("position.title", "position"),
    "company": ("company.name", "company"),
    "url": ("url",),
}

# JSON paths where hand-written feed records have plain text instead of a nested value.
_PLAIN_TEXT_KEYS = {
    "location": ("work_condition.location",),
    "job_type": ("position.job_category",),
    "occupation": ("position.job_category",),
    "career_type": ("position.career",),
    "education": ("position.education",),
    "salary": ("work_condition.salary",),
    "description": ("detail.main_tasks", "detail"),
    "requirements": ("detail.requirements",),
    "preferred": ("detail.preferred",),
    "benefits": ("detail.benefits",),
    "process": ("recruitment_process",),
    "deadline": ("dates",),
}

TITLE_PATHS = (*CRAWLER_KEYS["title"], *_FEED_KEYS["title"])
CRAWLER_PATHS = tuple(chain(*CRAWLER_KEYS.values()))
_TEXT_PATHS = (*CRAWLER_PATHS, *chain(*_FEED_KEYS.values(), *_PLAIN_TEXT_KEYS.values()))


def _salary_text(salary: Column) -> Column:
    def to_salary_units(won: Column) -> Column:
        return F.floor(won.cast("decimal(19, 0)") / 10_000).cast("string")

    salary_range = F.concat(
        to_salary_units(salary["min"]),
        F.lit("~"),
        to_salary_units(salary["max"]),
        F.lit(SALARY_UNIT),
    )
    has_range = (salary["min"] != 0) & (salary["max"] != 0)
    return F.when(
        has_range, cleaned(F.concat_ws(" ", salary["type"], salary_range))
    ).otherwise(filled(salary["type"]))


def _requirements_text(requirements: Column, skills: Column) -> Column:
    skills_line = F.when(
        F.size(skills) > 0,
        F.concat(F.lit(SKILLS_LABEL), array_join_non_empty(skills, ", ")),
    )
    return filled(F.concat_ws("\n\n", bullet_list(requirements), skills_line))


def _feed_id(source_id: Column, title: Column, company: Column) -> Column:
    key = F.concat(*(F.coalesce(part, F.lit(NULL_IN_ID)) for part in (title, company)))
    return F.coalesce(source_id, stable_id(FEED_SOURCE, key))


def _coalesce_texts(*paths: str) -> Column:
    return cleaned(F.coalesce(*(F.col("texts")[path] for path in paths)))


def with_text_fields(
    records: DataFrame, paths: Iterable[str] = _TEXT_PATHS
) -> DataFrame:
    """Add the ``texts`` struct required by the mappings below: the non-empty string at each path in ``record``."""
    strings = [
        get_string(F.col("record"), path).alias(path) for path in dict.fromkeys(paths)
    ]
    extracted = with_pushdown_barrier(records, texts=F.struct(*strings))
    names = extracted.schema["texts"].dataType.names
    return extracted.withColumn(
        "texts", F.struct(*(filled(F.col("texts")[name]).alias(name) for name in names))
    )


def feed_columns(posting: Column) -> dict[str, Column]:
    """Map a nested feed posting struct to catalog columns."""
    position = posting["position"]
    detail = posting["detail"]
    dates = posting["dates"]
    location = posting["work_condition"]["location"]
    category = position["job_category"]
    title = cleaned(position["title"])
    company = cleaned(posting["company"]["name"])
    job_type = cleaned(
        first_non_empty(category["mid"], category["large"], category["small"])
    )
    return {
        "id": _feed_id(cleaned(posting["job_id"]), title, company),
        "title": title,
        "company": company,
        "location": filled(
            concat_non_empty(" ", location["sido"], location["sigungu"])
        ),
        "job_type": job_type,
        "occupation": job_type,
        "career_type": cleaned(position["career"]["type"]),
        "education": cleaned(position["education"]["type"]),
        "salary": _salary_text(posting["work_condition"]["salary"]),
        "description": bullet_list(detail["main_tasks"]),
        "requirements": _requirements_text(detail["requirements"], posting["skills"]),
        "preferred": bullet_list(detail["preferred"]),
        "benefits": bullet_list(detail["benefits"]),
        "process": filled(
            array_join_non_empty(
                posting["recruitment_process"]["steps"]["name"], STEP_SEPARATOR
            )
        ),
        "deadline": cleaned(first_non_empty(dates["deadline"], dates["posted_at"])),
        "source": F.lit(FEED_SOURCE),
        "url": F.lit(None).cast("string"),
        "view_count": F.coalesce(posting["stats"]["view_count"], F.lit(0)),
    }


def feed_record_title() -> Column:
    """Return the title of a feed record, whose ``position`` may be nested or plain text."""
    return _coalesce_texts(*_FEED_KEYS["title"])


def feed_record_columns(nested: Column) -> dict[str, Column]:
    """Map a feed record to catalog columns, merging ``nested`` (from ``feed_columns``) with its plain-text fields."""
    key_columns = {name: _coalesce_texts(*paths) for name, paths in _FEED_KEYS.items()}
    text_columns = {
        name: filled(F.concat_ws("\n\n", _coalesce_texts(*paths), nested[name]))
        for name, paths in _PLAIN_TEXT_KEYS.items()
    }
    metadata = {
        "id": _feed_id(key_columns["id"], key_columns["title"], key_columns["company"]),
        "source": F.lit(FEED_SOURCE),
    }
    return key_columns | text_columns | metadata | {"view_count": nested["view_count"]}


def crawler_record_title() -> Column:
    """Return the title of a crawler record."""
    return _coalesce_texts(*CRAWLER_KEYS["title"])


def crawler_record_columns() -> dict[str, Column]:
    """Map a crawler record to catalog columns. The id is derived from the URL, falling back to title and company."""

    def get_raw_string(key: str) -> Column:
        value = get_path(F.col("record"), key)
        return F.when(value.isNull(), "").otherwise(
            F.coalesce(value.try_cast("string"), F.lit(NULL_IN_ID))
        )

    text_columns = {name: _coalesce_texts(*keys) for name, keys in CRAWLER_KEYS.items()}
    url = text_columns.pop("url")
    key = F.coalesce(
        url, F.concat(get_raw_string("job_title"), get_raw_string("company_name"))
    )
    metadata = {
        "source": F.lit(CRAWLER_SOURCE),
        "url": F.coalesce(url, F.lit("")),
        "view_count": F.lit(0),
    }
    return {"id": stable_id(CRAWLER_SOURCE, key)} | text_columns | metadata


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Convert a name-to-column mapping into a list of aliased columns for ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def normalize_feed(postings: DataFrame) -> DataFrame:
    """Return ``feed_seq`` and the catalog columns for every feed row, including rows without a title."""
    return postings.select("feed_seq", F.struct("*").alias("posting")).select(
        "feed_seq", *alias_columns(feed_columns(F.col("posting")))
    )


def posting_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feed into the catalog's text columns."""
    output_columns = [name for name in TEXT_COLUMNS if name != "occupation"]
    return normalize_feed(read_input(spark, data_dir, "postings")).select(
        "feed_seq", *output_columns
    )
