"""Column helpers for operators that process one full text per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def or_empty(name: str) -> Column:
    """Return column ``name`` with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that downstream filters reuse its value instead of recomputing it.
    """
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in field_names),
        expanded
    )
