"""Parsers for forum comment and account XML dumps. IDs are raw strings: 7, 007 and "" all differ."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.attributes import has_attributes
from linemill.functions.casts import cast_int
from linemill.functions.evaluation import prevent_inlining
from linemill.functions.times import cast_timestamp
from linemill.operators.aggregates import latest_record
from linemill.operators.records import project_attributes

# A comment record has both record attributes and neither of the XML prolog attributes.
RECORD_ATTRIBUTES = {"user_id": "UserId", "creation_date": "CreationDate"}
PROLOG_ATTRIBUTES = {"xml_encoding": "encoding", "xml_version": "version"}

# Optional columns that a job can request, mapped to their source XML attributes.
_COMMENT_EXTRA_ATTRIBUTES = {
    "comment_id": "Id",
    "post_id": "PostId",
    "score": "Score",
    "body": "Text",
}
_ACCOUNT_EXTRA_ATTRIBUTES = {
    "reputation": "Reputation",
    "location": "Location",
    "joined_at": "CreationDate",
}
_CASTS = {"score": cast_int, "reputation": cast_int, "joined_at": cast_timestamp}

# Attribute orders that cover nearly all lines. Other layouts are still parsed, on a slower path.
_COMMENT_LAYOUTS = [("Id", "PostId", "Score", "Text", "CreationDate", "UserId")]
_ACCOUNT_LAYOUTS = [
    ("Id", "Reputation", "CreationDate", "DisplayName", *optional)
    for optional in (["Location", "AboutMe"], ["Location"], ["AboutMe"], [])
]

MIN_REPUTATION = 1000


def parse_comment_fields(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``user_id``, ``created_at`` and ``extra_cols`` to every line, including non-records.

    Supported extra columns are ``comment_id``, ``post_id``, ``score`` and ``body``.
    """
    attributes = (
        RECORD_ATTRIBUTES
        | PROLOG_ATTRIBUTES
        | {name: _COMMENT_EXTRA_ATTRIBUTES[name] for name in extra_cols}
    )
    fields = _cast_fields(
        project_attributes(lines, attributes, usual_layouts=_COMMENT_LAYOUTS),
        extra_cols,
    )
    return fields.withColumn("created_at", cast_timestamp(F.col("creation_date")))


def rejection_reason() -> Column:
    """Return the first failed check for a :func:`parse_comment_fields` row, or null if valid."""
    missing_date = F.col("creation_date").isNull()
    missing_user = F.col("user_id").isNull()
    return (
        F.when(
            missing_date & missing_user & ~has_attributes(F.col("line")),
            "no_attributes",
        )
        .when(_is_prolog(), "prolog")
        .when(missing_date, "no_date")
        .when(missing_user, "no_user")
        .when(F.col("created_at").isNull(), "bad_time")
    )


def parse_comment_records(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter :func:`parse_comment_fields` to records. Invalid dates give a null ``created_at``."""
    fields = parse_comment_fields(lines, *extra_cols)
    records = fields.dropna(subset=list(RECORD_ATTRIBUTES)).filter(~_is_prolog())
    return records.drop("creation_date", *PROLOG_ATTRIBUTES)


def parse_comments_for_users(lines: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Return the comment records for a small set of users, prefiltering lines before parsing."""
    user_filters = (
        F.col("line").contains(f'UserId="{user_id}"') for user_id in user_ids
    )
    candidates = lines.filter(reduce(operator.or_, user_filters, F.lit(False)))
    return parse_comment_records(candidates).filter(
        F.col("user_id").isin(list(user_ids))
    )


def parse_timestamped_comments(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows of :func:`parse_comment_records` that have a valid timestamp."""
    records = parse_comment_records(lines, *extra_cols)
    parsed = records.withColumn("created_at", prevent_inlining(F.col("created_at")))
    return parsed.dropna(subset=["created_at"])


def parse_account_records(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse account lines that have an Id, exposed as ``user_id``, without deduplicating.

    Supported extra columns are ``reputation``, ``location`` and ``joined_at``.
    """
    attributes = {"user_id": "Id"} | {
        name: _ACCOUNT_EXTRA_ATTRIBUTES[name] for name in extra_cols
    }
    fields = project_attributes(lines, attributes, usual_layouts=_ACCOUNT_LAYOUTS)
    return _cast_fields(fields, extra_cols).dropna(subset=["user_id"])


def get_latest_accounts(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest record for each account. Nulls are not filled from older records."""
    latest = (
        parse_account_records(lines, *extra_cols)
        .groupBy("user_id")
        .agg(latest_record(*extra_cols).alias("newest"))
    )
    return latest.select("user_id", *(f"newest.{name}" for name in extra_cols))


def parse_reputable_accounts(lines: DataFrame) -> DataFrame:
    """Return the account records whose ``reputation`` is at least ``MIN_REPUTATION``."""
    return parse_account_records(lines, "reputation").filter(
        F.col("reputation") >= MIN_REPUTATION
    )


def get_reputable_users(lines: DataFrame) -> DataFrame:
    """Return each ``user_id`` that ever met ``MIN_REPUTATION``, with its maximum ``reputation``."""
    return (
        parse_reputable_accounts(lines)
        .groupBy("user_id")
        .agg(F.max("reputation").alias("reputation"))
    )


def _is_prolog() -> Column:
    return F.coalesce(*PROLOG_ATTRIBUTES).isNotNull()


def _cast_fields(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: _CASTS[name](F.col(name)) for name in columns if name in _CASTS}
    )
