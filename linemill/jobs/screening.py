"""Jobs that apply saved Bloom filters to a comment dump."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.layouts.forum import parse_comment_records
from linemill.operators.aggregates import count_by_key
from linemill.operators.bloom import add_bloom_flag, load_bloom
from linemill.operators.joins import attach_counts
from linemill.operators.lookup import NO_HOT_KEYS, HotKeys, lookup_join, store
from linemill.sources.sinks import write_lines
from linemill.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FilterAudit:
    """Counts of the users and records that a Bloom filter would incorrectly prune.

    ``users`` holds each user's record count ``n`` and ``passes`` flag.
    """

    users: DataFrame
    users_lost: int
    records_lost: int

    @property
    def is_stale(self) -> bool:
        """Whether the filter must be rebuilt before use."""
        return self.users_lost > 0


def filter_comments(lines: DataFrame, filter_path: str, output: str) -> DataFrame:
    """Write the records whose user passes a saved Bloom filter as text files.

    Returns the filter result for every record as ``line_id, user_id, passes``. The dump is parsed
    once and each user is probed once; no raw text is copied to scratch space.
    """
    bloom = load_bloom(lines.sparkSession, filter_path)
    records = materialize(parse_comment_records(lines).select("line_id", "user_id"))
    flagged_users = store(
        add_bloom_flag(
            count_by_key(records, "user_id"), "user_id", bloom, hot=NO_HOT_KEYS
        )
    )
    hot_keys = HotKeys(flagged_users.rows.select("user_id", "n"))
    flagged_records = lookup_join(
        records, flagged_users, "user_id", hot=hot_keys
    ).select(*records.columns, "passes")
    passed_line_ids = store(flagged_records.filter("passes").select("line_id"))
    write_lines(
        lookup_join(lines, passed_line_ids, "line_id", "left_semi", NO_HOT_KEYS), output
    )
    return flagged_records


def audit_filter(lines: DataFrame, users: DataFrame, filter_path: str) -> FilterAudit:
    """Check a saved Bloom filter against the distinct ``users`` it should currently contain."""
    user_counts = attach_counts(
        users, count_by_key(parse_comment_records(lines), "user_id"), "user_id"
    )
    bloom = load_bloom(lines.sparkSession, filter_path)
    is_rejected = ~F.col("passes")
    flagged_users = store(
        add_bloom_flag(user_counts, "user_id", bloom, hot=NO_HOT_KEYS),
        users_lost=F.count_if(is_rejected),
        records_lost=F.coalesce(F.sum(F.when(is_rejected, F.col("n"))), F.lit(0)),
    )
    audit = FilterAudit(flagged_users.rows, **flagged_users.totals)
    if audit.is_stale:
        log.warning(
            "the filter at %s is stale: it would lose %d users and %d records",
            filter_path,
            audit.users_lost,
            audit.records_lost,
        )
    return audit
