"""Brute-force checks for queries with no SQL equivalent, such as Bloom filters and sketches."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest
import xxhash

from linemill.plans import activity, filters, quality, steps, tokens, warehouse
from linemill.plans.common_sql import ACCOUNTS, CHAMPIONS, COMMENTS, PLAYERS, TOKENS
from tests.support import collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty", "huge"])


@pytest.fixture
def exact(data_dir):
    """Return a SQL runner over the parsed-line CTEs. Single-column rows are returned as scalars."""

    def run_query(select_sql):
        ctes = ",".join([COMMENTS, ACCOUNTS, PLAYERS, CHAMPIONS, TOKENS])
        rows = collect_sorted_rows(run_sql(data_dir, f"WITH {ctes} {select_sql}"))
        return [row[0] if len(row) == 1 else row for row in rows]

    return run_query


class ReferenceBloomFilter:
    """Reference Bloom filter backed by a set of ``(block, position)``. Pins the storage format."""

    def __init__(self, keys, rate=0.01, members=None):
        self.members = members or max(1, len(set(keys)))
        self.m = max(1, int(-self.members * math.log(rate) / math.log(2) ** 2))
        self.k = max(1, round(self.m * math.log(2) / self.members))
        self.bits = {bit for key in set(keys) for bit in self._bits_of(key)}

    def __contains__(self, key):
        return self.bits.issuperset(self._bits_of(key))

    def _bits_of(self, key):
        def spark_xxhash64(*values):
            state = 42
            for value in values:
                state = xxhash.xxh64_intdigest(value, state)
            return state - (state >> 63 << 64)

        key_hash = spark_xxhash64(key.encode())
        num_blocks = math.ceil(self.m / 32768)
        block = key_hash % num_blocks
        hash_bytes = key_hash.to_bytes(8, "little", signed=True)
        block_size = len(range(block, self.m, num_blocks))
        for hash_index in range(self.k):
            yield block, spark_xxhash64(
                hash_index.to_bytes(4, "little"), hash_bytes
            ) % block_size

    def is_as_full_as_expected(self, keys):
        expected_set_bits = self.m * (1 - math.exp(-self.k * keys / self.m))
        return abs(len(self.bits) - expected_set_bits) <= 2 * math.sqrt(self.m)


@pytest.mark.parametrize("query", [steps.bloom_build, steps.bloom_save_load])
def test_bloom_bits_match_reference(result, exact):
    bits = {
        (row["block"], 64 * row["word_no"] + bit)
        for row in result.to_pylist()
        for bit in range(64)
        if row["word"] >> bit & 1
    }
    assert bits == ReferenceBloomFilter(exact("SELECT user_id FROM listings")).bits


@pytest.mark.parametrize("query", [steps.bloom_probe])
def test_bloom_probe_matches_reference(result, exact):
    bloom = ReferenceBloomFilter(exact("SELECT user_id FROM listings"))
    records = exact("SELECT line_id, user_id FROM records")
    assert collect_sorted_rows(result) == [
        (line_id, user) for line_id, user in records if user in bloom
    ]


@pytest.mark.parametrize("query", [filters.bloom_train_job])
def test_bloom_training_stats_match_reference(result, exact):
    keys = exact("SELECT country FROM champion_fields")
    bloom = ReferenceBloomFilter(keys)
    assert collect_sorted_rows(result) == [
        (len(keys), bloom.members, bloom.m, bloom.k, 0, len(bloom.bits))
    ]
    assert bloom.is_as_full_as_expected(len(set(keys)))


@pytest.mark.parametrize("query", [filters.bloom_probe_comments])
def test_comment_probe_flags_match_reference(result, exact):
    reputable_users = set(exact("SELECT user_id FROM reputable"))
    bloom, records = ReferenceBloomFilter(reputable_users), exact(
        "SELECT line_id, user_id FROM records"
    )
    assert collect_sorted_rows(result) == [
        (line_id, user, user in bloom) for line_id, user in records
    ]
    non_members = {user for _, user in records} - reputable_users
    assert sum(user in bloom for user in non_members) <= 0.02 * len(non_members) + 10


@pytest.mark.parametrize("query", [filters.join_prune_audit])
def test_join_prune_audit_matches_reference(result, exact):
    champions = exact("SELECT country FROM champions")
    bloom = ReferenceBloomFilter(champions)
    probe_keys = exact("SELECT nationality FROM players")
    passed_keys = [key for key in probe_keys if key in bloom]
    matched_keys = [key for key in probe_keys if key in champions]
    row_counts = [len(stage) for stage in (probe_keys, passed_keys, matched_keys)]
    key_counts = [len(set(stage)) for stage in (probe_keys, passed_keys, matched_keys)]
    assert collect_sorted_rows(result) == [
        (*exact("SELECT count(*) FROM player_lines"), *row_counts, *key_counts)
    ]
    assert key_counts[1] - key_counts[2] <= 0.05 * (key_counts[0] - key_counts[2]) + 10


@pytest.mark.parametrize("query", [filters.stale_filter_audit])
def test_stale_filter_audit_matches_reference(result, exact):
    training_keys = exact(
        "SELECT user_id FROM listings WHERE reputation >= 1000 AND delivered_on < '2023-08-01'"
    )
    bloom = ReferenceBloomFilter(training_keys)
    counts = Counter(exact("SELECT user_id FROM records"))
    assert collect_sorted_rows(result) == [
        (user, user in training_keys, counts[user], user in bloom)
        for user in exact("SELECT user_id FROM reputable")
    ]


@pytest.mark.parametrize("query", [filters.bloom_filter_merge])
def test_merged_filters_match_reference(result, exact):
    dated_keys = exact(
        "SELECT delivered_on, comment_id FROM comment_fields WHERE comment_id <> ''"
    )
    expected = []
    for day in sorted({delivered_on for delivered_on, _ in dated_keys}):
        cumulative_keys = {
            key for delivered_on, key in dated_keys if delivered_on <= day
        }
        bloom = ReferenceBloomFilter(
            cumulative_keys, members=len({key for _, key in dated_keys})
        )
        assert bloom.is_as_full_as_expected(len(cumulative_keys))
        expected.append(
            (day, len(cumulative_keys), bloom.m, bloom.k, 0, len(bloom.bits))
        )
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize("query", [filters.bloom_rate_sweep])
def test_false_positive_rate_sweep_matches_reference(result, exact):
    reputable_users = set(exact("SELECT user_id FROM reputable"))
    non_members = [
        user
        for user in exact("SELECT user_id FROM records")
        if user not in reputable_users
    ]
    for inverse_rate, row in zip(
        (10, 100, 1000), collect_sorted_rows(result), strict=True
    ):
        bloom = ReferenceBloomFilter(reputable_users, 1 / inverse_rate)
        false_positives = [user for user in non_members if user in bloom]
        assert row[:4] == (inverse_rate, bloom.members, bloom.m, bloom.k)
        assert row[4:] == (
            len(set(non_members)),
            len(set(false_positives)),
            len(false_positives),
            0,
        )
        assert (
            len(set(false_positives)) <= 2 * len(set(non_members)) / inverse_rate + 20
        )


@pytest.mark.parametrize("query", [filters.bloom_file_index])
def test_file_index_has_no_false_negatives_and_few_false_positives(result, exact):
    search_keys = exact(
        "SELECT user_id FROM listings WHERE reputation IS NOT NULL "
        "GROUP BY user_id ORDER BY max(reputation) DESC, user_id LIMIT 10"
    )
    counts = Counter(exact("SELECT user_id, file_name FROM records"))
    key_file_pairs = sorted(product(search_keys, {file for _, file in counts}))
    rows = collect_sorted_rows(result)
    assert [row[:3] for row in rows] == [
        (*pair, counts[pair]) for pair in key_file_pairs
    ]
    assert all(must_read for _, _, n, must_read in rows if n)
    false_positive_flags = [must_read for _, _, n, must_read in rows if not n]
    assert sum(false_positive_flags) <= 0.03 * len(false_positive_flags) + 10


@pytest.mark.parametrize("query", [activity.approx_monthly_users])
def test_approx_monthly_users_within_tolerance(result, exact):
    exact_counts = exact(
        "SELECT period, count(*), count(DISTINCT user_id) FROM "
        "(SELECT user_id, unnest(['all', left(creation_date, 7)]) AS period FROM timed_records) "
        "GROUP BY period"
    )
    assert collect_sorted_rows(result) == [
        (period, n, pytest.approx(user_count, rel=0.05))
        for period, n, user_count in exact_counts
    ]


@pytest.mark.parametrize("query", [activity.activity_quantiles])
def test_activity_quantiles_within_rank_error(result, exact):
    span_expr = "epoch_ms(max(created_at)) - epoch_ms(min(created_at))"
    values_by_measure = {
        "records": exact("SELECT count(*) FROM records GROUP BY user_id"),
        "span_ms": exact(f"SELECT {span_expr} FROM timed_records GROUP BY user_id"),
    }
    rows = collect_sorted_rows(result)
    assert [row[:3] for row in rows] == [
        (measure, pct, len(values_by_measure[measure]))
        for measure, pct in product(values_by_measure, (25, 50, 75, 90, 99))
        if values_by_measure[measure]
    ]
    for measure, pct, user_count, estimate in rows:
        sorted_values = values_by_measure[measure]
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert any(
            abs(rank - user_count * pct / 100) <= 0.005 * user_count + 1
            for rank in ranks
        )


@pytest.mark.parametrize("query", [quality.hot_join_keys])
def test_detects_hot_join_keys_within_error_bounds(result, exact):
    keys = exact(
        "SELECT 'user', user_id FROM records "
        "UNION ALL SELECT 'post', post_id FROM records WHERE post_id IS NOT NULL "
        "UNION ALL SELECT 'nationality', nationality FROM players"
    )
    counts = Counter(keys)
    totals = Counter(key_type for key_type, _ in keys)
    rows = collect_sorted_rows(result)
    hot_keys = {key for key, n in counts.items() if n >= 0.01 * totals[key[0]]}
    assert hot_keys <= {row[:2] for row in rows}
    for key_type, value, estimate, total in rows:
        assert total == totals[key_type]
        assert counts[key_type, value] >= 0.005 * total
        assert abs(estimate - counts[key_type, value]) <= 0.0025 * total


@pytest.mark.parametrize("query", [tokens.token_frequency_sketch])
def test_token_frequency_estimates_within_error_bounds(result, exact):
    counts = Counter(exact("SELECT word FROM tokens"))
    rows = collect_sorted_rows(result)
    assert [word for word, _ in rows] == sorted(counts)
    overcounts = [estimate - counts[word] for word, estimate in rows]
    assert min(overcounts, default=0) >= 0
    assert sum(
        overcount > math.ceil(0.0001 * counts.total()) for overcount in overcounts
    ) <= 0.01 * len(rows)


@pytest.mark.parametrize("query", [warehouse.table_preview])
def test_preview_returns_up_to_five_source_rows(result, exact):
    source_rows = set(exact("SELECT * FROM player_archive"))
    preview_rows = collect_sorted_rows(result)
    assert (
        len(preview_rows)
        == len(source_rows.intersection(preview_rows))
        == min(5, len(source_rows))
    )
