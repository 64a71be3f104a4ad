"""Check bounds and invariants for queries that return estimates, file counts or wall-clock timestamps."""

from collections import defaultdict

from smeltery.queries import (
    bronze,
    bronze_sql,
    reports,
    reports_sql,
    versions,
    versions_sql,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql


def test_approx_buyer_counts_are_within_five_percent(spark, on_every_archive):
    def check(data_dir):
        approx_rows = collect_sorted_rows(
            reports.approx_buyers_by_state(spark, data_dir)
        )
        exact_rows = collect_sorted_rows(
            run_sql(reports_sql.EXACT_BUYERS_BY_STATE, data_dir)
        )
        for actual, expected in zip(approx_rows, exact_rows, strict=True):
            assert actual[:3] == expected[:3]
            assert abs(actual[3] - expected[3]) <= 0.05 * expected[3]

    on_every_archive(check)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, on_every_archive
):
    def check(data_dir):
        prices_by_category = defaultdict(list)
        for category, price in collect_sorted_rows(
            run_sql(reports_sql.PRICES_BY_CATEGORY, data_dir)
        ):
            prices_by_category[category].append(price)
        result = collect_sorted_rows(reports.approx_price_quantiles(spark, data_dir))
        assert [row[0] for row in result] == list(prices_by_category)

        for category, count, min_price, max_price, *estimates in result:
            prices = prices_by_category[category]
            assert (count, min_price, max_price) == (
                len(prices),
                min(prices),
                max(prices),
            )
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
                assert estimate in prices
                assert (
                    sum(price < estimate for price in prices)
                    <= (quantile + 0.005) * count + 1
                )
                assert (
                    sum(price <= estimate for price in prices)
                    >= (quantile - 0.005) * count - 1
                )

    on_every_archive(check)


def test_compaction_preserves_rows_and_leaves_one_file_per_day(spark, on_every_archive):
    def check(data_dir):
        result_df = bronze.bronze_compaction(spark, data_dir)
        assert_matches_sql(
            result_df.drop("files_before"), bronze_sql.COMPACTED_DAYS, data_dir
        )
        assert max(collect_sorted_rows(result_df, "files_before"), default=(2,)) == (2,)

    on_every_archive(check)


def test_history_has_one_commit_per_batch_in_chronological_order(
    spark, on_every_archive
):
    def check(data_dir):
        history_df = versions.version_history(spark, data_dir)
        assert_matches_sql(
            history_df.drop("committed_at"),
            versions_sql.COMMITS_WITHOUT_TIMES,
            data_dir,
        )
        commit_times = [
            time
            for _, time in collect_sorted_rows(history_df, "version", "committed_at")
        ]
        assert None not in commit_times and commit_times == sorted(commit_times)

    on_every_archive(check)
