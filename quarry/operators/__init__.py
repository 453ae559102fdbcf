"""Reusable DataFrame operators, grouped by kind."""

from quarry.operators.aggregates import (approx_percentiles, conditional_counts, count_by, count_distinct_by,
                                         extremes_by, mean_by, share_of_total, time_bucket_counts,
                                         weighted_percentiles)
from quarry.operators.joins import attach_scalars, exclude_keys, next_event_after, period_over_period, rows_at_max
from quarry.operators.ordering import top_k
from quarry.operators.quality import (deduplicate, drop_footer, drop_null_columns, drop_null_rows, duplicate_keys,
                                      duplicate_summary, impute_group_mean, key_profile, null_profile,
                                      reject_summary, validate)
from quarry.operators.sets import union_all
from quarry.operators.windows import (consecutive_pairs, lag_delta, leaders, rows_to_threshold, rows_to_threshold_both,
                                      running, running_totals, sequence_in_group, series_delta, skip_first_periods,
                                      top_n_per_group)

__all__ = [
    "approx_percentiles", "attach_scalars", "conditional_counts", "consecutive_pairs", "count_by",
    "count_distinct_by", "deduplicate", "drop_footer", "drop_null_columns", "drop_null_rows", "duplicate_keys",
    "duplicate_summary", "exclude_keys", "extremes_by", "impute_group_mean", "key_profile", "lag_delta", "leaders",
    "mean_by", "next_event_after", "null_profile", "period_over_period", "reject_summary", "rows_at_max",
    "rows_to_threshold", "rows_to_threshold_both", "running", "running_totals", "sequence_in_group", "series_delta",
    "share_of_total", "skip_first_periods", "time_bucket_counts", "top_k", "top_n_per_group", "union_all", "validate",
    "weighted_percentiles",
]
