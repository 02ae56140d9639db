"""Tests for segment labels and the summary and strategy reports derived from them."""

import pytest

from buyerscope.operators import bounded, labels, reports
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.labels import AT_RISK, CHAMPIONS, LOST, LOYAL, LabelRules
from tests.six_customers import make_clustered_customers
from tests.tables import collect_sorted_rows

PROFILE_SCHEMA = "cluster long, avg_r_score double, avg_f_score double, avg_m_score double, avg_rfm_score double"

# (mean R/F/M scores, expected quality score, expected segment) for clusters 0, 1, ...
PROFILES = {
    "on the limits": [
        ((4, 4, 4), 4.0, CHAMPIONS),
        ((1, 1, 1), 1.0, LOST),
        ((2.75, 2.5, 1), 2.15, AT_RISK),
        ((2, 1, 2.5), 1.85, AT_RISK),
        ((2.5, 2.25, 2.25), 2.35, AT_RISK),
        ((3, 3, 3), 3.0, LOYAL),
        ((1.5, 1.5, 1.5), 1.5, LOYAL),
    ],
    "tied after rounding": [
        ((3.5, 3.5, 3.5), 3.5, CHAMPIONS),
        ((3.51, 3.5, 3.5), 3.5, LOYAL),
        ((1, 3, 3), 2.2, LOST),
    ],
    "all tied": [((3, 3, 3), 3.0, LOST), ((3, 3, 3), 3.0, LOYAL)],
    "no clusters": [],
}


@pytest.mark.parametrize("case", PROFILES.values(), ids=PROFILES)
def test_label_rules(spark, case):
    rows = [
        (cluster_id, *means, sum(means))
        for cluster_id, (means, _, _) in enumerate(case)
    ]
    labelled_df = labels.label_clusters(create_local_table(spark, rows, PROFILE_SCHEMA))
    expected = [
        (cluster_id, quality, segment)
        for cluster_id, (_, quality, segment) in enumerate(case)
    ]
    assert (
        collect_sorted_rows(labelled_df, "cluster", "quality_score", "segment")
        == expected
    )


@pytest.mark.parametrize(
    "max_small_rows", [bounded.MAX_SMALL_ROWS, 1], ids=["few", "too many"]
)
def test_customers_inherit_cluster_label(spark, monkeypatch, max_small_rows):
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", max_small_rows)
    labelled_df = labels.label_customers(
        make_clustered_customers(spark, [0, 1, 1, 2, 3, None])
    )
    assert collect_sorted_rows(
        labelled_df, "customer_id", "segment", "cluster_quality_score"
    ) == [
        ("C1", CHAMPIONS, 4.0),
        ("C2", LOYAL, 2.75),
        ("C3", LOYAL, 2.75),
        ("C4", AT_RISK, 3.2),
        ("C5", LOST, 1.0),
        ("C6", None, None),
    ]


def test_custom_label_rules_override_defaults(spark):
    rules = LabelRules(weights=(0, 0, 1), at_risk_max_recency=4)
    labelled_df = labels.label_customers(
        make_clustered_customers(spark, [1, 2, 2, 0, 3, 3]), rules=rules
    )
    segments = [
        segment
        for _, segment in collect_sorted_rows(labelled_df, "customer_id", "segment")
    ]
    assert segments == [AT_RISK, AT_RISK, AT_RISK, CHAMPIONS, LOST, LOST]


def test_segment_summary(spark):
    summary_df = reports.segment_summary(
        labels.label_customers(make_clustered_customers(spark, [0, 1, 1, 2, 3, 3]))
    )
    assert summary_df.orderBy(labels.segment_sort_key()).collect() == [
        (CHAMPIONS, 1, 0.0, 3.0, 600.0, 12.0),
        (LOYAL, 2, 10.0, 1.5, 100.0, 8.0),
        (AT_RISK, 1, 90.0, 2.0, 800.0, 10.0),
        (LOST, 2, 548.0, 1.0, 12.5, 3.5),
    ]


def test_strategy_report_lists_empty_segments(spark):
    labelled_df = labels.label_customers(
        make_clustered_customers(spark, [0, 0, 0, 0, 1, 1])
    )
    report_df = reports.strategy_report(labelled_df, reports.strategy_table(spark))
    assert collect_sorted_rows(report_df, "sort_order", "customer_count") == [
        (1, 4),
        (2, 0),
        (3, 0),
        (4, 2),
    ]
    assert reports.segment_summary(labelled_df).count() == 2
