"""Six customers whose features, scores and labels can be checked by hand."""

from buyerscope.operators.bounded import create_local_table
from tests.tables import FEATURE_SCHEMA

SIX_CUSTOMERS = [
    ("C1", "2025-12-31 18:00", 100.0),
    ("C1", "2025-11-01", 200.0),
    ("C1", "2025-10-01", 300.0),
    ("C2", "2025-12-22", 50.25),
    ("C2", "2025-06-01", 49.75),
    ("C3", "2025-12-22", 100.0),
    ("C4", "2025-10-03", 400.0),
    ("C4", "2025-10-03", 400.0),
    ("C5", "2025-01-01", 20.0),
    ("C6", "2024-01-01", 5.0),
]
SIX_SCORED = [
    ("C1", 0, 3, 600.0, 4, 4, 4, 12),
    ("C2", 10, 2, 100.0, 4, 3, 2, 9),
    ("C3", 10, 1, 100.0, 3, 1, 3, 7),
    ("C4", 90, 2, 800.0, 2, 4, 4, 10),
    ("C5", 365, 1, 20.0, 1, 1, 1, 3),
    ("C6", 731, 1, 5.0, 1, 2, 1, 4),
]


SCORED_SCHEMA = (
    f"{FEATURE_SCHEMA}, r_score long, f_score long, m_score long, rfm_score long"
)
CLUSTERED_SCHEMA = f"{SCORED_SCHEMA}, cluster long"


def make_clustered_customers(spark, cluster_ids):
    """Create a DataFrame of the six scored customers with the given cluster assignments."""
    rows = [
        (*row, cluster_id)
        for row, cluster_id in zip(SIX_SCORED, cluster_ids, strict=True)
    ]
    return create_local_table(spark, rows, CLUSTERED_SCHEMA)
