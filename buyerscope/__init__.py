"""Customer segmentation by recency, frequency and monetary value on Spark.

Exports the core API for running a segmentation. See the subpackages for everything else.
"""

from buyerscope.operators.centres import Centres
from buyerscope.operators.cleaning import Formats, clean_transactions, cleaning_report
from buyerscope.operators.features import build_features
from buyerscope.operators.kmeans.lloyd import Convergence, Points
from buyerscope.operators.labels import LabelRules, label_customers
from buyerscope.operators.model import SegmentModel
from buyerscope.operators.reports import segment_summary
from buyerscope.operators.scaling import fit_scaler
from buyerscope.operators.scoring import score_features
from buyerscope.operators.segmentation import segment_customers
from buyerscope.run import RunStopped, is_finished, run_segmentation
from buyerscope.settings import Settings
from buyerscope.sources.scratch import release_scratch
from buyerscope.sources.tables import TransactionSource

__all__ = [
    "Centres",
    "Convergence",
    "Formats",
    "LabelRules",
    "Points",
    "RunStopped",
    "SegmentModel",
    "Settings",
    "TransactionSource",
    "build_features",
    "clean_transactions",
    "cleaning_report",
    "fit_scaler",
    "is_finished",
    "label_customers",
    "release_scratch",
    "run_segmentation",
    "score_features",
    "segment_customers",
    "segment_summary",
]
