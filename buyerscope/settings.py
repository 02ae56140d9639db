"""Configuration for a segmentation run."""

from dataclasses import dataclass
from datetime import date

from buyerscope.functions.times import DateTimeLike, as_datetime
from buyerscope.operators.cleaning import ISO_ONLY, Formats
from buyerscope.operators.kmeans.elbow import check_k_range
from buyerscope.operators.kmeans.fitting import RANDOM_STATE, RESTARTS
from buyerscope.operators.kmeans.lloyd import DEFAULT_CONVERGENCE, Convergence
from buyerscope.operators.labels import DEFAULT_RULES, LabelRules

ANALYSIS_DATE = date(2026, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Run options, validated on construction before any job runs or any file is written."""

    analysis_date: DateTimeLike = ANALYSIS_DATE
    random_state: int = RANDOM_STATE
    min_k: int = 4
    max_k: int = 8
    restarts: int = RESTARTS
    log_features: bool = False
    formats: Formats = ISO_ONLY
    convergence: Convergence = DEFAULT_CONVERGENCE
    rules: LabelRules = DEFAULT_RULES

    def __post_init__(self) -> None:
        as_datetime(self.analysis_date)
        check_k_range(self.min_k, self.max_k)
        if self.restarts < 1:
            raise ValueError("At least one restart is needed.")
        if self.random_state < 0:
            raise ValueError("The random state cannot be negative.")


DEFAULT_SETTINGS = Settings()
