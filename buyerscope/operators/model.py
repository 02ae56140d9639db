"""A fitted segmentation model that labels each customer independently."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from buyerscope.operators.bounded import collect_small
from buyerscope.operators.centres import Centres, assign_clusters
from buyerscope.operators.labels import (
    DEFAULT_RULES,
    LabelRules,
    cluster_profile,
    label_clusters,
)
from buyerscope.operators.scaling import SCALED_COLUMNS, Scaler
from buyerscope.operators.scoring import score_features
from buyerscope.sources.files import Journal


@dataclass(frozen=True)
class SegmentModel:
    """A scaler, centres and the segment label of each cluster that was non-empty at fit time."""

    scaler: Scaler
    centres: Centres
    segments: dict[int, str]

    @classmethod
    def freeze(
        cls,
        features: DataFrame,
        scaler: Scaler,
        centres: Centres,
        rules: LabelRules = DEFAULT_RULES,
    ) -> "SegmentModel":
        """Build a model by assigning the given customers to clusters and labelling each cluster."""
        clustered = assign_clusters(scaler.transform(score_features(features)), centres)
        labelled = label_clusters(cluster_profile(clustered), rules=rules)
        return cls.of(labelled, scaler, centres)

    @classmethod
    def of(
        cls, labelled: DataFrame, scaler: Scaler, centres: Centres
    ) -> "SegmentModel":
        """Build a model from rows that already have ``cluster`` and ``segment`` columns."""
        labels = labelled.select("cluster", "segment").distinct()
        return cls(scaler, centres, dict(collect_small(labels, "clusters")))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load the most recently saved model from ``model_dir``."""
        record = Journal(spark, model_dir).latest()
        if record is None:
            raise FileNotFoundError(f"No model has been saved at {model_dir}.")
        return cls(
            Scaler.from_record(record["scaler"]),
            Centres.from_record(record["centres"]),
            dict(record["segments"]),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new JSON file in ``model_dir``, keeping earlier versions."""
        record = {
            "scaler": asdict(self.scaler),
            "centres": self.centres.to_record(),
            "segments": sorted(self.segments.items()),
        }
        Journal(spark, model_dir).append(record)

    def apply(self, features: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``segment``. Triggers no Spark job and supports streaming input."""
        segment = lit(None).cast("string")
        for cluster_id, label in self.segments.items():
            segment = when(col("cluster") == cluster_id, label).otherwise(segment)
        clustered = assign_clusters(self.scaler.transform(features), self.centres)
        return clustered.drop(*SCALED_COLUMNS).withColumn("segment", segment)
