"""Access to the retailer's tables and the preprocessing steps shared by most jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators.centres import Centres
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.features import build_features, filter_orders_before
from buyerscope.operators.kmeans.lloyd import Points
from buyerscope.operators.scaling import Scaler, fit_scaler
from buyerscope.operators.segmentation import segment_customers
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources.tables import read_table

# Order sources: the raw text export (tills, phone desk, resellers) and the typed web shop feed.
TILL_TABLE = "raw_transactions"
WEB_SHOP_TABLE = "purchases"

# As-of date for backtests and frozen models, six months before the analysis date.
MID_YEAR = date(2025, 7, 1)


@dataclass(frozen=True)
class Retailer:
    """The retailer dataset, stored as a directory with one ``<table>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def orders(self, table_name: str) -> DataFrame:
        """Return the valid transactions from an order table."""
        return valid_transactions(self.table(table_name))

    def features(self, table_name: str) -> DataFrame:
        """Build customer features from an order table at the default analysis date."""
        return build_features(self.orders(table_name), ANALYSIS_DATE)

    def mid_year_features(self) -> DataFrame:
        """Build web shop customer features from orders placed before ``MID_YEAR``."""
        return build_features(
            filter_orders_before(self.orders(WEB_SHOP_TABLE), MID_YEAR), MID_YEAR
        )

    def scaled(self) -> tuple[DataFrame, Scaler]:
        """Return web shop customer features with z-scores, along with the fitted scaler."""
        features = self.features(WEB_SHOP_TABLE)
        scaler = fit_scaler(features)
        return scaler.transform(features), scaler

    def points(self) -> Points:
        """Return scaled web shop customer features as K-Means input."""
        features = self.features(WEB_SHOP_TABLE)
        return Points.of_customers(features, fit_scaler(features))

    def personas(self) -> Centres:
        """Load the persona centroids defined manually by analysts."""
        return Centres.from_table(self.table("persona_centres"))

    def segments(self) -> DataFrame:
        """Segment web shop customers by their nearest persona centroid."""
        return segment_customers(self.features(WEB_SHOP_TABLE), self.personas())
