"""City defaults and the size thresholds at which operators switch execution strategy."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

CITY_TZ = "America/New_York"
TEST_START = datetime(2023, 10, 1, tzinfo=UTC)
ZONE_COUNT = 50
SEED = 42


@dataclass(frozen=True)
class SizeLimit:
    """A size threshold that session config can override. Affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


MAX_BROADCAST_BYTES = SizeLimit("spark.spokeflow.broadcastBytes", 64 << 20)
MAX_CACHE_BYTES = SizeLimit("spark.spokeflow.cacheBytes", 32 << 20)
MAX_INLINE_CENTRES = SizeLimit("spark.spokeflow.inlineCentres", 2_000)
MAX_SERIES_ROWS_PER_WINDOW = SizeLimit("spark.spokeflow.seriesRowsPerWindow", 20_000)
MAX_BROADCAST_TREE_NODES = SizeLimit("spark.spokeflow.broadcastTreeNodes", 500_000)
MAX_SORTED_ROWS_PER_WINDOW = SizeLimit("spark.spokeflow.sortedRowsPerWindow", 100_000)
MAX_TRAINING_ROWS_PER_CORE = SizeLimit("spark.spokeflow.trainingRowsPerCore", 4_000_000)
