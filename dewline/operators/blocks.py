"""Range-partition readings into time blocks with roughly equal row counts.

Time-ordered processing would otherwise put all of a sensor's readings into one task. Partitioning by
sensor *and* block bounds the partition size, even when the data is skewed by sensor, site or hour.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators.cleaning import deduplicate_by_sensor_time
from dewline.schemas import SENSOR, TIME
from dewline.session import PARTITIONS_SETTING

BLOCK = "time_block"

_BLOCKS_PER_PARTITION = 4
# Limits the size of the quantile sketch used to find block boundaries. Every row is still assigned a block.
_MAX_BLOCKS = 16_384
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class TimeBlocks:
    """Consecutive time blocks, numbered from 0.

    Attributes:
        cuts: the start of each block after the first, in epoch microseconds, ascending.
        crowded: whether a single timestamp may have more rows than the target block size.
        tasks: an explicit partition count, set when Spark's default could give each task too many rows.
    """

    cuts: tuple[float, ...]
    crowded: bool = True
    tasks: int | None = None

    @classmethod
    def balancing(cls, readings: DataFrame) -> "TimeBlocks":
        """Compute balanced blocks, each much smaller than an average shuffle partition. Scans the timestamps twice."""
        shuffle_partitions = int(readings.sparkSession.conf.get(PARTITIONS_SETTING))
        num_tasks = math.ceil(readings.count() / _ROWS_PER_TASK)
        num_blocks = min(
            _MAX_BLOCKS, max(_BLOCKS_PER_PARTITION * shuffle_partitions, num_tasks)
        )
        timestamps = readings.select(F.unix_micros(TIME).alias("moment"))
        quantiles = timestamps.approxQuantile(
            "moment", [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
        )
        boundaries = tuple(sorted(set(quantiles)))
        min_tasks = min(
            shuffle_partitions, readings.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            boundaries,
            crowded=len(boundaries) < len(quantiles),
            tasks=num_tasks if num_tasks > min_tasks else None,
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``, scaling the partition count with the number of readings."""
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )

    def number(self, df: DataFrame, name: str, epoch_micros: Column) -> DataFrame:
        """Add column ``name`` with the index of the block containing ``epoch_micros``."""
        splits = [-math.inf, *(self.cuts or [0.0]), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_moment", outputCol=name)
        bucketed = bucketizer.transform(
            df.withColumn("_moment", epoch_micros.cast("double"))
        )
        return bucketed.select(*df.columns, F.col(name).cast("int"))

    def timelines(
        self, readings: DataFrame, key: str = SENSOR, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Assign blocks and deduplicate by sensor and timestamp, for windows partitioned by ``key`` and block.

        Deduplication reuses the shuffle and sort that those windows require. It only needs a separate
        shuffle when a timestamp is skewed, so that duplicates can be combined map-side.
        """
        bucketed = self.number(readings, BLOCK, F.unix_micros(TIME))
        return deduplicate_by_sensor_time(
            bucketed if self.crowded else self.spread(bucketed, key, BLOCK),
            [key, BLOCK],
            carry,
        )
