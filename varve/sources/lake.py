"""Access to the source and lake directories used by every job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.domain.entities import PROFILES, Entity
from varve.operators.layout import TARGET_FILE_BYTES
from varve.session import new_scratch_dir
from varve.sources import files
from varve.sources.tables import Table

# The compressed size of about a thousand documents, enough to justify a separate parsing task.
MIN_PARSED_BYTES = 100_000


class Lake:
    """Provides access to source tables in `source_dir` and derived tables in `lake_dir`.

    A source is the Parquet file or directory `<source_dir>/<name>.parquet`. A job rerun with the same
    `lake_dir` resumes where it stopped; without one, it starts a new lake in the shared scratch directory.
    Streams read at most `files_per_batch` source files per micro-batch, or all new files by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        lake_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.files_per_batch = files_per_batch
        self.root = lake_dir or new_scratch_dir(spark, "lake")

    def source_path(self, entity: Entity) -> str:
        return f"{self.source_dir}/{entity.name}.parquet"

    def source(self, entity: Entity) -> DataFrame:
        """Read all loads of a source using its declared schema."""
        return self._spread(
            entity,
            self.spark.read.schema(entity.schema).parquet(self.source_path(entity)),
        )

    def source_stream(self, entity: Entity) -> DataFrame:
        """Stream newly arrived source files, producing the same rows as `source`."""
        path = self.source_path(entity)
        if files.is_file(self.spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{self.source_dir}/{{{entity.name}.parquet}}"
        return self._spread(entity, self.stream(path, entity.schema))

    def stream(self, path: str, schema: StructType | str) -> DataFrame:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            self.spark.readStream.schema(schema)
            .options(**rate_limit_options)
            .parquet(path)
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> Table:
        return Table(self.spark, self.path(layer, name), schema)

    def _spread(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Repartition a profile feed too small for one row group per core, as parsing costs far more than shuffling."""
        if entity is not PROFILES:
            return df
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = files.size(self.spark, self.source_path(entity))
        num_partitions = min(num_cores, size_bytes // MIN_PARSED_BYTES)
        return (
            df.repartition(num_partitions, *entity.position)
            if num_partitions > 1 and size_bytes < num_cores * TARGET_FILE_BYTES
            else df
        )
