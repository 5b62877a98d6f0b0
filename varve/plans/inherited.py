"""Repair of the history tables inherited from a faulty legacy loader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import IS_CURRENT, VALID_TO
from varve.domain.entities import INHERITED_HISTORY
from varve.operators.repair import KEPT, VERDICT, classify_versions
from varve.sources.lake import Lake
from varve.sources.tables import ROWS, QUARANTINE


def history_repair(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repair the inherited histories and return every row with its classification in `verdict`.

    Kept versions are written to `repaired/inherited_history`. The rest are quarantined there unchanged;
    they have no effective validity interval, so their `valid_to` and `is_current` are null in the result.
    """
    lake = Lake(spark, source_dir, lake_dir)
    keys = INHERITED_HISTORY.keys
    is_kept = F.col(VERDICT) == KEPT
    classified_df = classify_versions(
        lake.source(INHERITED_HISTORY), keys, "version_id", F.col("key_1").isNotNull()
    )
    table = lake.table("repaired", INHERITED_HISTORY.name)
    table.publish(
        table.write_sections(
            classified_df, F.when(is_kept, ROWS).otherwise(QUARANTINE), keys
        )
    )
    validity_cols = {
        name: F.when(is_kept, F.col(name)) for name in (VALID_TO, IS_CURRENT)
    }
    return table.read(ROWS, QUARANTINE).withColumns(validity_cols)
