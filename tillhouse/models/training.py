"""Shared model training utilities."""

from pyspark.sql import DataFrame

# MLlib's random initialisation is per partition, so the partition count affects a model just as its seed does. The
# same value reproduces the model in any session. For large data, raise it to about one per few million rows.
TRAINING_PARTITIONS = 4


def repartition_deterministically(
    df: DataFrame, partitions: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort within partitions by a unique key, as a seed alone does not make training reproducible."""
    return df.repartition(partitions, *key_cols).sortWithinPartitions(*key_cols)
