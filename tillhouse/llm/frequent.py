"""Top-k selection over a DataFrame of frequency counts."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, log2

from tillhouse.sources.scratch import materialize


def top_k_by_frequency(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest `frequency`, breaking ties by `key`.

    A plain top-k sends k rows from every partition to one task, so a histogram is used to prune rare entries first.
    """
    counts = materialize(counts, "frequencies")
    bucket = floor(8 * log2("frequency"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(size for _, size in histogram))
    min_bucket = next(
        (bucket_id for (bucket_id, _), total in cumulative if total >= k), 0
    )
    return counts.filter(bucket >= min_bucket).orderBy(desc("frequency"), key).limit(k)
