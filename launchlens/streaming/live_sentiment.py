"""Score the sentiment of each incoming review and enrich it with its store, for live monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlens.config import PRODUCT_COL
from launchlens.operators.joins import Lookup
from launchlens.operators.sentiment import SentimentScorer, contradictions
from launchlens.sources import files
from launchlens.streaming.batches import start_foreach_batch

_INPUT_COLUMNS = ("delivery_id", PRODUCT_COL, "rating", "title", "text")
_TABLE_SCHEMA = (
    "delivery_id bigint, parent_asin string, store string, sentiment double, polarity string,"
    " contradicts_rating boolean"
)


def output_folder(out_dir: str) -> str:
    """Return the path of the plain Parquet output table, partitioned by batch. Rows are never written twice."""
    return f"{out_dir}/scored_deliveries"


def score_deliveries(
    deliveries: DataFrame, stores: Lookup, scorer: SentimentScorer
) -> DataFrame:
    """Return each delivery's store and sentiment, and whether the sentiment contradicts its rating."""
    conditions = contradictions()
    contradicts_rating = F.coalesce(
        conditions["low_star_positive"] | conditions["high_star_negative"], F.lit(False)
    )
    # Score before joining to avoid shuffling the review text.
    scored = scorer.score_reviews(deliveries).withColumn(
        "contradicts_rating", contradicts_rating
    )
    enriched = stores.narrowed_to(deliveries).join(scored, "left")
    return enriched.select(
        "delivery_id",
        PRODUCT_COL,
        "store",
        "sentiment",
        "polarity",
        "contradicts_rating",
    )


def start_live_sentiment(
    deliveries: DataFrame,
    pages: DataFrame,
    scorer: SentimentScorer,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores and appends each delivery exactly once. ``pages`` is read at startup."""
    files.make_folder(deliveries.sparkSession, output_folder(out_dir))
    stores = Lookup(pages.select(PRODUCT_COL, "store").dropna(), PRODUCT_COL)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwrite the batch's partition so that a replay after a restart is idempotent.
        partition_path = f"{output_folder(out_dir)}/batch={batch_id}"
        score_deliveries(batch, stores, scorer).write.parquet(
            partition_path, mode="overwrite"
        )

    return start_foreach_batch(
        deliveries.select(*_INPUT_COLUMNS), out_dir, process_batch, interval
    )


def read_live_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all deliveries scored so far."""
    return (
        spark.read.schema(_TABLE_SCHEMA).parquet(output_folder(out_dir)).drop("batch")
    )
