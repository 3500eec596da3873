"""Point-in-time customer return history for each sale."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import from_cents, to_cents
from tillstar.operators.skew import split_skewed_joins
from tillstar.reporting import log
from tillstar.sources.schemas import RETURNS, SALE_DATE
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star


def return_histories(star: Star) -> DataFrame:
    """Build a ``history`` array per customer of cumulative returns and refunds by return date.

    The array has at most one entry per day, regardless of return volume. Returns are deduplicated,
    and those with no matching sale or a null customer ID are excluded.
    """
    return_date = F.col("return_ts").cast("date").alias("day")
    refund = to_cents("refund_amount")
    returns = star.table(RETURNS).select(
        "return_id", "transaction_id", return_date, refund.alias("refund")
    )
    transaction_customers = (
        star.sales().select("transaction_id", "customer_id").dropna()
    )
    daily_totals = (
        returns.distinct()
        .join(transaction_customers, "transaction_id")
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("returns"), F.sum("refund").alias("refund"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("returns", "refund")}
    )
    history = F.sort_array(F.collect_list(F.struct("day", "returns", "refund")))
    return running_totals.groupBy("customer_id").agg(history.alias("history"))


def sales_with_return_history(
    spark: SparkSession, source: Source, partition_size: str | None = None
) -> DataFrame:
    """Enrich each sale with the customer's return count, refund total and days since last return.

    Only returns before the sale date are included. Both sides grow with the data, so this uses a
    sort-merge join. AQE splits skewed partitions larger than ``partition_size``, whether they are
    caused by a hot customer or by guest sales.
    """
    star = open_star(spark, source)
    histories = materialize(return_histories(star), "return-histories")
    joined = star.sales().join(histories.hint("merge"), "customer_id", "left")
    prior_history = F.filter("history", lambda entry: entry["day"] < F.col(SALE_DATE))
    sales = joined.withColumn(
        "last", F.try_element_at(prior_history, F.lit(-1))
    ).select(
        "transaction_id",
        "customer_id",
        SALE_DATE,
        F.coalesce("last.returns", F.lit(0)).alias("prior_returns"),
        from_cents(F.col("last.refund")).alias("prior_refund"),
        F.datediff(SALE_DATE, "last.day").alias("days_since_last_return"),
    )
    sales, was_split = split_skewed_joins(sales, partition_size)
    log.info("The work of a hot customer was shared: %s", "yes" if was_split else "no")
    return sales
