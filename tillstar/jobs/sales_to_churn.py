"""Resumable end-to-end pipeline from a star schema delivery to an evaluated churn model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.churn import (
    EVALUATION,
    PREDICTIONS,
    TRAINED_MODEL,
    save_training_results,
)
from tillstar.jobs.feature_table import store_features
from tillstar.jobs.load import STAR_TABLES, write_star
from tillstar.jobs.metrics_report import METRICS_REPORT, write_metrics
from tillstar.operators.frames import union_with_label
from tillstar.operators.sampling import TEST
from tillstar.plans.churn_model import train
from tillstar.plans.training_data import LABEL
from tillstar.reporting import log
from tillstar.sources.delivery import DeliveryReader
from tillstar.sources.schemas import (
    CUSTOMER_FEATURES,
    DIMENSIONS,
    ENRICHED_SALES,
    SALES,
)
from tillstar.sources.star import Star
from tillstar.sources.warehouse import Warehouse


def run_sales_to_churn(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the warehouse, metrics, features and model stages and return a summary row for each.

    Stages exchange data only through persisted tables. When rerun on the same delivery, the job
    resumes at the first stage that did not finish or has an incomplete output table. If the
    delivery has changed, all stages run again.
    """
    delivery = DeliveryReader(spark, source)
    warehouse = Warehouse(spark, target)
    source_star = Star(delivery.read).check()
    warehouse_star = Star(warehouse.read)
    skipped_stages = set()

    def build_features() -> None:
        # Other jobs may have changed the dimensions since an earlier run enriched the sales.
        origin = None if "warehouse" in skipped_stages else warehouse_star
        store_features(warehouse_star.table(ENRICHED_SALES), warehouse, origin=origin)

    stages = {
        "warehouse": (STAR_TABLES, lambda: write_star(source_star, warehouse)),
        "metrics": ([METRICS_REPORT], lambda: write_metrics(warehouse_star, warehouse)),
        "features": ([CUSTOMER_FEATURES], build_features),
        "model": (
            [TRAINED_MODEL, EVALUATION, PREDICTIONS],
            lambda: save_training_results(
                train(warehouse_star.table(CUSTOMER_FEATURES)), warehouse
            ),
        ),
    }

    fingerprints = {
        name: delivery.location(name).fingerprint()
        for name in (SALES, *DIMENSIONS.values())
    }
    progress_file = warehouse.checkpoint("sales_to_churn") / "progress.json"
    previous_run = progress_file.read_json()
    finished_stages = (
        previous_run["finished"] if previous_run.get("inputs") == fingerprints else []
    )
    for stage_index, (stage, (output_tables, run_stage)) in enumerate(stages.items()):
        if stage in finished_stages and all(map(warehouse.has, output_tables)):
            log.info("Stage %s is already finished", stage)
            skipped_stages.add(stage)
            continue
        log.info("Stage %s starts", stage)
        finished_stages = finished_stages[:stage_index]
        progress_file.write_json({"inputs": fingerprints, "finished": finished_stages})
        run_stage()
        finished_stages.append(stage)
        progress_file.write_json({"inputs": fingerprints, "finished": finished_stages})
    return _build_stage_summary(warehouse)


def _build_stage_summary(warehouse: Warehouse) -> DataFrame:
    def summarise_table(table: str, roc_auc: float | None = None) -> DataFrame:
        df = warehouse.read(table)
        churner_count = (
            F.count_if(F.col(LABEL) == 1) if LABEL in df.columns else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            churner_count.cast("long").alias("churners"),
            F.lit(roc_auc).cast("double").alias("test_roc_auc"),
        )

    roc_auc_by_split = dict(
        warehouse.read(EVALUATION).select("split", "roc_auc").collect()
    )
    return union_with_label(
        "stage",
        {
            "warehouse": summarise_table(ENRICHED_SALES),
            "metrics": summarise_table(METRICS_REPORT),
            "features": summarise_table(CUSTOMER_FEATURES),
            "model": summarise_table(PREDICTIONS, roc_auc_by_split.get(TEST)),
        },
    )
