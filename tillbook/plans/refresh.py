"""The full refresh pipeline: warehouse load, report, charts and export."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.analytics.rfm import REPORT_DATE
from tillbook.operators.frames import small_frame
from tillbook.plans import exports, report
from tillbook.plans.load import load_warehouse
from tillbook.plans.warehouse import open_warehouse
from tillbook.quality.totals import table_counts
from tillbook.sources import files
from tillbook.sources.extracts import EXTRACT_NAMES, Extracts

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = schemas.columns(
    stage=schemas.TEXT,
    stage_no=schemas.INT,
    output_name=schemas.TEXT,
    record_count=schemas.LONG,
)


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def full_refresh(
    spark: SparkSession,
    extracts_dir: str,
    output: str,
    strict: bool = False,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build `<output>/warehouse`, `report`, `charts` and `exports` from a directory of CSV extracts.

    Returns the record count of each stored output. An interrupted run resumes from the first unfinished
    stage on the next call, provided the extracts and options are unchanged. Each stage fully overwrites
    its outputs, so a retry neither loses nor duplicates records.
    """
    stages = _build_stages(spark, extracts_dir, output, strict, as_of)
    progress_file = f"{output}/_progress.json"
    input_fingerprint = files.fingerprint(
        spark, *(f"{extracts_dir}/{name}.csv" for name in EXTRACT_NAMES)
    )
    run_config = {"extracts": input_fingerprint, "strict": strict, "as_of": str(as_of)}
    saved_progress = files.read_json(spark, progress_file) or {}
    was_interrupted = saved_progress.get("run") == run_config and len(
        saved_progress["finished"]
    ) < len(stages)
    finished = saved_progress["finished"] if was_interrupted else {}
    files.write_json(spark, progress_file, {"run": run_config, "finished": finished})

    for stage, run_stage in stages.items():
        if stage in finished:
            log.info("%s finished in the interrupted run", stage)
            continue
        log.info("%s starts", stage)
        try:
            finished[stage] = dict(run_stage().collect())
        except Exception as error:
            raise StageFailedError(stage, error) from error
        files.write_json(
            spark, progress_file, {"run": run_config, "finished": finished}
        )

    rows = [
        {
            "stage": stage,
            "stage_no": stage_no,
            "output_name": name,
            "record_count": count,
        }
        for stage_no, stage in enumerate(stages, start=1)
        for name, count in finished[stage].items()
    ]
    return small_frame(spark, rows, _SUMMARY_SCHEMA)


def _build_stages(
    spark: SparkSession, extracts_dir: str, output: str, strict: bool, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Build the stages in execution order. Each returns the names and record counts of its stored outputs."""
    root = f"{output}/warehouse"
    get_warehouse = cache(lambda: open_warehouse(spark, root))

    def publish_and_count(
        datasets: dict[str, report.Dataset], subdir: str
    ) -> DataFrame:
        published = report.publish(datasets, f"{output}/{subdir}")
        return table_counts({name: dataset.rows for name, dataset in published.items()})

    return {
        "warehouse_load": lambda: load_warehouse(
            Extracts.from_csv(spark, extracts_dir), root, strict
        ).audit("tables"),
        "executive_report": lambda: publish_and_count(
            report.report_sections(get_warehouse(), as_of), "report"
        ),
        "chart_datasets": lambda: publish_and_count(
            report.charts(get_warehouse(), as_of), "charts"
        ),
        "bi_export_bundle": lambda: table_counts(
            exports.export_bundle(get_warehouse(), f"{output}/exports")
        ),
    }
