"""The batch pipeline: seven stages with persisted outputs, so an interrupted run can be resumed."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.fields import MERGED_SORT_COLUMNS, REQUIRED_COLUMNS
from kerbline.operators.staging import run_concurrently
from kerbline.plans.etl.accidents import DEFAULT_SEED, transform_accidents
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.merge import join_roads, publish_merged_table, write_merged
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M, clean_roads, extract_road_tags
from kerbline.plans.etl.validation import require_valid
from kerbline.plans.warehouse.load import load_warehouse
from kerbline.sources import files
from kerbline.sources.tables import literal_table, table_path, write_table
from kerbline.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, with its output path and the upstream stages, inputs and settings it depends on."""

    name: str
    output: str
    after: tuple[str, ...] = ()
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


# Stages within a step run concurrently, once all earlier steps have finished.
STEPS = (
    (
        Stage("extract_dataset", "extracted_accidents", inputs=("accidents",)),
        Stage(
            "extract_api",
            "tagged_roads",
            inputs=("road_points", "ways"),
            settings=("radius_m",),
        ),
    ),
    (
        Stage(
            "transform_dataset",
            "cleaned_accidents",
            ("extract_dataset",),
            ("road_points",),
            ("seed",),
        ),
        Stage("transform_api", "cleaned_roads", ("extract_api",)),
    ),
    (Stage("merge_data", "merged", ("transform_dataset", "transform_api")),),
    (Stage("load_data", "warehouse", ("merge_data",)),),
    (Stage("publish", "publish_report.json", ("merge_data",)),),
)

STAGE_NAMES = tuple(stage.name for step in STEPS for stage in step)


@dataclass(frozen=True)
class Pipeline:
    """A resumable batch pipeline that reads from a data folder and writes to an output folder.

    Each completed stage writes a manifest to `_progress` recording its dependencies and its output
    fingerprint. Later runs skip the stage only if both still match, so a partially written, corrupt
    or stale output is rebuilt, along with everything downstream of it.
    """

    spark: SparkSession
    data_dir: str
    output: str
    radius_m: float = DEFAULT_RADIUS_M
    seed: int = DEFAULT_SEED
    topic: Topic | None = None

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the pending stages. Returns each completed stage's row count and the run that wrote it."""
        if stop_after not in (None, *STAGE_NAMES):
            raise ValueError(f"no stage is called {stop_after}")
        run_number = (
            files.read_json(self.spark, self._receipt("runs")) or {"started": 0}
        )["started"] + 1
        files.write_json(self.spark, self._receipt("runs"), {"started": run_number})

        manifests: dict[str, dict] = {}
        for step in STEPS:
            step_manifests = run_concurrently(
                self.spark,
                *(
                    partial(self._finish, stage, run_number, manifests)
                    for stage in step
                ),
            )
            manifests |= {
                stage.name: manifest for stage, manifest in zip(step, step_manifests)
            }
            if stop_after in manifests:
                break
        rows = [
            (name, manifest["row_count"], manifest["run"])
            for name, manifest in manifests.items()
        ]
        return literal_table(
            self.spark, rows, "stage string, row_count bigint, finished_in_run int"
        )

    def extract_dataset(self) -> int:
        (accidents_df,) = read_inputs(self.spark, self.data_dir, "accidents")
        return write_table(
            accidents_df.select(*REQUIRED_COLUMNS), self._path("extracted_accidents")
        ).count()

    def transform_dataset(self) -> int:
        return transform_accidents(
            self.spark, self.data_dir, self.output, self.seed
        ).count()

    def extract_api(self) -> int:
        return extract_road_tags(
            self.spark, self.data_dir, self.output, self.radius_m
        ).count()

    def transform_api(self) -> int:
        return write_table(
            clean_roads(self._read("tagged_roads")), self._path("cleaned_roads")
        ).count()

    def merge_data(self) -> int:
        accidents_df = self._read("cleaned_accidents")
        roads_df = self._read("cleaned_roads")
        return write_merged(
            join_roads(accidents_df, roads_df), accidents_df, self.output
        ).count()

    def load_data(self) -> int:
        return load_warehouse(
            self._read("merged"), MERGED_SORT_COLUMNS, self.output
        ).facts.count()

    def publish(self) -> int:
        topic = self.topic or FolderTopic(self.spark, self._path("topic"))
        publication_id = files.read_json(self.spark, self._receipt("merge_data"))[
            "edition"
        ]
        return publish_merged_table(self.spark, self.output, topic, publication_id)

    def _finish(
        self, stage: Stage, run_number: int, upstream_manifests: dict[str, dict]
    ) -> dict:
        dependencies = {
            **{name: upstream_manifests[name]["edition"] for name in stage.after},
            **{
                name: files.fingerprint(self.spark, table_path(self.data_dir, name))
                for name in stage.inputs
            },
            **{name: getattr(self, name) for name in stage.settings},
        }
        fingerprint_output = partial(
            files.fingerprint, self.spark, self._path(stage.output)
        )
        manifest = files.read_json(self.spark, self._receipt(stage.name))
        if (
            manifest
            and manifest["made_from"] == dependencies
            and manifest["left"] == fingerprint_output()
        ):
            log.info("%s is up to date", stage.name)
            return manifest

        files.write_json(self.spark, self._receipt(stage.name), {})
        with files.scratch_scope(self.spark):
            row_count = _run_with_retry(stage.name, getattr(self, stage.name))
        version_id = uuid.uuid4().hex
        manifest = {
            "made_from": dependencies,
            "left": fingerprint_output(),
            "edition": version_id,
            "row_count": row_count,
            "run": run_number,
        }
        files.write_json(self.spark, self._receipt(stage.name), manifest)
        log.info("%s wrote %d rows", stage.name, row_count)
        return manifest

    def _read(self, name: str) -> DataFrame:
        files.require_paths(self.spark, self._path(name))
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return files.join(self.output, name)

    def _receipt(self, name: str) -> str:
        return files.join(self.output, "_progress", f"{name}.json")


def _run_with_retry(stage_name: str, run_stage: Callable[[], int]) -> int:
    try:
        return run_stage()
    except Exception:
        log.warning("%s failed and is tried once more", stage_name, exc_info=True)
        return run_stage()


def run_etl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
    topic: Topic | None = None,
    stop_after: str | None = None,
    max_share: float | None = None,
) -> DataFrame:
    """Run the seven batch stages, skipping those whose output is up to date.

    A failed stage is retried once before the run fails. `stop_after` names a stage after which to pause.
    If more than `max_share` of the reports violate any single validation rule, the run fails before its first stage.
    Returns each completed `stage` with its `row_count` and the number of the run that wrote it as
    `finished_in_run`.
    """
    require_valid(*read_inputs(spark, data_dir, "accidents"), max_share)
    return Pipeline(
        spark,
        data_dir,
        files.resolve_output_folder(spark, output),
        radius_m,
        seed,
        topic,
    ).run(stop_after)


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch stages through the merge, then resume and finish without rerunning completed stages.

    This recovery drill shows on real data and storage that an interrupted run can be resumed. Returns the
    same summary as `run_etl`, with five stages completed in the first run and two in the second.
    """
    folder = files.resolve_output_folder(spark, output)
    run_etl(spark, data_dir, folder, stop_after="merge_data")
    return run_etl(spark, data_dir, folder)
