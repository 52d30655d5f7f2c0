"""Save and load a fitted `Preprocessor` as JSON and Parquet for use in another process."""

import dataclasses
from typing import Any

from pyspark.sql import SparkSession

from tabwright.features.levels import LevelMap
from tabwright.features.stages import FittedStage, Preprocessor
from tabwright.runtime.folders import Folder

_STATE_FILE = "preprocessor.json"


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, path: str
) -> None:
    """Save the preprocessor to a new folder.

    The JSON file is written last so that a partial save cannot be loaded.
    """
    folder = Folder(spark, path)
    stages = [
        _serialize_stage(stage, folder, f"stage-{index}")
        for index, stage in enumerate(preprocessor.stages)
    ]
    folder.write_json(
        _STATE_FILE, {"feature_names": preprocessor.feature_names, "stages": stages}
    )


def load_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    """Load a saved preprocessor. Custom stage classes must be imported first."""
    folder = Folder(spark, path)
    stage_classes = {
        stage_cls.__name__: stage_cls for stage_cls in FittedStage.__subclasses__()
    }
    stages = []
    for stage_state in folder.read_json(_STATE_FILE)["stages"]:
        level_maps = {
            name: LevelMap(
                spark.read.parquet(folder.child(metadata["table"])), metadata["sizes"]
            )
            for name, metadata in stage_state["level_maps"].items()
        }
        stages.append(
            stage_classes[stage_state["kind"]](**stage_state["values"], **level_maps)
        )
    return Preprocessor(stages)


def _serialize_stage(stage: FittedStage, folder: Folder, prefix: str) -> dict[str, Any]:
    """Return a stage's JSON-serializable state and write its level maps to `folder` as Parquet."""
    values, level_maps = {}, {}
    for field in dataclasses.fields(stage):
        value = getattr(stage, field.name)
        if isinstance(value, LevelMap):
            table_name = f"{prefix}-{field.name}.parquet"
            value.table.write.parquet(folder.child(table_name))
            level_maps[field.name] = {"table": table_name, "sizes": value.sizes}
        else:
            values[field.name] = value
    return {"kind": type(stage).__name__, "values": values, "level_maps": level_maps}
