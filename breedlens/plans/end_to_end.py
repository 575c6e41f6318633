"""Setup, training and prediction as a single resumable job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from breedlens.models.network import Network
from breedlens.models.store import ModelStore, run_uri
from breedlens.models.training import Schedule
from breedlens.operators.labels import ClassMap
from breedlens.operators.pictures import new_pictures
from breedlens.plans.picture_training import PictureData, train_transfer_classifier
from breedlens.plans.prediction import predict_folder
from breedlens.plans.setup import set_up_dataset
from breedlens.schemas import NEW_IMAGES_FOLDER, WORKING_FOLDER
from breedlens.sources.workspace import Run


def run_all_stages(
    run: Run,
    sheet: DataFrame,
    files: DataFrame,
    classes: ClassMap,
    pretrained: Network,
    folder: str = NEW_IMAGES_FOLDER,
    working_folder: str = WORKING_FOLDER,
    schedule: Schedule = Schedule(),
    tuned_layers: int = 0,
) -> DataFrame:
    """Run setup, training and prediction from the master sheet and return the predictions table.

    Stages share data only through the workspace, so a rerun with the same id can skip those
    logged as finished.
    """
    workspace = run.workspace
    new_images = new_pictures(files, folder)

    def setup() -> None:
        set_up_dataset(run, sheet, classes, working_folder)

    def training() -> None:
        data = PictureData(workspace.images.read(), files, classes)
        train_transfer_classifier(run, data, pretrained, schedule, tuned_layers)

    def prediction() -> None:
        network = ModelStore(workspace).load(run_uri(run.run_id))
        predict_folder(run, new_images, network, classes, folder)

    finished = run.finished_stages()
    for stage in (setup, training, prediction):
        if stage.__name__ not in finished:
            with run.stage(stage.__name__):
                stage()
    return workspace.predictions.read()
