"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wreckon.errors import InputError
from wreckon.sources import files
from wreckon.sources.tables import write_table

_FOLDERS_TO_CLEAN_UP: ContextVar[list[str]] = ContextVar("folders_to_release")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wreckon-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this application's checkpoint subfolder."""
    app_id = spark.sparkContext.applicationId
    folder = (
        f"{get_checkpoint_folder(spark)}/wreckon-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
    _FOLDERS_TO_CLEAN_UP.get([]).append(folder)
    return folder


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. They must not be read later."""
    token = _FOLDERS_TO_CLEAN_UP.set(created_folders := [])
    try:
        yield
    finally:
        _FOLDERS_TO_CLEAN_UP.reset(token)
        for folder in created_folders:
            files.delete(spark, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch table that multiple readers can prune and scan."""
    return write_table(frame, new_scratch_path(frame.sparkSession, "stage"))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, preserving its partitions and the row order within them."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()
