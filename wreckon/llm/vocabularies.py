"""Locate tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import Broadcast
from pyspark.sql import SparkSession

from wreckon.errors import InputError
from wreckon.sources import files

MAX_FILE_BYTES = 64 * 1024 * 1024


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{name}"


def broadcast_tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file. A path without a URI scheme is treated as local."""
    uri = path if urlsplit(path).scheme else f"file://{Path(path).absolute()}"
    if files.size(spark, files.require_path(spark, uri)) > MAX_FILE_BYTES:
        raise InputError(f"too large for a tokenizer file: {path}")
    return spark.sparkContext.broadcast(files.read_bytes(spark, uri))
