"""Provenance metadata linking a result to the input and configuration that produced it."""

import hashlib
from typing import Any

from pyspark.sql import SparkSession

from wreckon.config import Config
from wreckon.sources import files


def compute_digest(value: Any) -> str:
    """Return the SHA-256 digest of a value made of tuples, dataclasses, numbers and strings."""
    return hashlib.sha256(repr(value).encode()).hexdigest()


def fingerprint_input(spark: SparkSession, path: str) -> dict:
    """Fingerprint an input by its file names, sizes and modification times, without reading it."""
    entries = files.list_files(spark, files.require_path(spark, path))
    return {
        "caminho": path,
        "arquivos": len(entries),
        "tamanho_bytes": sum(entry.size for entry in entries),
        "listagem_sha256": compute_digest(entries),
    }


def record_provenance(
    spark: SparkSession, folder: str, source: dict, config: Config, **metadata
) -> None:
    """Add provenance under ``origem`` to the summary and model files in ``folder``.

    Records ``source``, the configuration and any extra ``metadata``. If the job wrote no summary,
    one is created with only the provenance.
    """
    provenance = {
        "entrada": source,
        "contrato": {"caminho": config.folder, "sha256": config.digests},
    }
    for path in {
        f"{folder}/summary.json",
        *files.matching(spark, f"{folder}/model.json"),
    }:
        document = files.read_json(spark, path) if files.exists(spark, path) else {}
        files.write_json(spark, path, document | {"origem": provenance | metadata})
