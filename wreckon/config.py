"""Configuration tables for all jobs: data dictionary, category maps, contract columns and rules."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from io import BytesIO
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from wreckon.errors import InputError
from wreckon.sources import files

DEFAULT_FOLDER = f"file://{Path(__file__).resolve().with_name('defaults')}"

TABLES = ("raw_dictionary", "category_maps", "contract_columns", "contract_rules")

# Configuration is compiled into query plans, so larger tables are rejected.
MAX_TABLE_BYTES = 4 * 1024 * 1024

# Column roles that leak the target or the record's origin and must never be used as features.
LEAKING_ROLES = frozenset(
    {
        "alvo",
        "desfecho_agregado",
        "sinalizador",
        "identificador",
        "metadado_origem",
        "contexto_apurado",
        "contexto_agregado",
    }
)


@dataclass(frozen=True)
class RawField:
    """The data dictionary entry for a field in the raw files."""

    name: str
    level: str
    categorical: bool
    pattern: str | None
    absence_tokens: tuple[str, ...]
    spellings: tuple[str, ...]


@dataclass(frozen=True)
class ColumnSpec:
    """Quality contract constraints for one column of the cleaned base table."""

    name: str
    kind: str
    role: str
    nullable: bool
    severity: str
    pattern: str | None = None
    minimum: float | None = None
    maximum: float | None = None
    domain: tuple[str, ...] | None = None
    input_order: int | None = None


@dataclass(frozen=True)
class RuleSpec:
    """The severity and required columns of a contract rule."""

    severity: str
    columns: tuple[str, ...]


class Config:
    """The configuration tables in ``folder``, each stored as ``NAME.parquet`` or ``NAME.jsonl``.

    Tables are loaded lazily, so a job requires only the tables it uses.
    """

    def __init__(self, spark: SparkSession, folder: str = DEFAULT_FOLDER):
        self.spark = spark
        self.folder = folder

    @cached_property
    def dictionary(self) -> tuple[RawField, ...]:
        """The raw fields in file order."""
        records = self._records(
            "raw_dictionary", ("coluna", "posicao", "nivel", "categorica")
        )
        return tuple(
            RawField(
                name=record["coluna"],
                level=record["nivel"],
                categorical=record["categorica"],
                pattern=record.get("padrao"),
                absence_tokens=tuple(record.get("tokens_ausencia") or ()),
                spellings=tuple(record.get("grafias") or ()),
            )
            for record in sorted(records, key=lambda record: record["posicao"])
        )

    @cached_property
    def category_maps(self) -> dict[str, dict[str, str]]:
        """The canonical labels of each mapped field, keyed by normalized spelling."""
        maps: dict[str, dict[str, str]] = {}
        for record in self._records("category_maps", ("coluna", "chave", "rotulo")):
            maps.setdefault(record["coluna"], {})[record["chave"]] = record["rotulo"]
        return maps

    @cached_property
    def columns(self) -> tuple[ColumnSpec, ...]:
        """The contract's columns in export order."""
        required_fields = (
            "coluna",
            "posicao",
            "tipo",
            "papel",
            "nulo_permitido",
            "severidade",
        )
        records = self._records("contract_columns", required_fields)
        return tuple(
            ColumnSpec(
                name=record["coluna"],
                kind=record["tipo"],
                role=record["papel"],
                nullable=record["nulo_permitido"],
                severity=record["severidade"],
                pattern=record.get("padrao"),
                minimum=record.get("minimo"),
                maximum=record.get("maximo"),
                domain=(
                    None if record.get("dominio") is None else tuple(record["dominio"])
                ),
                input_order=record.get("ordem_entrada"),
            )
            for record in sorted(records, key=lambda record: record["posicao"])
        )

    @cached_property
    def rules(self) -> dict[str, RuleSpec]:
        """The contract's structural, temporal, cross-field and modelling rules by name."""
        records = self._records("contract_rules", ("regra", "severidade"))
        return {
            record["regra"]: RuleSpec(
                record["severidade"], tuple(record.get("colunas") or ())
            )
            for record in records
        }

    @cached_property
    def model_inputs(self) -> tuple[str, ...]:
        """The allow-list of model features, in the configured order."""
        feature_columns = [
            column for column in self.columns if column.input_order is not None
        ]
        leaking_columns = [
            column.name for column in feature_columns if column.role in LEAKING_ROLES
        ]
        if leaking_columns:
            raise InputError(
                f"the contract allows inputs that leak: {', '.join(leaking_columns)}"
            )
        return tuple(
            column.name
            for column in sorted(feature_columns, key=lambda spec: spec.input_order)
        )

    @cached_property
    def digests(self) -> dict[str, str]:
        """The SHA-256 of each existing table's rows, used as a format-independent version."""

        def hash_table(table: str) -> str:
            json_rows = (
                json.dumps(
                    {key: row[key] for key in sorted(row) if row[key] is not None}
                )
                for row in self._records(table, ())
            )
            return hashlib.sha256("\n".join(sorted(json_rows)).encode()).hexdigest()

        return {table: hash_table(table) for table in TABLES if self._path(table)}

    def revised(self, **overrides: Mapping) -> "Config":
        """Return a copy with per-column attribute overrides, for evaluating a proposed contract."""
        revised_config = copy(self)
        revised_config.columns = tuple(
            replace(column, **overrides.get(column.name, {})) for column in self.columns
        )
        return revised_config

    def _path(self, table: str) -> str | None:
        candidates = (
            f"{self.folder}/{table}.{extension}" for extension in ("parquet", "jsonl")
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def _records(self, table: str, required_fields: Sequence[str]) -> list[dict]:
        path = self._path(table)
        if path is None:
            raise InputError(f"configuration table {table} not found in {self.folder}")
        if files.size(self.spark, path) > MAX_TABLE_BYTES:
            raise InputError(f"{path} is too large for a configuration table")
        try:
            records = (
                self._parquet(path)
                if path.endswith(".parquet")
                else self._json_lines(path)
            )
        except (TypeError, ValueError) as error:
            raise InputError(f"{path} is unreadable: {error}") from error
        for name in required_fields:
            if any(record.get(name) is None for record in records):
                raise InputError(f"{path} has a row without {name}")
        return records

    def _parquet(self, path: str) -> list[dict]:
        is_file = files.is_file(self.spark, path)
        part_files = [path] if is_file else files.matching(self.spark, f"{path}/[!_.]*")
        readers = (
            pq.ParquetFile(BytesIO(files.read_bytes(self.spark, part)))
            for part in part_files
        )
        return [record for reader in readers for record in reader.read().to_pylist()]

    def _json_lines(self, path: str) -> list[dict]:
        lines = files.read_bytes(self.spark, path).splitlines()
        return [dict(json.loads(line)) for line in lines if line.strip()]
