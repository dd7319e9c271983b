"""Run the end-to-end pipeline, from raw file lines to a trained tree, as resumable stages.

Each stage writes to its own folder, which downstream stages read. On completion, a stage writes a
checkpoint with its metrics and a fingerprint of its dependencies: the input file listing or the
upstream run ids, plus the configuration and thresholds it uses. A checkpoint stays valid while its
fingerprint matches, so a change invalidates only the affected stages.
"""

import logging
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wreckon.config import Config
from wreckon.errors import (
    InputError,
    QualityError,
    BaseRejectedError,
    TooFewClassesError,
)
from wreckon.functions.sql import aggregate, is_in
from wreckon.operators.checksums import combine_checksums
from wreckon.plans import (
    analyze,
    clean,
    diagnose,
    export,
    ingest,
    trace,
    train,
    validate,
)
from wreckon.sources import files, provenance
from wreckon.sources.tables import (
    read_table,
    collect_records,
    create_small_dataframe,
    write_table,
)
from wreckon.validation import gate
from wreckon.validation.exports import DELIVERY_RULES
from wreckon.validation.rules import Limits, Rulebook

log = logging.getLogger(__name__)

CONTRACT_VERSION = "1.0.0"

_PROVENANCE_DDL = (
    "etapa STRING, linhas_lidas BIGINT, sha256_arquivos STRING, impressao_base BIGINT, "
    "versao_contrato STRING, impressao_contrato STRING, status_validacao STRING"
)

# Stages in execution order, each mapped to its upstream stages.
STAGE_DEPENDENCIES = {
    "ingestao": (),
    "diagnostico": ("ingestao",),
    "limpeza": ("ingestao",),
    "validacao": ("diagnostico", "limpeza"),
    "analise": ("validacao",),
    "treino": ("validacao",),
}


class StagedRun:
    """A pipeline run that reads raw files or a table of lines at ``source`` and writes to ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        config: Config,
        output: str,
        limits: Limits = Limits(),
        contract_version: str = CONTRACT_VERSION,
    ):
        self.spark = spark
        self.source = source
        self.config = config
        self.output = output
        self.limits = limits
        self.contract_version = contract_version

    def resume(self, stop_after: str | None = None) -> None:
        """Run the pending stages in order; a rejected base table raises :class:`BaseRejectedError`."""
        for stage in STAGE_DEPENDENCIES:
            if self._receipt(stage) is None:
                self.run_stage(stage)
            if stage == stop_after:
                break
        self._require_approval()

    def run_stage(self, stage: str) -> None:
        """Run one stage on its upstream outputs, even if it has already completed."""
        fingerprint = self._basis(stage)
        if fingerprint is None:
            raise InputError(
                f"stage {stage} needs {' and '.join(STAGE_DEPENDENCIES[stage])} to be finished"
            )
        if "validacao" in STAGE_DEPENDENCIES[stage]:
            self._require_approval()
        stage_fn = {
            "ingestao": self._ingest,
            "diagnostico": self._diagnose,
            "limpeza": self._clean,
            "validacao": self._validate,
            "analise": self._analyze,
            "treino": self._train,
        }[stage]
        log.info("stage %s starts", stage)
        files.write_json(self.spark, self._receipt_path(stage), {})
        metrics = stage_fn(f"{self.output}/{stage}")
        summary_folder = f"{self.output}/{stage}" + (
            "/tree" if stage == "treino" else ""
        )
        lineage = self._origin(stage)
        provenance.record_provenance(
            self.spark, summary_folder, self._input, self.config, **lineage
        )
        checkpoint = {
            "run": uuid.uuid4().hex,
            "basis": fingerprint,
            "figures": metrics,
            "origin": lineage,
        }
        files.write_json(self.spark, self._receipt_path(stage), checkpoint)
        log.info("stage %s is finished: %s", stage, metrics)
        if stage == "validacao":
            self._require_approval()

    def figures(self) -> DataFrame:
        """Return the metrics of all completed stages."""
        checkpoints = {stage: self._receipt(stage) for stage in STAGE_DEPENDENCIES}
        rows = (
            {"etapa": stage, "metrica": name, "valor": value}
            for stage, checkpoint in checkpoints.items()
            if checkpoint
            for name, value in checkpoint["figures"].items()
        )
        return create_small_dataframe(
            self.spark, rows, "etapa STRING, metrica STRING, valor BIGINT"
        )

    def origins(self) -> DataFrame:
        """Return the lineage (files, base table, contract, verdict) of each stage with metrics."""
        checkpoints = {stage: self._receipt(stage) for stage in STAGE_DEPENDENCIES}
        rows = (
            {"etapa": stage} | checkpoint["origin"]
            for stage, checkpoint in checkpoints.items()
            if checkpoint and checkpoint["figures"]
        )
        return create_small_dataframe(self.spark, rows, _PROVENANCE_DDL)

    def _origin(self, stage: str) -> dict:
        """Build content-based lineage metadata for a stage that has just run."""
        if stage == "ingestao":
            folder = f"{self.output}/ingestao"
            return {
                "linhas_lidas": files.read_json(self.spark, f"{folder}/summary.json")[
                    "linhas"
                ],
                "sha256_arquivos": combine_checksums(
                    read_table(self.spark, f"{folder}/checksums")
                ),
            }
        ingest_checkpoint = self._receipt("ingestao")
        lineage = ingest_checkpoint["origin"] | {
            "linhas_lidas": ingest_checkpoint["figures"]["linhas"]
        }
        if stage == "diagnostico":
            return lineage
        if stage == "limpeza":
            base_metrics = files.read_json(
                self.spark, f"{self.output}/limpeza/summary.json"
            )
        else:
            base_metrics = clean.compute_base_metrics(self._base())
            lineage["linhas_lidas"] = base_metrics["ocorrencias"]
            lineage["status_validacao"] = self._verdict()["status_global"]
        return lineage | {
            "impressao_base": base_metrics["impressao_base"],
            "versao_contrato": self.contract_version,
            "impressao_contrato": provenance.compute_digest(self.config.digests),
        }

    def _ingest(self, folder: str) -> dict[str, int]:
        write_table(ingest.checksums(self.spark, self.source), f"{folder}/checksums")
        return {
            "linhas": ingest.run_on_path(
                self.spark, self.source, self.config, folder
            ).count()
        }

    def _diagnose(self, folder: str) -> dict[str, int]:
        profile = diagnose.run(self._raw_rows(), self.config, folder)
        return collect_records(aggregate(profile, nulos="sum(nulos)"))[0]

    def _clean(self, folder: str) -> dict[str, int]:
        base = clean.run(self._raw_rows(), self.config, folder)
        export.run(base, self.config, f"{folder}/export")
        reconciliation = self._reconciliation()
        metric_names = (
            "duplicatas",
            "quarentena",
            "mantidas",
            "ocorrencias",
            "pessoas",
        )
        return {name: reconciliation[name] for name in metric_names}

    def _validate(self, folder: str) -> dict[str, int]:
        reconciliation = self._reconciliation()
        rulebook = Rulebook(self.config, self.limits)
        rules, _, violations = validate.run_on_files(
            self.spark,
            f"{self.output}/limpeza/export/text",
            rulebook,
            folder,
            reconciliation,
            multiline=False,
            diagnosis=files.read_json(
                self.spark, f"{self.output}/diagnostico/summary.json"
            ),
        )
        trace.run(violations, self._raw_rows(), rulebook, folder)
        (verdict,) = collect_records(
            gate.evaluate_gate(rules.filter(f"NOT {is_in('regra', DELIVERY_RULES)}"))
        )
        files.write_json(self.spark, f"{folder}/verdict.json", verdict)
        if (
            not reconciliation["reconciliado"]
            or reconciliation["ocorrencias"] != verdict["linhas"]
        ):
            raise QualityError(
                f"{verdict['linhas']} rows written, but cleaning reports {reconciliation}"
            )
        return {"criticas": verdict["criticas"], "avisos": verdict["avisos"]}

    def _analyze(self, folder: str) -> dict[str, int]:
        validation_status = self._verdict()["status_global"]
        return {
            "grupos": analyze.describe(self._base(), validation_status, folder).count()
        }

    def _train(self, folder: str) -> dict[str, int]:
        try:
            summary = train.run(
                self._base(), self.config.model_inputs, None, folder
            ).summary
        except TooFewClassesError:
            return {}
        return {"treino": summary["treino"], "teste": summary["teste"]}

    def _raw_rows(self) -> DataFrame:
        return read_table(self.spark, f"{self.output}/ingestao/rows")

    def _base(self) -> DataFrame:
        return export.read_cleaned_export(
            self.spark, self.config, f"{self.output}/limpeza/export"
        )

    def _reconciliation(self) -> dict:
        return collect_records(
            read_table(self.spark, f"{self.output}/limpeza/reconciliation")
        )[0]

    def _verdict(self) -> dict:
        return files.read_json(self.spark, f"{self.output}/validacao/verdict.json")

    def _require_approval(self) -> None:
        checkpoint = self._receipt("validacao")
        if checkpoint and checkpoint["figures"]["criticas"]:
            raise BaseRejectedError(self._verdict()["regras_criticas"])

    def _receipt(self, stage: str) -> dict | None:
        """Return the stage's checkpoint, or None if it is missing, incomplete or stale."""
        try:
            checkpoint = files.read_json(self.spark, self._receipt_path(stage))
        except InputError:
            return None
        return (
            checkpoint
            if checkpoint and checkpoint.get("basis", "") == self._basis(stage)
            else None
        )

    def _basis(self, stage: str) -> str | None:
        """Return a fingerprint of the stage's dependencies, or None if an upstream stage is pending."""
        upstream = [self._receipt(name) for name in STAGE_DEPENDENCIES[stage]]
        if not all(upstream):
            return None
        config = self.config
        stage_inputs = {
            "ingestao": (self._input, config.dictionary),
            "limpeza": (config.digests, self.contract_version),
            "validacao": self.limits,
        }
        return provenance.compute_digest(
            ([checkpoint["run"] for checkpoint in upstream], stage_inputs.get(stage))
        )

    @cached_property
    def _input(self) -> dict:
        return provenance.fingerprint_input(self.spark, self.source)

    def _receipt_path(self, stage: str) -> str:
        return f"{self.output}/_receipts/{stage}.json"
