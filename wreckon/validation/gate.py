"""Aggregate rule results into verdicts and enforce the data quality gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from wreckon.config import Config
from wreckon.errors import BaseRejectedError
from wreckon.functions.sql import aggregate, case, literal, is_in
from wreckon.sources.tables import create_small_dataframe
from wreckon.validation.audit import Audit
from wreckon.validation.exports import check_headers
from wreckon.validation.rules import (
    CRITICAL,
    FAILED,
    NOT_APPLICABLE,
    PASSED,
    UNVERIFIED,
    WARNING,
    Rulebook,
)

APPROVED = "APROVADA"
APPROVED_WITH_CAVEATS = "APROVADA_COM_RESSALVAS"
REJECTED = "REPROVADA"

# Unverified rules count as failures.
_IS_FAILED_OR_UNVERIFIED = is_in("status", (FAILED, UNVERIFIED))
_IS_CRITICAL = f"severidade = {literal(CRITICAL)}"
_CRITICAL_COUNT = f"count_if({_IS_FAILED_OR_UNVERIFIED} AND {_IS_CRITICAL})"
_WARNING_COUNT = (
    f"count_if({_IS_FAILED_OR_UNVERIFIED} AND severidade = {literal(WARNING)})"
)
_STATUS_COUNTS = {
    status.lower(): f"count_if(status = {literal(status)})"
    for status in (PASSED, FAILED, UNVERIFIED, NOT_APPLICABLE)
}
_VERDICT = case(
    {
        f"{_CRITICAL_COUNT} > 0": literal(REJECTED),
        f"{_WARNING_COUNT} > 0": literal(APPROVED_WITH_CAVEATS),
    },
    otherwise=literal(APPROVED),
)


def verdicts(results: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each file's verdict, rule counts by status, and failed or unverified rules."""
    return aggregate(
        results,
        scope,
        status_global=_VERDICT,
        **_STATUS_COUNTS,
        criticas_falhadas=_collect_rules_where(
            f"{_IS_CRITICAL} AND status = {literal(FAILED)}"
        ),
        criticas_nao_verificadas=_collect_rules_where(
            f"{_IS_CRITICAL} AND status = {literal(UNVERIFIED)}"
        ),
        ressalvas=_collect_rules_where(
            f"NOT {_IS_CRITICAL} AND {_IS_FAILED_OR_UNVERIFIED}"
        ),
        codigo_saida=f"IF({_CRITICAL_COUNT} > 0, 1, 0)",
    )


def count_statuses(results: DataFrame) -> DataFrame:
    """Count files by status and sum the violations in failed files, per rule and severity."""
    violations_sql = f"sum(IF(status = {literal(FAILED)}, violacoes, 0))"
    return aggregate(
        results, ["regra", "severidade"], **_STATUS_COUNTS, violacoes=violations_sql
    )


def evaluate_gate(results: DataFrame) -> DataFrame:
    """Return one row stating whether the dataset passes the gate and which rules block it."""
    return aggregate(
        results,
        linhas="max(IF(regra = 'E005', linhas_avaliadas, NULL))",
        criticas=_CRITICAL_COUNT,
        avisos=_WARNING_COUNT,
        status_global=_VERDICT,
        liberada=f"{_CRITICAL_COUNT} = 0",
        regras_criticas=_collect_rules_where(
            f"{_IS_CRITICAL} AND {_IS_FAILED_OR_UNVERIFIED}"
        ),
    )


def enforce_gate(df: DataFrame, rulebook: Rulebook) -> Row:
    """Audit ``df`` as one file and return the :func:`evaluate_gate` row; raise if rejected."""
    if not set(rulebook.cells) <= set(df.columns):
        raise BaseRejectedError(["E001"])
    (gate_result,) = evaluate_gate(Audit(df, rulebook).results()).collect()
    if not gate_result.liberada:
        raise BaseRejectedError(gate_result.regras_criticas)
    return gate_result


def enforce_header(header: str, config: Config) -> None:
    """Raise if the header line of an export breaks a critical rule, as an exported index does."""
    manifest = create_small_dataframe(
        config.spark, [{"cabecalho": header}], "lote BIGINT, cabecalho STRING"
    )
    (gate_result,) = evaluate_gate(check_headers(manifest, config)).collect()
    if not gate_result.liberada:
        raise BaseRejectedError(gate_result.regras_criticas)


def _collect_rules_where(condition: str) -> str:
    return f"sort_array(collect_list(IF({condition}, regra, NULL)))"
