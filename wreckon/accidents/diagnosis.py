"""Data quality profiling of raw rows before cleaning. Duplicates are counted; nothing is fixed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wreckon.accidents.standardization import nullify_missing_markers
from wreckon.config import RawField
from wreckon.functions.dates import DAY_FIRST_DATE, ISO_DATE
from wreckon.functions.numbers import to_double, to_integer
from wreckon.functions.ratios import percent, ratio
from wreckon.functions.sql import (
    aggregate,
    assign,
    inline,
    literal,
    map_lookup,
    is_in,
    project,
    struct,
    text_array,
)
from wreckon.functions.text import as_read, full_match, trim_column
from wreckon.operators import duplicates, profiling, rollup
from wreckon.operators.joins import union_all
from wreckon.operators.ranking import top_k_per_group
from wreckon.schema import ACCIDENT_ATTRIBUTES, INDICATORS, RAW_FIELDS
from wreckon.sources import scratch
from wreckon.sources.tables import create_small_dataframe

# Placeholder labels that mean "unknown".
MISSING_VALUE_PLACEHOLDERS = ("Não Informado", "Não Informada", "Ignorado", "Inválido")
NULL_LABEL = "<AUSENTE>"

ACCIDENT_KEY = ("id",)
PERSON_KEY = ("id", "pesid")
ROW_KEY = ("id", "pesid", "causa_acidente", "ordem_tipo_acidente")

# Grouping keys from finest to coarsest grain, with the metrics computed at each grain.
_AGGREGATES_BY_KEY = {
    (*ROW_KEY, "digest"): {"grupos": "int(count(*) > 1)", "duplicatas": "count(*) - 1"},
    ROW_KEY: {"combinacoes_distintas": "1"},
    PERSON_KEY: {"pares_distintos": "1"},
    ACCIDENT_KEY: {"ids_distintos": "int(id IS NOT NULL)"},
}

DATE_AND_AGE_FIELDS = ("data_inversa", "idade")
NUMERIC_FIELDS = ("idade", "km", "ano_fabricacao_veiculo", "latitude", "longitude")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def unpivot_raw_fields(
    raw_df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` to long format and apply ``as_read`` to the values."""
    return assign(profiling.melt(raw_df, fields, keep), valor=as_read("valor"))


def get_field_patterns(dictionary: Sequence[RawField]) -> dict[str, str]:
    """Return the validation regex of each field that defines one."""
    return {
        field.name: field.pattern for field in dictionary if field.pattern is not None
    }


def categorical(dictionary: Sequence[RawField]) -> list[str]:
    """Return the names of the categorical fields."""
    return [field.name for field in dictionary if field.categorical]


def compute_value_counts(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``frequencia`` and ``first_line`` for each field and value, including nulls."""
    return aggregate(
        unpivot_raw_fields(raw_df, fields, keep=["linha_origem"]),
        ["coluna", "valor"],
        frequencia="count(*)",
        first_line="min(linha_origem)",
    )


def profile_columns(
    raw_df: DataFrame,
    dictionary: Sequence[RawField],
    counts_df: DataFrame,
    counted_fields: Sequence[str],
) -> DataFrame:
    """Profile each field's nulls, cardinality, invalid formats, untrimmed values and placeholders.

    ``counted_fields``, which include the categorical fields, are checked once per distinct value
    using :func:`compute_value_counts` output. The rest are checked row by row, without a shuffle.
    """
    uncounted_fields = [
        field.name for field in dictionary if field.name not in counted_fields
    ]
    zero_count_rows = [{"coluna": field.name, "frequencia": 0} for field in dictionary]
    long_df = union_all(
        counts_df,
        assign(unpivot_raw_fields(raw_df, uncounted_fields), frequencia="1L"),
        create_small_dataframe(
            raw_df.sparkSession, zero_count_rows, "coluna STRING, frequencia BIGINT"
        ),
    )
    totals_df = aggregate(
        long_df,
        ["coluna"],
        **profiling.defect_counts(get_field_patterns(dictionary), weight="frequencia"),
        distintos="count_if(frequencia > 0)",
        tokens_de_ausencia=f"sum(IF({is_in('valor', MISSING_VALUE_PLACEHOLDERS)}, frequencia, 0))",
    )
    return project(
        totals_df,
        "coluna",
        nivel=map_lookup("coluna", {field.name: field.level for field in dictionary}),
        nao_nulos="linhas - nulos",
        nulos="nulos",
        pct_nulos=f"coalesce({percent('nulos', 'linhas', 4)}, 0)",
        valores_distintos=f"IF({is_in('coluna', categorical(dictionary))}, distintos, NULL)",
        formato_invalido="formato_invalido",
        com_espaco_nas_bordas="com_espaco_nas_bordas",
        tokens_de_ausencia="tokens_de_ausencia",
    )


def category_frequencies(counts_df: DataFrame, total_rows: int) -> DataFrame:
    """Return each value's frequency and percentage of all rows from :func:`compute_value_counts`."""
    pct_expr = percent("frequencia", f"{total_rows}L", 4)
    return project(
        _with_null_label(counts_df), "coluna", "valor", "frequencia", pct=pct_expr
    )


def get_top_categories(counts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values per field, breaking ties by first occurrence."""
    top_df = top_k_per_group(
        _with_null_label(counts_df), ["coluna"], ["frequencia DESC", "first_line"], k
    )
    return top_df.selectExpr(
        "coluna", "rank AS posicao", "valor", "frequencia", "group_size AS distintos"
    )


def find_format_failures(
    raw_df: DataFrame, dictionary: Sequence[RawField], k: int = 5
) -> DataFrame:
    """Return the first ``k`` malformed values and the failure count for each field with a pattern."""
    patterns = get_field_patterns(dictionary)
    long_df = profiling.melt(raw_df, list(patterns), keep=["linha_origem"])
    failures_df = long_df.filter(
        f"{profiling.is_malformed(patterns)} AND {as_read('valor')} IS NOT NULL"
    )
    return project(
        top_k_per_group(failures_df, ["coluna"], ["linha_origem"], k),
        "coluna",
        ordem="rank",
        linha_origem="linha_origem",
        valor=trim_column("valor"),
        falhas="group_size",
    )


def compute_key_stats(raw_df: DataFrame, *keys: Sequence[str]) -> DataFrame:
    """Return one row of statistics for the given nested grouping keys (all of them by default).

    Each aggregation runs on the already reduced output of the previous one.
    """
    indicator_exprs = {name: f"coalesce({to_integer(name)}, 0)" for name in INDICATORS}
    per_person_exprs = {f"once_{name}": expr for name, expr in indicator_exprs.items()}
    additive_metrics = (
        {"linhas": "1L"}
        | {f"all_{name}": expr for name, expr in indicator_exprs.items()}
        | per_person_exprs
    )
    stats_df = project(
        raw_df,
        digest=duplicates.row_hash_sql(RAW_FIELDS, as_read),
        first_line="linha_origem",
        **{name: as_read(name) for name in ROW_KEY},
        **additive_metrics,
    )
    for key in keys or _AGGREGATES_BY_KEY:
        agg_exprs = {name: f"sum({name})" for name in additive_metrics} | {
            "first_line": "min(first_line)"
        }
        if "pesid" in key:
            agg_exprs |= {
                name: f"min_by({name}, first_line)" for name in per_person_exprs
            }
        stats_df = aggregate(stats_df, key, **_AGGREGATES_BY_KEY[key], **agg_exprs)
        additive_metrics |= _AGGREGATES_BY_KEY[key]
    return aggregate(
        stats_df, **{name: f"coalesce(sum({name}), 0)" for name in additive_metrics}
    )


def profile_grain(
    raw_df: DataFrame, key_stats_df: DataFrame | None = None
) -> DataFrame:
    """Compute exact distinct counts of accidents, persons and person-cause-event combinations.

    Pass ``key_stats_df`` to reuse an existing :func:`compute_key_stats` result.
    """
    return project(
        (
            compute_key_stats(raw_df, ROW_KEY, PERSON_KEY, ACCIDENT_KEY)
            if key_stats_df is None
            else key_stats_df
        ),
        "linhas",
        "ids_distintos",
        "pares_distintos",
        "combinacoes_distintas",
        linhas_por_ocorrencia=ratio("linhas", "ids_distintos", 3),
    )


def profile_dates_and_ages(counts_df: DataFrame) -> DataFrame:
    """Profile the observed date formats, the date range and the frequency of negative age codes.

    ``counts_df`` is :func:`compute_value_counts` output that covers ``DATE_AND_AGE_FIELDS``.
    """
    values_df = project(
        counts_df,
        "frequencia",
        day=f"IF(coluna = 'data_inversa', {trim_column('valor')}, NULL)",
        age=f"IF(coluna = 'idade', {to_integer('valor')}, NULL)",
    )

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(frequencia) FILTER (WHERE {condition}), 0)"

    is_iso = full_match("day", ISO_DATE)
    is_day_first = full_match("day", DAY_FIRST_DATE)
    return aggregate(
        values_df,
        formato_iso=count_rows_where(is_iso),
        formato_br=count_rows_where(is_day_first),
        outros=count_rows_where(f"NOT ({is_iso} OR {is_day_first})"),
        minima_texto="min(day)",
        maxima_texto="max(day)",
        idade_menos_um=count_rows_where("age = -1"),
        idade_outra_negativa=count_rows_where("age < -1"),
    )


def find_key_conflicts(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Count the ids with conflicting values per accident attribute and list the ``k`` smallest."""
    columns = ("id", *ACCIDENT_ATTRIBUTES)
    variants_df = nullify_missing_markers(project(raw_df, *columns).distinct(), columns)
    consolidated_df = rollup.consolidate_values(
        variants_df, ["id"], ACCIDENT_ATTRIBUTES
    )
    consolidated_df = scratch.materialize(project(consolidated_df, "id", "conflicts"))
    conflicts_df = project(consolidated_df, "id", coluna="explode(conflicts)")
    group_count_df = aggregate(consolidated_df, grupos="count(*)")
    combined_df = union_all(
        project(
            group_count_df,
            "grupos",
            coluna=f"explode({text_array(ACCIDENT_ATTRIBUTES)})",
        ),
        top_k_per_group(conflicts_df, ["coluna"], ["id ASC NULLS LAST"], k),
    )
    return aggregate(
        combined_df,
        ["coluna"],
        grupos="max(grupos)",
        grupos_com_conflito="coalesce(max(group_size), 0)",
        exemplos_id="sort_array(collect_list(id))",
    )


def find_exact_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find groups of exact duplicate rows, comparing all field values rather than hashes."""
    duplicate_groups_df = duplicates.find_duplicate_groups(
        nullify_missing_markers(raw_df, ["id"]),
        RAW_FIELDS,
        keys=["id"],
        read=as_read,
        primeira_linha="min(linha_origem)",
        ultima_linha="max(linha_origem)",
    )
    return project(
        duplicate_groups_df,
        "primeira_linha",
        "ultima_linha",
        "id",
        copias="copies",
        excedentes="copies - 1",
    )


def measure_victim_overcount(
    raw_df: DataFrame, key_stats_df: DataFrame | None = None
) -> DataFrame:
    """Compare each indicator's sum over all rows with its sum after deduplicating by person.

    Pass ``key_stats_df`` to reuse an existing :func:`compute_key_stats` result.
    """
    key_stats_df = (
        compute_key_stats(raw_df, PERSON_KEY) if key_stats_df is None else key_stats_df
    )
    unpivot_expr = inline(
        struct(
            medida=literal(name),
            soma_ingenua=f"all_{name}",
            soma_por_pessoa=f"once_{name}",
        )
        for name in INDICATORS
    )
    sums_df = key_stats_df.selectExpr(unpivot_expr, "pares_distintos AS pares")
    return assign(sums_df, fator="try_divide(soma_ingenua, soma_por_pessoa)")


def measure_fan_out(raw_df: DataFrame) -> DataFrame:
    """Measure row fan-out per accident id, with deaths counted by row and by distinct person."""
    entity_columns = ("pesid", "causa_acidente", "tipo_acidente")
    values_df = project(
        raw_df,
        "linha_origem",
        **{name: as_read(name) for name in ("id", *entity_columns)},
        death=f"{trim_column('mortos')} <=> '1'",
    )
    entities_df = rollup.aggregate_by_entity(
        values_df.filter("id IS NOT NULL"),
        "id",
        entity_columns,
        lines="count(*)",
        deaths="count_if(death)",
        dead="min_by(death, linha_origem)",
    )
    return aggregate(
        entities_df,
        ["id"],
        linhas_brutas="sum(IF(entity = 'pesid', lines, 0))",
        pessoas_distintas="count_if(entity = 'pesid')",
        causas_distintas="count(causa_acidente)",
        tipos_distintos="count(tipo_acidente)",
        mortos_somando_linhas="sum(IF(entity = 'pesid', deaths, 0))",
        mortos_por_pessoa_distinta="count_if(entity = 'pesid' AND dead)",
    )


def find_most_overcounted_accident(
    raw_df: DataFrame, min_rows: int = 4, max_rows: int = 8
) -> DataFrame:
    """Find the accident with the largest death overcount among those small enough to inspect."""
    candidates_df = project(
        measure_fan_out(raw_df).filter(
            f"linhas_brutas BETWEEN {min_rows} AND {max_rows}"
        ),
        "id",
        "linhas_brutas",
        "mortos_somando_linhas",
        "mortos_por_pessoa_distinta",
        ganho="mortos_somando_linhas - mortos_por_pessoa_distinta",
    )
    size_if_no_overcount = F.expr("IF(ganho > 0, 0, linhas_brutas)")
    return candidates_df.orderBy(
        desc("ganho"), size_if_no_overcount.desc(), "id"
    ).limit(1)


def estimate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Estimate the cardinality of each field and of the two composite keys that show the grain."""
    key_exprs = {
        name: f"CAST({duplicates.row_content_sql(key)} AS STRING)"
        for name, key in (("pares", PERSON_KEY), ("combinacoes", ROW_KEY))
    }
    keyed_df = assign(nullify_missing_markers(raw_df, ROW_KEY), **key_exprs)
    columns = (*RAW_FIELDS, *key_exprs)
    long_df = assign(
        unpivot_raw_fields(keyed_df, columns), valor="CAST(valor AS BINARY)"
    )
    column_names_df = create_small_dataframe(
        raw_df.sparkSession, ({"coluna": name} for name in columns), "coluna STRING"
    )
    return profiling.approx_distinct(union_all(long_df, column_names_df))


def estimate_frequent_values(
    raw_df: DataFrame, dictionary: Sequence[RawField]
) -> DataFrame:
    """Estimate which values of non-categorical fields occur in roughly 1% of rows or more.

    The threshold is midway between 0.5% and 1%, leaving ample margin for sketch error either way.
    """
    fields = [field.name for field in dictionary if not field.categorical]
    return profiling.approx_frequent(unpivot_raw_fields(raw_df, fields), share=0.0075)


def estimate_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate percentiles of ages, kilometres, vehicle years and coordinates."""
    numeric_df = assign(
        profiling.melt(raw_df, NUMERIC_FIELDS), valor=to_double("valor")
    )
    return profiling.approx_quantiles(numeric_df, PERCENTILES)


def _with_null_label(counts_df: DataFrame) -> DataFrame:
    return aggregate(
        assign(counts_df, valor=f"coalesce(valor, {literal(NULL_LABEL)})"),
        ["coluna", "valor"],
        frequencia="sum(frequencia)",
        first_line="min(first_line)",
    )
