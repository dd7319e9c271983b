"""Summary tables of accident severity. Each includes its denominator and flags small groups.

The tables describe recorded accidents; without traffic volumes they cannot measure risk per trip.
Percentages and sort order are computed on aggregated counts, never on accident-level rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wreckon.functions.dates import to_date
from wreckon.functions.numbers import to_integer
from wreckon.functions.ratios import percent
from wreckon.functions.sql import (
    aggregate,
    assign,
    case,
    literal,
    map_lookup,
    to_aliased_columns,
    is_in,
    project,
    text_array,
)
from wreckon.functions.text import components, fill_missing_label, yes_no
from wreckon.schema import (
    CLASS_COLUMN,
    CLASSES,
    TIME_BANDS,
    DAY_PHASES,
    MISSING,
    NO,
    WEEKDAYS,
    YES,
)

MIN_GROUP_SIZE = 200
WEATHER_COLUMN = "condicao_metereologica"
DIMENSIONS = (
    "faixa_horaria",
    WEATHER_COLUMN,
    "tipo_pista",
    "uso_solo",
    "fase_dia",
    "dia_semana",
    "fim_de_semana",
)
SERIES_DIMENSIONS = ("dia_semana", "faixa_horaria", WEATHER_COLUMN)
COMPARED_DIMENSIONS = ("uso_solo", "fim_de_semana", "tipo_pista")
_CATEGORY_SORT_ORDERS = {
    "faixa_horaria": TIME_BANDS,
    "dia_semana": WEEKDAYS,
    "fase_dia": DAY_PHASES,
}
_WEEKEND_LABELS = {NO: "Dia útil", YES: "Fim de semana"}
_SUBTOTAL_LABEL = "'(todos)'"

_HAS_CLASS = f"{CLASS_COLUMN} <> ''"
_KNOWN_CLASS = is_in(CLASS_COLUMN, CLASSES.values())
_CLASS_COUNTS = {
    name: f"count_if({CLASS_COLUMN} = {literal(label)})"
    for name, label in CLASSES.items()
}
_CLASS_SHARES = {f"pct_{name}": percent(name, "total_no_grupo", 2) for name in CLASSES}
_VICTIMS = {
    name: f"coalesce({to_integer(f'qtd_{name}')}, 0)" for name in ("feridos", "mortos")
}
_VICTIM_SUMS = {name: f"sum({name})" for name in _VICTIMS}


def preaggregate(
    base_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count accidents by severity class and ``dimensions`` in a single scan."""
    return aggregate(base_df, [CLASS_COLUMN, *dimensions], acidentes="count(*)")


def class_distribution(preagg_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of each severity class, including missing values."""
    labelled_df = assign(preagg_df, classe=fill_missing_label(CLASS_COLUMN))
    sort_keys = _custom_sort_keys("classe", text_array(CLASSES.values()))
    return project(
        aggregate(labelled_df, ["classe"], acidentes="sum(acidentes)"),
        "classe",
        ordem=f"row_number() OVER (ORDER BY {sort_keys})",
        acidentes="acidentes",
        pct=percent("acidentes", "sum(acidentes) OVER ()", 3),
    )


def compute_class_shares(
    preagg_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the distribution of the three severity classes per category of ``DIMENSIONS``."""
    long_df = _unpivot_dimensions(preagg_df.filter(_HAS_CLASS), DIMENSIONS)
    class_count_exprs = {
        name: f"sum(IF({CLASS_COLUMN} = {literal(label)}, acidentes, 0))"
        for name, label in CLASSES.items()
    }
    counts_df = aggregate(
        assign(long_df, categoria=fill_missing_label("categoria")),
        ["dimensao", "categoria"],
        **class_count_exprs,
        total_no_grupo=" + ".join(class_count_exprs.values()),
    )
    dimension_total = "sum(total_no_grupo) OVER (PARTITION BY dimensao)"
    sort_keys = _custom_sort_keys(
        "categoria", _order_for_dimension(_CATEGORY_SORT_ORDERS)
    )
    return project(
        counts_df,
        "dimensao",
        "categoria",
        ordem=f"row_number() OVER (PARTITION BY dimensao ORDER BY {sort_keys})",
        **{name: name for name in (*CLASSES, "total_no_grupo")},
        **_CLASS_SHARES,
        pct_do_total=percent("total_no_grupo", dimension_total, 2),
        grupo_pequeno=yes_no(f"total_no_grupo < {min_group_size}"),
    )


def compute_volume_series(
    preagg_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count accidents by weekday, time band and weather, excluding small weather groups."""
    is_weather = f"dimensao = {literal(WEATHER_COLUMN)}"
    long_df = _unpivot_dimensions(preagg_df.filter(_HAS_CLASS), SERIES_DIMENSIONS)
    counts_df = aggregate(
        assign(
            long_df.filter(f"{is_weather} OR categoria <> ''"),
            categoria=fill_missing_label("categoria"),
        ),
        ["dimensao", "categoria"],
        acidentes="sum(acidentes)",
    )
    category_sort_keys = _custom_sort_keys(
        "categoria", _order_for_dimension(_CATEGORY_SORT_ORDERS)
    )
    sort_keys = f"IF({is_weather}, acidentes, 0), {category_sort_keys}"
    return project(
        counts_df.filter(f"NOT {is_weather} OR acidentes >= {min_group_size}"),
        "dimensao",
        "categoria",
        ordem=f"row_number() OVER (PARTITION BY dimensao ORDER BY {sort_keys})",
        acidentes="acidentes",
        pct=percent("acidentes", "sum(acidentes) OVER (PARTITION BY dimensao)", 1),
    )


def compare_categories(preagg_df: DataFrame) -> DataFrame:
    """Compute the severity distribution by land use, weekend and lane type, one row per class."""
    long_df = _unpivot_dimensions(
        preagg_df.filter(_KNOWN_CLASS), COMPARED_DIMENSIONS
    ).filter("categoria <> ''")
    counts_df = aggregate(
        long_df, ["dimensao", "categoria", CLASS_COLUMN], acidentes="sum(acidentes)"
    )
    weekend_label = f"IF(dimensao = 'fim_de_semana', {map_lookup('categoria', _WEEKEND_LABELS)}, NULL)"
    category_total = "sum(acidentes) OVER (PARTITION BY dimensao, categoria)"
    return project(
        counts_df,
        "dimensao",
        "categoria",
        classe=CLASS_COLUMN,
        rotulo=f"coalesce({weekend_label}, categoria)",
        acidentes="acidentes",
        total_na_categoria=category_total,
        pct=f"100D * acidentes / {category_total}",
    )


def aggregate_by_layout_component(
    base_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate severity by road layout component, counting an accident under each of its own."""
    layouts_df = aggregate(
        base_df.filter(_KNOWN_CLASS), ["tracado_via"], **_CLASS_COUNTS
    )
    layouts_df = assign(
        layouts_df, parts=f"array_distinct({components('tracado_via')})"
    )
    components_df = assign(
        layouts_df,
        componente=f"explode(IF(size(parts) > 0, parts, {text_array([MISSING])}))",
    )
    counts_df = aggregate(
        components_df,
        ["componente"],
        **{name: f"sum({name})" for name in CLASSES},
        total_no_grupo=f"sum({' + '.join(CLASSES)})",
    )
    return assign(
        counts_df,
        **_CLASS_SHARES,
        grupo_pequeno=yes_no(f"total_no_grupo < {min_group_size}"),
    )


def aggregate_by_state_and_month(
    base_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate severity and victims by state and month, then cube the result for subtotals."""
    classified_df = base_df.filter(_KNOWN_CLASS)
    values_df = project(
        classified_df,
        CLASS_COLUMN,
        uf=fill_missing_label("uf"),
        mes=fill_missing_label("mes"),
        **_VICTIMS,
    )
    state_month_df = aggregate(
        values_df,
        ["uf", "mes"],
        **_CLASS_COUNTS,
        total_no_grupo="count(*)",
        **_VICTIM_SUMS,
    )
    measures = state_month_df.columns[2:]
    grouping_level = (
        "get(array('uf_mes', 'uf', 'mes', 'total'), CAST(grouping_id() AS INT))"
    )
    cube_df = state_month_df.cube("uf", "mes").agg(
        *to_aliased_columns(
            nivel=grouping_level, **{name: f"sum({name})" for name in measures}
        )
    )
    return project(
        cube_df.filter("total_no_grupo > 0"),
        "nivel",
        uf=f"coalesce(uf, {_SUBTOTAL_LABEL})",
        mes=f"coalesce(mes, {_SUBTOTAL_LABEL})",
        **{name: name for name in measures},
        pct_fatais=percent("fatais", "total_no_grupo", 2),
        grupo_pequeno=yes_no(f"total_no_grupo < {min_group_size}"),
    )


def aggregate_by_day_and_state(base_df: DataFrame) -> DataFrame:
    """Aggregate severity and victims by day and state; ``base_df`` may be batch or streaming."""
    values_df = project(
        base_df,
        CLASS_COLUMN,
        dia=to_date("data_inversa"),
        uf=fill_missing_label("uf"),
        **_VICTIMS,
    )
    return aggregate(
        values_df.filter("dia IS NOT NULL"),
        ["dia", "uf"],
        acidentes="count(*)",
        **_CLASS_COUNTS,
        **_VICTIM_SUMS,
    )


def _unpivot_dimensions(preagg_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return preagg_df.unpivot(
        [CLASS_COLUMN, "acidentes"], list(dimensions), "dimensao", "categoria"
    )


def _order_for_dimension(sort_orders: Mapping[str, Sequence[str]]) -> str:
    return case(
        {
            f"dimensao = {literal(name)}": text_array(order)
            for name, order in sort_orders.items()
        }
    )


def _custom_sort_keys(value: str, ordered_values: str) -> str:
    """Build ORDER BY keys that put ``ordered_values`` first, in order, and the rest lexically."""
    return f"nullif(array_position({ordered_values}, {value}), 0) NULLS LAST, {value}"
