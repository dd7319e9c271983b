"""Casualties by person category and location. These are recorded counts, not risk per trip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wreckon.accidents.severity import MIN_GROUP_SIZE
from wreckon.functions.numbers import to_integer, to_number
from wreckon.functions.ratios import percent
from wreckon.functions.sql import aggregate, assign, literal, project
from wreckon.functions.text import fill_missing_label, yes_no
from wreckon.operators.joins import LookupTable
from wreckon.operators.ranking import with_global_row_number
from wreckon.schema import CLASS_COLUMN, FATAL, INDICATORS

_LOCATION_KEY = ("uf", "br", "marco")
_ACCIDENT_METRICS = ("acidentes", "fatais", "feridos", "mortos")


def aggregate_by_person_category(
    persons_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count casualties by role, sex, vehicle type and age band, once per person and dimension."""
    decade_expr = "idade DIV 10 * 10"
    age_band_expr = (
        f"IF(idade >= 80, '80+', concat({decade_expr}, '-', {decade_expr} + 9))"
    )
    dimensions = ["tipo_envolvido", "sexo", "tipo_veiculo", "faixa_etaria"]
    outcome_columns = (*INDICATORS, "sem_estado_fisico")
    long_df = assign(persons_df, faixa_etaria=age_band_expr).unpivot(
        ["id", *outcome_columns], dimensions, "dimensao", "categoria"
    )
    counts_df = aggregate(
        assign(long_df, categoria=fill_missing_label("categoria")),
        ["dimensao", "categoria"],
        pessoas="count(*)",
        ocorrencias="count(DISTINCT id)",
        **{name: f"coalesce(sum({name}), 0)" for name in outcome_columns},
    )

    def percent_of_persons(numerator: str) -> str:
        return f"sign({numerator}) * {percent(f'abs({numerator})', 'pessoas', 2)}"

    return assign(
        counts_df,
        pct_feridos=percent_of_persons("feridos_leves + feridos_graves"),
        pct_mortos=percent_of_persons("mortos"),
        grupo_pequeno=yes_no(f"pessoas < {min_group_size}"),
    )


def find_hotspots(
    base_df: DataFrame, radius: int = 2, min_km: float = 0.1
) -> DataFrame:
    """Find road segments with more accidents than any overlapping segment, ranked per state.

    A segment extends ``radius`` kilometres either side of a kilometre post with an accident and
    needs at least two accidents. Ties go to the lower post. Counts are propagated to neighbouring
    posts by aggregation, so neither a road nor a state has to fit in a single task.
    """
    located_df = project(
        base_df,
        "uf",
        br=to_integer("br"),
        km=to_number("km"),
        acidentes="1L",
        fatais=f"int({CLASS_COLUMN} <=> {literal(FATAL)})",
        **{
            name: f"coalesce({to_integer(f'qtd_{name}')}, 0)"
            for name in ("feridos", "mortos")
        },
    ).filter(f"uf <> '' AND br IS NOT NULL AND km >= {literal(min_km)}")
    sum_exprs = {name: f"sum({name})" for name in _ACCIDENT_METRICS}
    posts_df = aggregate(
        assign(located_df, marco="int(floor(km))"), _LOCATION_KEY, **sum_exprs
    )
    segments_df = aggregate(
        _explode_to_nearby_posts(posts_df, radius),
        _LOCATION_KEY,
        **sum_exprs,
        centred="any(marco = origin)",
    )
    local_max_df = aggregate(
        _explode_to_nearby_posts(
            segments_df.filter("centred AND acidentes >= 2"), 2 * radius
        ),
        _LOCATION_KEY,
        best="max(struct(acidentes, -origin AS lowest, fatais, feridos, mortos))",
    )
    hotspots_df = local_max_df.filter("best.lowest = -marco").select(
        *_LOCATION_KEY, "best.*"
    )
    ranked_df = with_global_row_number(
        hotspots_df.sort("uf", desc("acidentes"), "br", "marco")
    )
    state_offsets = LookupTable(
        aggregate(ranked_df, ["uf"], first="min(position)"), ["uf"]
    )
    state_ranked_df = assign(
        state_offsets.attach(ranked_df), posicao="position - first + 1"
    )
    return project(state_ranked_df, *_LOCATION_KEY, "posicao", *_ACCIDENT_METRICS)


def _explode_to_nearby_posts(locations_df: DataFrame, radius: int) -> DataFrame:
    """Explode each row to one row per post within ``radius``, setting ``marco`` to that post."""
    origins_df = locations_df.withColumnRenamed("marco", "origin")
    return assign(
        origins_df, marco=f"explode(sequence(origin - {radius}, origin + {radius}))"
    )
