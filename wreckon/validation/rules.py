"""Content validation rules, built from the data quality contract.

Rules come in six families: key (E005-E008), column (C), temporal (T), count and derived (X), and
eligibility (M402-M405). Header and reconciliation rules apply to the delivered file rather than
its content and are defined in :mod:`wreckon.validation.exports`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from wreckon.config import ColumnSpec, Config
from wreckon.errors import InputError
from wreckon.functions.sql import (
    assign,
    case,
    compute_once,
    literal,
    names_where,
    is_in,
    quoted,
    text_array,
)
from wreckon.schema import (
    BASE_COLUMNS,
    CLASS_COLUMN,
    TIME_BANDS,
    FATAL,
    INJURED,
    NO,
    NO_VICTIMS,
    WEEKDAYS,
    WEEKEND,
    YES,
)
from wreckon.validation.cells import (
    TYPE_PATTERNS,
    ParsedColumns,
    fails_pattern,
    equals_label,
    is_blank,
    is_empty,
    is_non_empty,
    is_padded,
    is_well_formed,
)

CRITICAL, WARNING, INFORMATIVE = SEVERITIES = ("critico", "aviso", "informativo")
PASSED = "PASSOU"
FAILED = "FALHOU"
UNVERIFIED = "NAO_VERIFICADA"
NOT_APPLICABLE = "NAO_APLICAVEL"

FAMILIES = ("key", "column", "temporal", "count", "derived", "eligibility")

# Cross-row rules, which require a group-by to count violations.
REPEATED_ID = "E007"
REPEATED_ROW = "E008"
THIN_CLASS = "M404"

# Counters that are inputs to rules rather than rules themselves.
ROWS = "rows"
DATED_ROWS = "dated rows"
ELIGIBLE_ROWS = "eligible rows"


@dataclass(frozen=True)
class Limits:
    """Thresholds not defined in the contract. ``audit_day`` defaults to today."""

    audit_day: date | None = None
    period: tuple[date, date] = (date(2025, 1, 1), date(2025, 12, 31))
    min_km: float = 0.1
    min_class_support: int = 30


def build_flag_count_sql(name: str) -> str:
    """Build SQL for the number of rows in the audited file flagged with ``name``."""
    return f"coalesce(try_element_at(tallies, {literal(name)}), 0)"


@dataclass(frozen=True)
class Rule:
    """A single validation rule.

    ``broken_by`` is the SQL predicate that detects violations of a row-level rule. By default a
    rule evaluates every row, counts the rows flagged with its name, and fails if there are any;
    ``evaluated``, ``violations`` and ``status`` override that with SQL based on
    :func:`build_flag_count_sql`.
    """

    name: str
    severity: str
    columns: tuple[str, ...]
    description: str
    broken_by: str | None = None
    evaluated: str | None = None
    violations: str | None = None
    status: str | None = None


def build_contract_rule(
    config: Config,
    name: str,
    description: str,
    predicate: str | None = None,
    **overrides: str,
) -> Rule:
    """Build a rule with the severity and required columns defined in the contract."""
    if name not in config.rules:
        raise InputError(f"the contract does not list rule {name}")
    spec = config.rules[name]
    return Rule(name, spec.severity, spec.columns, description, predicate, **overrides)


class Rulebook:
    """The rules of the selected families, with the parsed columns and counters they require."""

    def __init__(
        self,
        config: Config,
        limits: Limits = Limits(),
        families: Sequence[str] = FAMILIES,
    ):
        self.config = config
        self.limits = limits
        self.readings = ParsedColumns()
        self.counters = {ROWS: "TRUE"}
        self.cells = BASE_COLUMNS
        if "column" in families:
            self.cells = tuple(column.name for column in config.columns)
        self._form_rules: list[str] = []
        builders = {
            "key": self._key_rules,
            "column": self._column_rules,
            "temporal": self._temporal_rules,
            "count": self._count_rules,
            "derived": self._derived_rules,
            "eligibility": self._eligibility_rules,
        }
        self.rules = {
            rule.name: rule for family in families for rule in builders[family]()
        }

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each row's violated row-level rules (``regras``) and the ``counters`` it increments.

        Most rules are format checks, which run only on rows that are not well formed.
        """
        predicates = {
            name: rule.broken_by for name, rule in self.rules.items() if rule.broken_by
        }
        counters = {
            name: predicate
            for name, predicate in self.counters.items()
            if name not in predicates
        }
        format_violations = names_where(
            {name: predicates.pop(name) for name in self._form_rules}
        )
        if self._form_rules:
            format_violations = f"IF({is_well_formed(self.config.columns)}, array(), {format_violations})"
        return compute_once(
            assign(self.readings.add_to(df), _of_form=format_violations),
            regras=f"concat(_of_form, {names_where(predicates)})",
            counters=names_where(counters),
        )

    def _rule(
        self,
        name: str,
        description: str,
        predicate: str | None = None,
        **overrides: str,
    ) -> Rule:
        return build_contract_rule(
            self.config, name, description, predicate, **overrides
        )

    def _key_rules(self) -> Iterator[Rule]:
        yield self._rule(
            "E005",
            "The base has rows.",
            violations=f"IF({build_flag_count_sql(ROWS)} = 0, 1, 0)",
        )
        yield self._rule("E006", "Every row has an id.", is_blank("id"))
        yield self._rule(REPEATED_ID, "No id occurs twice.")
        yield self._rule(REPEATED_ROW, "No row is repeated in full.")

    def _column_rules(self) -> Iterator[Rule]:
        for spec in self.config.columns:
            columns = (spec.name,)
            for code, description, predicate in self._form_checks(spec):
                name = f"{code}-{spec.name}"
                if code == "C10" and spec.nullable:
                    self.counters[name] = self.readings.absence(spec.name)
                    yield Rule(
                        name,
                        INFORMATIVE,
                        columns,
                        "May be empty.",
                        status=literal(PASSED),
                    )
                else:
                    self._form_rules.append(name)
                    severity = WARNING if code == "C11" else spec.severity
                    yield Rule(name, severity, columns, description, predicate)
            for code, description, predicate in self._value_checks(spec):
                yield Rule(
                    f"{code}-{spec.name}",
                    spec.severity,
                    columns,
                    description,
                    predicate,
                )

    def _form_checks(self, spec: ColumnSpec) -> Iterator[tuple[str, str, str]]:
        """Yield a column's format checks. A category column without a domain accepts any label."""
        name = spec.name
        yield "C10", "Is never empty.", is_empty(name)
        yield "C11", "Has no edge spaces.", is_padded(name)
        if spec.kind in TYPE_PATTERNS:
            type_mismatch = fails_pattern(name, TYPE_PATTERNS[spec.kind])
            yield "C30", f"Is written as {spec.kind}.", type_mismatch
        if spec.kind == "categoria":
            allowed = (
                "TRUE"
                if spec.domain is None
                else is_in(quoted(name), (*spec.domain, ""))
            )
            yield "C50", "Is one of the allowed labels.", f"NOT {allowed}"

    def _value_checks(self, spec: ColumnSpec) -> Iterator[tuple[str, str, str]]:
        name = spec.name
        if spec.pattern is not None:
            yield "C20", f"Matches {spec.pattern}.", fails_pattern(name, spec.pattern)
        bounds = {"<": spec.minimum, ">": spec.maximum}
        bounds = {
            op: literal(bound) for op, bound in bounds.items() if bound is not None
        }
        if bounds and spec.kind in TYPE_PATTERNS:
            parse = (
                self.readings.integer
                if spec.kind == "inteiro"
                else self.readings.number
            )
            out_of_range = " OR ".join(
                f"{parse(name)} {op} {bound}" for op, bound in bounds.items()
            )
            yield "C40", "Lies within its bounds.", out_of_range
        if spec.kind == "categoria_multivalorada":
            parts = self.readings.components(name)
            allowed = parts if spec.domain is None else text_array(spec.domain)
            out_of_domain = f"size(array_except({parts}, {allowed})) > 0"
            yield "C51", "Has only allowed components.", out_of_domain
            unsorted = (
                f"size({parts}) > 1 AND {parts} <> sort_array(array_distinct({parts}))"
            )
            yield "C52", "Is sorted without repeats.", unsorted

    def _temporal_rules(self) -> Iterator[Rule]:
        event_date = self.readings.date("data_inversa")
        hour = self.readings.hour("horario")
        start_date, end_date = map(literal, self.limits.period)
        audit_date = literal(self.limits.audit_day or date.today())
        self.counters[DATED_ROWS] = f"{event_date} IS NOT NULL"
        date_overrides = {
            "evaluated": f"IF({build_flag_count_sql(DATED_ROWS)} = 0, 0, {build_flag_count_sql(ROWS)})",
            "status": f"IF({build_flag_count_sql(DATED_ROWS)} = 0, {literal(UNVERIFIED)}, NULL)",
        }
        invalid_date = f"{is_non_empty('data_inversa')} AND {event_date} IS NULL"
        out_of_range = f"{event_date} < {start_date} OR {event_date} > {end_date}"
        invalid_time = f"{is_non_empty('horario')} AND {hour} IS NULL"
        yield self._rule("T201", "Dates are real.", invalid_date)
        yield self._rule(
            "T202", "Dates lie in the declared period.", out_of_range, **date_overrides
        )
        yield self._rule(
            "T203",
            "No date is in the future.",
            f"{event_date} > {audit_date}",
            **date_overrides,
        )
        yield self._rule("T204", "Times are possible.", invalid_time)

    def _count_rules(self) -> Iterator[Rule]:
        (
            people,
            uninjured,
            minor_injuries,
            serious_injuries,
            injured,
            deaths,
            unknown,
            vehicles,
        ) = (
            self.readings.integer(f"qtd_{name}")
            for name in (
                "pessoas",
                "ilesos",
                "feridos_leves",
                "feridos_graves",
                "feridos",
                "mortos",
                "estado_fisico_nao_informado",
                "veiculos",
            )
        )
        km = self.readings.number("km")
        out_of_bounds_predicates = [
            f"{self.readings.number(column.name)} {op} {literal(bound)}"
            for column in self.config.columns
            if column.name in ("latitude", "longitude")
            for op, bound in (("<", column.minimum), (">", column.maximum))
            if bound is not None
        ]
        outcome_total = f"{uninjured} + {minor_injuries} + {serious_injuries} + {deaths} + {unknown}"
        yield self._rule(
            "X301",
            "People equal the sum of their outcomes.",
            f"{people} IS NOT NULL AND NOT ({people} <=> {outcome_total})",
        )
        yield self._rule(
            "X302",
            "The injured equal the lightly plus the badly hurt.",
            f"({injured} = {minor_injuries} + {serious_injuries}) IS NOT TRUE",
        )
        yield self._rule(
            "X303",
            "An accident without victims has no injured and no dead.",
            f"{equals_label(CLASS_COLUMN, NO_VICTIMS)} AND ({injured} > 0 OR {deaths} > 0)",
        )
        yield self._rule(
            "X304",
            "A fatal accident has a death.",
            f"{equals_label(CLASS_COLUMN, FATAL)} AND {deaths} < 1",
        )
        yield self._rule(
            "X305",
            "An accident with injured has some, and no dead.",
            f"{equals_label(CLASS_COLUMN, INJURED)} AND ({injured} < 1 OR {deaths} > 0)",
        )
        yield self._rule(
            "X312",
            "The kilometre reaches its minimum.",
            f"{km} < {literal(self.limits.min_km)}",
        )
        yield self._rule("X313", "An accident has a vehicle.", f"{vehicles} < 1")
        yield self._rule(
            "X314",
            "Coordinates lie inside the country.",
            " OR ".join(out_of_bounds_predicates) or "FALSE",
        )

    def _derived_rules(self) -> Iterator[Rule]:
        parsed = self.readings
        event_date = parsed.date("data_inversa")
        hour = parsed.hour("horario")
        # Day 0 of the epoch was a Thursday.
        weekday = f"{text_array(WEEKDAYS)}[pmod(unix_date({event_date}) + 3, 7)]"
        time_band = case(
            {f"{hour} < {6 * n}": literal(name) for n, name in enumerate(TIME_BANDS, 1)}
        )
        year = parsed.integer("ano")
        month = parsed.integer("mes")
        same_month = (
            f"{year} <=> year({event_date}) AND {month} <=> month({event_date})"
        )
        yield self._rule(
            "X306",
            "The weekend flag follows the calculated weekday.",
            _flag_differs("fim_de_semana", is_in("dia_semana_calculado", WEEKEND)),
        )
        yield self._rule(
            "X307",
            "Year and month are the date's.",
            f"{event_date} IS NOT NULL AND NOT ({same_month})",
        )
        yield self._rule(
            "X308a", "The hour is the time's.", _differs(parsed.integer("hora"), hour)
        )
        yield self._rule(
            "X308b",
            "The clock band is the time's.",
            _differs("faixa_horaria", time_band),
        )
        yield self._rule(
            "X309",
            "The calculated weekday is the date's.",
            _differs("dia_semana_calculado", weekday),
        )
        yield self._rule(
            "X310",
            "The missing-class flag follows the class.",
            _flag_differs("alvo_ausente", is_empty(CLASS_COLUMN)),
        )
        yield self._rule(
            "X311",
            "An accident without a class is not eligible.",
            f"{equals_label('alvo_ausente', YES)} AND NOT {equals_label('elegivel_modelo', NO)}",
        )
        yield self._rule(
            "X316",
            "Exactly the ineligible accidents give a reason.",
            f"{equals_label('elegivel_modelo', NO)} <> {is_non_empty('motivo_inelegibilidade')}",
        )
        padding_counters = {f"C11-{name}": is_padded(name) for name in self.cells}
        self.counters |= padding_counters
        yield self._rule(
            "X315",
            "No cell has edge spaces.",
            evaluated=f"{len(padding_counters)} * {build_flag_count_sql(ROWS)}",
            violations=f"aggregate({text_array(padding_counters)}, 0L, "
            "(total, mark) -> total + coalesce(try_element_at(tallies, mark), 0))",
        )

    def _eligibility_rules(self) -> Iterator[Rule]:
        eligible = equals_label("elegivel_modelo", YES)
        ineligible = equals_label("elegivel_modelo", NO)
        self.counters[ELIGIBLE_ROWS] = eligible
        none_eligible = f"{build_flag_count_sql(ELIGIBLE_ROWS)} = 0"
        yield self._rule(
            "M402",
            "The training flag is yes or no.",
            f"NOT ({eligible} OR {ineligible})",
        )
        yield self._rule(
            "M403",
            "Some accident is eligible.",
            violations=f"IF({none_eligible}, {build_flag_count_sql(ROWS)}, 0)",
            status=f"IF({none_eligible}, {literal(FAILED)}, NULL)",
        )
        yield self._rule(
            THIN_CLASS,
            "Each class has enough support.",
            evaluated=build_flag_count_sql(ELIGIBLE_ROWS),
        )
        yield self._rule(
            "M405",
            "The eligible accidents are counted.",
            evaluated=build_flag_count_sql(ELIGIBLE_ROWS),
        )


def _differs(value: str, expected: str) -> str:
    """Build a predicate that is true when ``value`` differs from a non-null ``expected``."""
    return f"{expected} IS NOT NULL AND NOT ({value} <=> {expected})"


def _flag_differs(column: str, condition: str) -> str:
    return f"NOT ({quoted(column)} <=> IF({condition}, {literal(YES)}, {literal(NO)}))"
