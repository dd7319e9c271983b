"""Apply a rulebook to raw string values to get rule results, violating rows and examples.

All row-level rules are evaluated in a single scan, which flags each row with the names of the
rules it violates; only the flag counts are shuffled. ``scope`` lists the columns that group rows
into separately audited files, and is empty for a single file.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, inline

from wreckon.functions.sql import (
    aggregate,
    array,
    assign,
    case,
    constant,
    transform_array,
    literal,
    names_where,
    project,
    quoted,
    text_array,
)
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable, union_all
from wreckon.operators.ranking import top_k_per_group
from wreckon.schema import CLASS_COLUMN
from wreckon.session import run_concurrently, repartition_small_scan
from wreckon.sources import scratch
from wreckon.sources.tables import require_columns
from wreckon.validation.rules import (
    CRITICAL,
    ELIGIBLE_ROWS,
    FAILED,
    INFORMATIVE,
    PASSED,
    REPEATED_ID,
    REPEATED_ROW,
    ROWS,
    THIN_CLASS,
    WARNING,
    Rulebook,
    build_flag_count_sql,
)

RESULT_COLUMNS = ("regra", "severidade", "status", "linhas_avaliadas", "violacoes")
EXAMPLES_PER_RULE = 5


class Audit:
    """Validates ``cells`` against a rulebook. Row-level results need a unique ``linha`` column."""

    def __init__(self, cells: DataFrame, rulebook: Rulebook, scope: Sequence[str] = ()):
        require_columns(cells, rulebook.cells, "the audited base")
        self.cells = cells
        self.book = rulebook
        self.scope = tuple(scope)

    def results(self) -> DataFrame:
        """Return one row per file and rule, with its severity, status and counts."""
        return project(
            build_rule_results(self.tallies(), self.book), *self.scope, *RESULT_COLUMNS
        )

    def tallies(self, findings: DataFrame | None = None) -> DataFrame:
        """Return one row per file, with a ``tallies`` map from flag name to row count."""
        flagged_df = self._marked() if findings is None else findings
        flags_df = project(
            flagged_df, *self.scope, mark="explode(concat(regras, counters))"
        )
        counts = [aggregate(flags_df, [*self.scope, "mark"], n="count(*)")]
        if findings is None and self._has_repeats():
            counts.append(
                self._total(self._repeats.ids.table, REPEATED_ID, "sum(linhas_com_id)")
            )
            counts.append(
                self._total(self._repeats.copies(), REPEATED_ROW, "sum(copies)")
            )
        if THIN_CLASS in self.book.rules:
            low_support_sql = (
                f"count_if(support < {self.book.limits.min_class_support})"
            )
            counts.append(
                self._total(self.class_support(findings), THIN_CLASS, low_support_sql)
            )
        count_map_sql = "map_from_entries(collect_list(struct(mark, n)))"
        return aggregate(union_all(*counts), self.scope, tallies=count_map_sql)

    def findings(self, **metrics: str) -> DataFrame:
        """Materialize every row's flags, and the ``cells`` of violating rows, to scratch storage.

        Pass the result to :meth:`tallies` and :meth:`examples` to evaluate the rules only once.
        Additional per-row ``metrics`` are computed in the same scan. A row with a duplicate id
        appears a second time, with null metrics.
        """
        metrics |= {"label": self._eligible_class()}
        findings_dfs = run_concurrently(
            self.cells.sparkSession,
            lambda: scratch.materialize(self._evidence(self._marked(), **metrics)),
            lambda: scratch.materialize(self._evidence(self._repeat_marks())),
        )
        return union_all(*findings_dfs)

    def violating_rows(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return each violating row with the rules it violates and their highest severity."""
        key_columns = ("linha", *keep, "id")
        row_violations = self._marked().filter("size(regras) > 0")
        findings = union_all(
            project(row_violations, *key_columns, "regras"),
            project(self._repeat_marks(), *key_columns, "regras"),
        )
        violations_df = aggregate(
            assign(findings, id="coalesce(id, '')"),
            key_columns,
            regras="sort_array(flatten(collect_list(regras)))",
        )
        severity_cases = {
            f"arrays_overlap(regras, {self._names_with(severity)})": literal(severity)
            for severity in (CRITICAL, WARNING)
        }
        return assign(
            violations_df,
            pior_severidade=case(severity_cases, otherwise=literal(INFORMATIVE)),
        )

    def examples(
        self, findings: DataFrame | None = None, k: int = EXAMPLES_PER_RULE
    ) -> DataFrame:
        """Return the first ``k`` violating rows per file and rule, with the values checked."""
        examples_df = top_k_per_group(
            self.offences(findings), [*self.scope, "regra"], ["linha"], k
        )
        select_exprs = (
            "regra",
            "rank AS ordem",
            "linha",
            "id",
            "valores",
            "group_size AS violacoes",
        )
        return examples_df.selectExpr(*self.scope, *select_exprs)

    def offences(self, findings: DataFrame | None = None) -> DataFrame:
        """Return one row per input row and violated rule, with its ``id`` and ``valores``."""
        if findings is None:
            flagged_dfs = (self._marked(), self._repeat_marks())
            findings = union_all(*map(self._evidence, flagged_dfs))
        column_indices = {
            name: [self.book.cells.index(column) for column in rule.columns]
            for name, rule in self.book.rules.items()
        }
        violations_df = assign(findings, regra="explode(regras)")
        violations_df = violations_df.withColumn(
            "places", constant(column_indices, "MAP<STRING, ARRAY<INT>>")
        )
        return project(
            violations_df,
            *self.scope,
            "regra",
            "linha",
            id=f"cells[{self.book.cells.index('id')}]",
            valores="transform(places[regra], place -> cells[place])",
        )

    def class_support(self, findings: DataFrame | None = None) -> DataFrame:
        """Count the training-eligible rows per file and class ``label``, as ``support``."""
        labeled_df = (
            assign(self.cells, label=self._eligible_class())
            if findings is None
            else findings
        )
        eligible_df = labeled_df.filter("label IS NOT NULL")
        return aggregate(eligible_df, [*self.scope, "label"], support="count(*)")

    def _marked(self) -> DataFrame:
        return self.book.mark(repartition_small_scan(self.cells))

    @cached_property
    def _repeats(self) -> "Repeats":
        return Repeats(self.cells, self.book.cells, self.scope)

    def _has_repeats(self) -> bool:
        return REPEATED_ID in self.book.rules and not self._repeats.ids.table.isEmpty()

    def _repeat_marks(self) -> DataFrame:
        violated_rules = names_where(
            {REPEATED_ID: "TRUE", REPEATED_ROW: "copia_integral"}
        )
        return assign(
            self._repeats.flagged_rows(), regras=violated_rules, counters=text_array(())
        )

    def _evidence(self, flagged_df: DataFrame, **metrics: str) -> DataFrame:
        values_sql = transform_array(
            array(map(quoted, self.book.cells)), lambda value: f"coalesce({value}, '')"
        )
        output_columns = (*self.scope, "linha", "regras", "counters")
        return project(
            flagged_df,
            *output_columns,
            cells=f"IF(size(regras) > 0, {values_sql}, NULL)",
            **metrics,
        )

    def _eligible_class(self) -> str:
        is_eligible = self.book.counters.get(ELIGIBLE_ROWS, "FALSE")
        return f"IF({is_eligible}, coalesce({CLASS_COLUMN}, ''), NULL)"

    def _total(self, groups_df: DataFrame, flag: str, agg_expr: str) -> DataFrame:
        return assign(aggregate(groups_df, self.scope, n=agg_expr), mark=literal(flag))

    def _names_with(self, severity: str) -> str:
        rules = self.book.rules.values()
        return text_array(rule.name for rule in rules if rule.severity == severity)


class Repeats:
    """Finds rows with a duplicate id within the same file.

    Ids are counted first, which reads one column. Only rows with a duplicate id can be exact
    duplicates, so only those are compared in full, and a valid dataset is never fully shuffled.
    """

    def __init__(
        self, cells: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
    ):
        self.columns = columns
        self.keys = (*scope, "id")
        df = assign(cells, id="coalesce(id, '')")
        id_counts = aggregate(df, self.keys, linhas_com_id="count(*)")
        self.ids = LookupTable(id_counts.filter("linhas_com_id > 1"), self.keys)
        self._all_rows = df

    @cached_property
    def rows(self) -> DataFrame:
        """Rows with a duplicate id, materialized once; the scan is skipped if there are none."""
        duplicates_df = self.ids.attach(self._all_rows)
        return (
            duplicates_df.limit(0)
            if self.ids.table.isEmpty()
            else scratch.materialize(duplicates_df)
        )

    def copies(self) -> DataFrame:
        """Return one row per group of exact duplicates, with the group size as ``copies``."""
        return duplicates.find_duplicate_groups(self.rows, self.columns, self.keys)

    def flagged_rows(self) -> DataFrame:
        """Return the duplicate-id rows with their ``content`` and an exact-duplicate flag."""
        exact_duplicates = LookupTable(self.copies(), (*self.keys, "content"))
        joined_df = exact_duplicates.attach(
            assign(self.rows, content=duplicates.row_content_sql(self.columns)), "left"
        )
        return assign(joined_df, copia_integral="copies IS NOT NULL")


def build_rule_results(flag_counts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Expand each file's ``tallies`` into one row per rule; ``colunas`` lists required columns."""
    rule_metadata = [
        {"regra": name, "severidade": rule.severity, "colunas": rule.columns}
        for name, rule in rulebook.rules.items()
    ]
    rule_schema = "STRUCT<regra STRING, severidade STRING, colunas ARRAY<STRING>>"

    def build_override_sql(attribute: str, default: str) -> str:
        overrides = {
            f"regra = {literal(name)}": getattr(rule, attribute)
            for name, rule in rulebook.rules.items()
            if getattr(rule, attribute)
        }
        return f"coalesce({case(overrides)}, {default})"

    results_df = assign(
        flag_counts.select(
            "*", inline(constant(rule_metadata, f"ARRAY<{rule_schema}>"))
        ),
        linhas_avaliadas=build_override_sql("evaluated", build_flag_count_sql(ROWS)),
        violacoes=build_override_sql("violations", "try_element_at(tallies, regra), 0"),
    )
    default_status = f"IF(violacoes > 0, {literal(FAILED)}, {literal(PASSED)})"
    return assign(results_df, status=build_override_sql("status", default_status))


def count_violations(
    cells: DataFrame, rulebook: Rulebook, scope: Sequence[str]
) -> DataFrame:
    """Return the violation count and first line per file and row-level rule; supports streaming."""
    counts = aggregate(
        project(rulebook.mark(cells), *scope, "linha", regra="explode(regras)"),
        [*scope, "regra"],
        violacoes="count(*)",
        primeira_linha="min(linha)",
    )
    severities = {name: rule.severity for name, rule in rulebook.rules.items()}
    severity = element_at(constant(severities, "MAP<STRING, STRING>"), col("regra"))
    return counts.select(
        *scope, "regra", severity.alias("severidade"), "violacoes", "primeira_linha"
    )
