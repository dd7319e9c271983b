"""Profile, clean, validate and analyse road-accident records on Spark.

Every command exits with 0 on success, 1 if the data fails a quality check, and 2 if an input or
the configuration is missing or unreadable.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents.evidence import SAMPLE_CRITERIA
from wreckon.accidents.severity import MIN_GROUP_SIZE
from wreckon.config import DEFAULT_FOLDER, Config
from wreckon.errors import InputError, QualityError
from wreckon.mining.examples import TRAINING_MIN_SUPPORT
from wreckon.mining.training import DEPTHS
from wreckon.plans import (
    analyze,
    clean,
    diagnose,
    evidence,
    export,
    impact,
    ingest,
    train,
    validate,
)
from wreckon.plans.merge import AccidentStore
from wreckon.plans.stages import CONTRACT_VERSION, STAGE_DEPENDENCIES, StagedRun
from wreckon.queries.catalog import QUERIES
from wreckon.session import get_session
from wreckon.sources import delimited, files, provenance, scratch
from wreckon.sources.tables import is_table, read_table, collect_records, write_table
from wreckon.streaming import accidents, monitors, rows
from wreckon.streaming.runner import Arrivals
from wreckon.validation import gate
from wreckon.validation.rules import Limits, Rulebook

log = logging.getLogger("wreckon")

SUCCESS = 0
QUALITY_FAILURE = 1
OPERATIONAL_ERROR = 2


class Commands:
    """One method per command; the first line of its docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.config = Config(spark, options.config)
        self.input = options.input
        self.output = options.output.rstrip("/")

    def ingest(self) -> None:
        """Load raw Latin-1 files as text fields, setting aside what cannot be read."""
        after_line = (
            ingest.get_last_line_number(self.spark, self.options.after)
            if self.options.after
            else 0
        )
        ingest.run_on_path(self.spark, self.input, self.config, self.output, after_line)
        self._record_origin()

    def checksums(self) -> None:
        """Record the size and SHA-256 of each raw file."""
        write_table(
            ingest.checksums(self.spark, self.input), f"{self.output}/checksums"
        )

    def diagnose(self) -> None:
        """Profile raw rows without changing them."""
        diagnose.run(self._raw_rows(), self.config, self.output)
        self._record_origin()

    def clean(self) -> None:
        """Clean raw rows and roll them up to one audited row per accident."""
        if self.options.first_rows is None:
            clean.run(self._raw_rows(), self.config, self.output)
            self._record_origin()
        else:
            clean.run_trial(
                self._raw_rows(), self.config, self.output, self.options.first_rows
            )

    def rerun(self) -> None:
        """Clean twice, from differently ordered rows, and check that both bases are the same."""
        runs = clean.check_determinism(self._raw_rows(), self.config, self.output)
        if not write_table(runs, f"{self.output}/fingerprints").first().igual:
            raise QualityError(f"the two runs differ; see {self.output}/fingerprints")

    def export(self) -> None:
        """Write a base as sorted delimited text."""
        base = self._base()
        export.run(base, self.config, self.output, self.options.byte_order_mark)
        if self.options.verify:
            (comparison,) = collect_records(
                export.check_round_trip(base, self.config, self.output)
            )
            if not comparison["igual"]:
                raise QualityError(
                    f"the files do not read back as the base: {comparison}"
                )

    def validate(self) -> None:
        """Audit a delimited export, or a table of many exports, against the quality contract."""
        book = Rulebook(self.config, self._limits())
        options = self.options
        if options.manifests:
            manifests = read_table(self.spark, options.manifests)
            outcome = validate.run(
                read_table(self.spark, self.input), manifests, book, self.output
            )
        else:
            account, multiline = None, not options.single_line
            if options.reconciliation:
                (account,) = collect_records(
                    read_table(self.spark, options.reconciliation).limit(1)
                )
            diagnosis = options.diagnosis and files.read_json(
                self.spark, options.diagnosis
            )
            outcome = validate.run_on_files(
                self.spark, self.input, book, self.output, account, multiline, diagnosis
            )
        self._record_origin()
        if not outcome.approved():
            raise QualityError(f"an export was rejected; see {self.output}/verdicts")

    def impact(self) -> None:
        """Show which rule results and verdicts a proposed contract would change."""
        options, limits = self.options, self._limits()
        new_limits = Limits(
            limits.audit_day,
            tuple(options.proposed_period or limits.period),
            (
                limits.min_km
                if options.proposed_min_km is None
                else options.proposed_min_km
            ),
        )
        impact.run(
            read_table(self.spark, self.input),
            read_table(self.spark, options.manifests),
            Rulebook(self.config, limits),
            Rulebook(
                Config(self.spark, options.proposed_config or options.config),
                new_limits,
            ),
            self.output,
        )

    def evidence(self) -> None:
        """Show on traceable accidents what cleaning changes."""
        criteria = SAMPLE_CRITERIA[: self.options.picks]
        evidence.run(
            self._raw_rows(), self.config, self.output, self.options.ids, criteria
        )

    def analyze(self) -> None:
        """Tabulate severity by time, weather and road conditions."""
        analyze.run(self._base(), self._gate(), self.output, self.options.min_group)
        self._record_origin()

    def train(self) -> None:
        """Train a severity tree and compare it with guessing the commonest class."""
        train.run(
            self._base(),
            self.config.model_inputs,
            self._gate(),
            self.output,
            self.options.balanced,
            self.options.depths,
            self.options.min_support,
        )
        self._record_origin("/balanced_tree" if self.options.balanced else "/tree")

    def score(self) -> None:
        """Predict the severity of a base's accidents with a trained tree."""
        tree = train.load_tree(self.spark, self.options.model)
        write_table(train.score(tree, self._base()), f"{self.output}/scores")

    def run(self) -> None:
        """Run all stages from raw files to training, resuming where an earlier run stopped."""
        limits = self._limits()
        version = self.options.contract_version
        stages = StagedRun(
            self.spark, self.input, self.config, self.output, limits, version
        )
        if self.options.only:
            stages.run_stage(self.options.only)
        else:
            stages.resume(self.options.stop_after)

    def merge(self) -> None:
        """Merge raw deliveries or revisions into the accident store in the output folder."""
        store = AccidentStore(self.spark, self.config, self.output)
        apply = (
            store.apply_revisions if self.options.revisions else store.add_deliveries
        )
        apply(self._raw_rows())
        if self.options.compact:
            store.tables.compact()

    def stream(self) -> None:
        """Keep a table current from a folder in which Parquet files arrive."""
        spark = self.spark
        config = self.config
        options = self.options
        output = self.output
        arrivals = Arrivals(
            self.input, options.files_per_batch, interval=options.interval
        )
        match options.table:
            case "rows":
                rows.append_clean_rows(spark, arrivals, config, output)
            case "accidents":
                accidents.upsert_accidents(spark, arrivals, config, output)
            case "profile":
                monitors.profile_deliveries(spark, arrivals, config, output)
            case "severity":
                monitors.daily_severity(spark, arrivals, output)
            case "violations":
                monitors.rule_violations(
                    spark, arrivals, Rulebook(config, self._limits()), output
                )

    def query(self) -> None:
        """Run a ready-made query over a folder that holds the data and configuration tables."""
        name = self.options.name
        write = delimited.write_report if self.options.text else write_table
        write(QUERIES[name](self.spark, self.input), f"{self.output}/{name}")

    def _record_origin(self, subfolder: str = "") -> None:
        source = provenance.fingerprint_input(self.spark, self.input)
        provenance.record_provenance(
            self.spark, self.output + subfolder, source, self.config
        )

    def _raw_rows(self) -> DataFrame:
        return read_table(self.spark, self.input)

    def _base(self) -> DataFrame:
        if is_table(self.spark, self.input):
            return delimited.format_as_strings(read_table(self.spark, self.input))
        return delimited.read_cells(
            self.spark, self.input, multiline=not self.options.single_line
        )

    def _limits(self) -> Limits:
        return Limits(
            self.options.audit_day, tuple(self.options.period), self.options.min_km
        )

    def _gate(self) -> Rulebook | None:
        """The rules for the base's content, once the header of a text input has passed."""
        if self.options.skip_validation:
            return None
        if not is_table(self.spark, self.input):
            gate.enforce_header(
                delimited.read_header(self.spark, self.input), self.config
            )
        return Rulebook(self.config, self._limits())


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        with scratch.released_afterwards(spark := get_session()):
            options.command(Commands(spark, options))
    except QualityError as failure:
        log.error("%s", failure)
        return QUALITY_FAILURE
    except (InputError, PySparkException, Py4JJavaError) as error:
        log.error("%s", error)
        return OPERATIONAL_ERROR
    log.info("outputs are in %s", options.output)
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wreckon", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, reads: str, *shared: argparse.ArgumentParser):
        added = commands.add_parser(
            method.__name__,
            help=method.__doc__,
            description=method.__doc__,
            parents=shared,
        )
        added.set_defaults(command=method)
        added.add_argument("--input", required=True, help=reads)
        added.add_argument("--output", required=True, help="folder for the outputs")
        added.add_argument(
            "--config", default=DEFAULT_FOLDER, help="folder of the configuration"
        )
        return added

    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--audit-day", type=date.fromisoformat, help="later dates are in the future"
    )
    dates.add_argument(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        default=Limits.period,
        metavar="DAY",
        help="first and last day that the base may cover",
    )
    dates.add_argument(
        "--min-km", type=float, default=Limits.min_km, help="the least kilometre"
    )
    text = argparse.ArgumentParser(add_help=False)
    text.add_argument(
        "--single-line",
        action="store_true",
        help="no cell holds a line end, so large text files can be read in parallel",
    )
    gated = argparse.ArgumentParser(add_help=False, parents=[dates, text])
    gated.add_argument(
        "--skip-validation", action="store_true", help="bypass the quality gate"
    )

    lines = "raw files, or a Parquet table of their lines"
    raw = "Parquet table of raw rows"
    base = "base, as a Parquet table or delimited text"

    command(Commands.ingest, lines).add_argument(
        "--after",
        help="output of the previous delivery's ingest, whose line numbers to continue",
    )
    command(Commands.checksums, lines)
    command(Commands.diagnose, raw)
    command(Commands.clean, raw).add_argument(
        "--first-rows",
        type=_count,
        help="only try the first N rows (0 for all), into trial/",
    )
    command(Commands.rerun, raw)

    exporting = command(Commands.export, base, text)
    exporting.add_argument(
        "--verify", action="store_true", help="reread the files and compare"
    )
    exporting.add_argument(
        "--byte-order-mark",
        action="store_true",
        help="mark files as UTF-8 for spreadsheets",
    )

    validation = command(
        Commands.validate, "delimited export, or table of drafts", dates, text
    )
    declared = validation.add_mutually_exclusive_group()
    declared.add_argument(
        "--manifests", help="table of manifests for a table of drafts"
    )
    declared.add_argument(
        "--reconciliation", help="the cleaner's reconciliation of this export"
    )
    validation.add_argument(
        "--diagnosis", help="the summary.json of the raw rows, to compare with"
    )

    proposal = command(Commands.impact, "table of drafts", dates)
    proposal.add_argument(
        "--manifests", required=True, help="table of the drafts' manifests"
    )
    proposal.add_argument(
        "--proposed-config", help="folder of the proposed configuration"
    )
    proposal.add_argument(
        "--proposed-period", type=date.fromisoformat, nargs=2, metavar="DAY"
    )
    proposal.add_argument("--proposed-min-km", type=float)

    shown = command(Commands.evidence, raw).add_mutually_exclusive_group()
    shown.add_argument("--ids", nargs="+", help="show these accidents")
    shown.add_argument(
        "--picks",
        type=int,
        choices=range(1, len(SAMPLE_CRITERIA) + 1),
        help="pick only this many",
    )

    command(Commands.analyze, base, gated).add_argument(
        "--min-group",
        type=_count,
        default=MIN_GROUP_SIZE,
        help="flag groups with fewer accidents",
    )

    training = command(Commands.train, base, gated)
    training.add_argument(
        "--balanced", action="store_true", help="weigh all classes equally"
    )
    training.add_argument(
        "--depths", type=_count, nargs="+", default=DEPTHS, help="depths to try"
    )
    training.add_argument(
        "--min-support",
        type=_count,
        default=TRAINING_MIN_SUPPORT,
        help="report smaller classes",
    )
    command(Commands.score, base, text).add_argument(
        "--model", required=True, help="a model.json"
    )

    whole_run = command(Commands.run, lines, dates)
    whole_run.add_argument(
        "--contract-version", default=CONTRACT_VERSION, help="for the summaries"
    )
    part = whole_run.add_mutually_exclusive_group()
    part.add_argument("--only", choices=STAGE_DEPENDENCIES, help="redo just this stage")
    part.add_argument(
        "--stop-after",
        choices=STAGE_DEPENDENCIES,
        help="leave the later stages for another run",
    )

    merging = command(Commands.merge, raw)
    merging.add_argument(
        "--revisions", action="store_true", help="replace accidents in full"
    )
    merging.add_argument(
        "--compact", action="store_true", help="then write the store whole"
    )

    stream = command(Commands.stream, "folder in which Parquet files arrive", dates)
    stream.add_argument(
        "table", choices=("rows", "accidents", "profile", "severity", "violations")
    )
    stream.add_argument(
        "--files-per-batch", type=_count, help="bound batches by files, not bytes"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    query = command(Commands.query, "folder of Parquet tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="such as row_reconciliation"
    )
    query.add_argument(
        "--text", action="store_true", help="write delimited text, not Parquet"
    )
    return parser


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"not a whole number of zero or more: {text}")
    return int(text)
