"""The command line. Jobs read input tables from ``--tables`` and hand over to each other through ``--home``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kerfwise.domain import REQUEST_MEASUREMENTS, SEED, WEAR_LIMIT
from kerfwise.learning.model import KINDS, Model
from kerfwise.operators.approximate import IndexSettings
from kerfwise.plans.corpus_index import CorpusIndex
from kerfwise.plans.feature_store import SegmentFeatureStore
from kerfwise.plans.life_table import LifeDataset, prepare_life_table
from kerfwise.plans.prediction_log import (
    PredictionLog,
    get_latest_records,
    summarize_latest,
)
from kerfwise.plans.segment_matrix import (
    SPLIT_MODES,
    SegmentDataset,
    prepare_archives,
    prepare_runs,
)
from kerfwise.plans.services import (
    DEFAULT_TOP_K,
    SERVICES,
    DiagnosisService,
    LifeService,
    Service,
    StatusService,
)
from kerfwise.plans.serving import ServiceDesk
from kerfwise.plans.training import advance_search, train
from kerfwise.session import build_session, scratch_space
from kerfwise.sources.files import read_json
from kerfwise.sources.knowledge import read_knowledge_document
from kerfwise.sources.tables import read_stream, read_table
from kerfwise.streaming.archive_ingest import ArchiveIngest
from kerfwise.streaming.condition_monitor import ConditionMonitor
from kerfwise.streaming.requests import serve_requests
from kerfwise.streaming.summaries import running_log_totals, running_segment_stats

DATASETS = {StatusService.kind: SegmentDataset, LifeService.kind: LifeDataset}


@dataclass(frozen=True)
class Commands:
    """One method for each command."""

    spark: SparkSession
    options: argparse.Namespace

    def prepare_segments(self) -> None:
        """Turn sensor series and labelled cuts into the condition classifier's feature matrix."""
        options = self.options
        folder = self._path("datasets", StatusService.kind)
        if (options.sites or options.machines) and options.split != "by_machine":
            raise ValueError("--sites and --machines need --split by_machine")
        settings = {
            "split_mode": options.split,
            "machines": (
                self._table("machines") if options.split == "by_machine" else None
            ),
            "site_splits": dict(options.sites),
            "machine_splits": dict(options.machines),
            "seed": options.seed,
            "balance": options.balance,
            "manifest": self._path("datasets", "manifest.json"),
        }
        if options.archives:
            prepare_archives(self.spark, options.archives, folder, **settings)
        else:
            prepare_runs(
                self._table("signal_samples"),
                self._table("cut_labels"),
                folder,
                **settings,
            )

    def prepare_life(self) -> None:
        """Turn process readings into the remaining-life model's training table."""
        options = self.options
        manifest = self._path("datasets", "manifest.json")
        source = options.csv or self._table("process_readings")
        folder = self._path("datasets", LifeService.kind)
        prepare_life_table(
            self.spark, source, folder, options.wear_limit, options.seed, manifest
        )

    def train(self) -> None:
        """Tune, fit, evaluate and save a model from its prepared dataset. A search that was stopped goes on."""
        options = self.options
        folder = self._path("models", self.options.task)
        problem = replace(
            self._dataset().problem(), rows_per_class=options.rows_per_class
        )
        if options.stop_after is None:
            train(problem, folder, options.model, options.tune, options.seed)
        else:
            advance_search(
                problem, folder, options.stop_after, options.model, options.seed
            )

    def examples(self) -> None:
        """Show a few test rows as requests that the service accepts unchanged."""
        self._dataset().example_requests(seed=self.options.seed).show(
            truncate=False, vertical=True
        )

    def export(self) -> None:
        """Write a prepared training table, and its balanced set if it has one, as headed CSV files."""
        self._dataset().export(self.options.path)

    def serve(self) -> None:
        """Check, answer and log the requests that have not been served yet."""
        services = [self._service(kind) for kind in self.options.kinds]
        desk = ServiceDesk(self.spark, self._path("service"), services, self._log())
        streams = {service.kind: self._stream(service.table) for service in services}
        serve_requests(desk, streams, self.options.every).awaitTermination()

    def classify(self) -> None:
        """Judge the condition of one cut, and log the answer."""
        fields = map(
            read_json(self.spark, self.options.request).get,
            ("direction", "params", "signals"),
        )
        self._service(StatusService.kind).ask(self.spark, *fields, self._log()).show(
            truncate=False, vertical=True
        )

    def estimate(self) -> None:
        """Estimate one tool's remaining life, and log the answer."""
        service = self._service(LifeService.kind)
        service.ask(
            self.spark, vars(self.options), self.options.product_type, self._log()
        ).show(vertical=True)

    def diagnose(self) -> None:
        """Look up one description of symptoms in the knowledge base, and log the answer."""
        hits = self._service(DiagnosisService.kind).ask(
            self.options.text, self.options.top_k, self._log()
        )
        hits.show(truncate=False, vertical=True)

    def index_corpus(self) -> None:
        """Index the documents of a large knowledge corpus, for any number of later searches."""
        sketches = (
            IndexSettings(seed=self.options.seed) if self.options.sketches else None
        )
        CorpusIndex.build(
            self._table("documents").toDF("id", "text"),
            self._path("corpus-index"),
            sketches,
        )

    def search_corpus(self) -> None:
        """Write the best documents of the indexed corpus for each query of the benchmark table."""
        options = self.options
        index = CorpusIndex.load(self.spark, self._path("corpus-index"))
        hits = index.search(
            self._table("benchmark").toDF("id", "text"),
            options.top_k,
            options.approximate,
        )
        hits.withColumnsRenamed(
            {"query": "item_id", "document": "doc_id"}
        ).write.parquet(options.path)

    def history(self) -> None:
        """Show the newest records of the prediction log, and their summary."""
        log = self._log().read()
        limit = self.options.limit
        get_latest_records(log, limit).show(limit, truncate=60)
        summarize_latest(log).show()

    def merge_delivery(self) -> None:
        """Merge a delivery of samples into the stored feature table."""
        store = SegmentFeatureStore(self.spark, self._path("feature-store"))
        store.merge(
            self.options.revision,
            self._table("signal_samples"),
            self._table("cut_labels"),
        )

    def watch(self) -> None:
        """Keep a running summary current."""
        options = self.options
        folder = self._path(self.options.summary)
        if options.summary == "archives":
            query = ArchiveIngest(self.spark, folder).start(
                self._stream("archive_files"), options.every
            )
        elif options.summary == "conditions":
            model = Model.load(self.spark, self._path("models", StatusService.kind))
            monitor = ConditionMonitor(model, self._table("cut_labels"), folder)
            query = monitor.start(self._stream("signal_samples"), options.every)
        elif options.summary == "segments":
            summary = running_segment_stats(
                self._stream("signal_samples"), self._table("cut_labels"), folder
            )
            query = summary.start(options.every)
        else:
            query = running_log_totals(self._stream("prediction_log"), folder).start(
                options.every
            )
        query.awaitTermination()

    def _path(self, *parts: str) -> str:
        return "/".join([self.options.home.rstrip("/"), *parts])

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.tables or self._path("tables"), name)

    def _stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, self.options.tables or self._path("tables"), name
        )

    def _dataset(self) -> SegmentDataset | LifeDataset:
        return DATASETS[self.options.task](
            self.spark, self._path("datasets", self.options.task)
        )

    def _log(self) -> PredictionLog:
        return PredictionLog(self.spark, self._path("log"))

    def _service(self, kind: str) -> Service:
        if kind == DiagnosisService.kind:
            document = self.options.knowledge
            entries = (
                read_knowledge_document(self.spark, document)
                if document
                else self._table("knowledge_entries")
            )
            return DiagnosisService(entries)
        model = Model.load(self.spark, self._path("models", kind))
        return (
            StatusService(model)
            if kind == StatusService.kind
            else LifeService(model, self.options.wear_limit)
        )


def _assignment(text: str) -> tuple[str, str]:
    name, split = text.rsplit("=", 1)
    return name, split


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerfwise", description="Condition monitoring for milling machines."
    )
    parser.add_argument(
        "--home",
        required=True,
        help="shared folder for datasets, models, answers and the log",
    )
    parser.add_argument(
        "--tables", help="folder of the input tables (default: HOME/tables)"
    )
    parser.add_argument(
        "--knowledge",
        help="the knowledge base as a JSON document, instead of its table",
    )
    parser.add_argument("--seed", type=int, default=SEED)
    parser.add_argument(
        "--wear-limit",
        type=float,
        default=WEAR_LIMIT,
        help="minutes at which a tool is spent",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        added.set_defaults(run=method)
        return added

    segments = command(Commands.prepare_segments)
    segments.add_argument(
        "--archives",
        help="zip archives or an unpacked tree to read, instead of the tables",
    )
    segments.add_argument("--split", choices=SPLIT_MODES, default=SPLIT_MODES[0])
    for chosen in ("--sites", "--machines"):
        segments.add_argument(
            chosen, nargs="+", type=_assignment, default=[], metavar="NAME=SPLIT"
        )
    segments.add_argument(
        "--balance", action="store_true", help="also write an oversampled training set"
    )
    command(Commands.prepare_life).add_argument(
        "--csv", help="headed CSV files to read, instead of the table"
    )
    training = command(Commands.train)
    training.add_argument("task", choices=list(DATASETS))
    training.add_argument(
        "--model",
        choices=list(KINDS),
        help="default: forest for status, boosting for rul",
    )
    training.add_argument(
        "--rows-per-class",
        type=int,
        help="fit the status model to at most so many rows of a class",
    )
    tuning = training.add_mutually_exclusive_group()
    tuning.add_argument(
        "--tune",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="search genetically",
    )
    tuning.add_argument(
        "--stop-after",
        type=int,
        metavar="GENERATION",
        help="search only so far, and save no model",
    )
    command(Commands.examples).add_argument("task", choices=list(DATASETS))
    exporting = command(Commands.export)
    exporting.add_argument("task", choices=list(DATASETS))
    exporting.add_argument("path", help="a folder; an earlier export in it is replaced")
    serving = command(Commands.serve)
    kinds = [service.kind for service in SERVICES]
    serving.add_argument(
        "--kinds",
        nargs="+",
        choices=kinds,
        default=kinds,
        help="must not change between runs",
    )
    watching = command(Commands.watch)
    watching.add_argument(
        "summary", choices=["archives", "conditions", "segments", "totals"]
    )
    for streaming in (serving, watching):
        streaming.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    command(Commands.classify).add_argument(
        "request", help="a JSON file with direction, params and signals"
    )
    estimating = command(Commands.estimate)
    for measure in REQUEST_MEASUREMENTS:
        estimating.add_argument(measure, type=float)
    estimating.add_argument("--product-type")
    diagnosis = command(Commands.diagnose)
    diagnosis.add_argument("text")
    diagnosis.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    command(Commands.index_corpus).add_argument(
        "--sketches", action="store_true", help="allow approximate searches"
    )
    searching = command(Commands.search_corpus)
    searching.add_argument("path", help="a new folder for the hits")
    searching.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    searching.add_argument(
        "--approximate",
        action="store_true",
        help="may miss a few of the best documents",
    )
    command(Commands.history).add_argument("--limit", type=int, default=50)
    command(Commands.merge_delivery).add_argument(
        "revision", type=int, help="the delivery's number"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerfwise").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_space(spark):
            options.run(Commands(spark, options))
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"kerfwise: {error}") from error
