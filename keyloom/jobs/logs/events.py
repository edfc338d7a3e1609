"""Parse raw log lines into events, each made up of a header line and its continuation lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.evaluation import evaluate_once
from keyloom.jobs.logs import layout
from keyloom.jobs.logs.layout import ASSIGN, RECONCILE, SUBSCRIBE
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.ordered import (
    OrderedGroups,
    RunningAggregate,
    following,
    running_sum,
)
from keyloom.plans.skew import lookup_join
from keyloom.sources import schemas
from keyloom.sources.log_files import read_log_lines
from keyloom.sources.stored import replace_table
from keyloom.sources.tables import table_path
from keyloom.sources.workspace import new_work_dir

PARTITION_KEY = ("topic", "partition_no")

_EVENT_COLUMNS = ("run_id", "line_no", "kind", "elapsed_ms", *layout.DETAIL_COLUMNS)


def is_kind(*kinds: str) -> Column:
    """Return a predicate that matches events of the given kinds."""
    return F.col("kind").isin(*kinds)


class ClientLog:
    """Log lines from multiple runs, and the event tables derived from them.

    Rows are deduplicated. Very long runs are split into blocks and scanned by multiple tasks.
    """

    def __init__(self, lines: DataFrame):
        schemas.require_schema(lines.schema, schemas.LOG_LINES, "log lines")
        self.lines = lines.select("run_id", "line_no", "line_text")
        self._runs = OrderedGroups(lines, ["run_id"], ["line_no"])

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> ClientLog:
        """Load the log from the ``client_log_lines`` table in ``data_dir``."""
        return cls(read_log_lines(spark, table_path(data_dir, "client_log_lines")))

    def scan(
        self, rows: DataFrame, *within: str, **outputs: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates in line order, partitioned by run and any ``within`` columns."""
        return self._runs.scan(self._runs.settle(rows), within=within, **outputs)

    def events(self) -> DataFrame:
        """Return one typed row per event, with its full message."""
        flagged_lines = layout.parse_headers(self.lines).select(
            *self.lines.columns, layout.is_header().cast("int").alias("opens")
        )
        numbered_lines = self.scan(
            self._runs.drop_copies(flagged_lines), event_no=running_sum("opens")
        )
        sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
            "line_text"
        ]
        grouped_lines = (
            numbered_lines.filter("event_no > 0")
            .groupBy("run_id", "event_no")
            .agg(F.min("line_no").alias("line_no"), sorted_texts.alias("texts"))
            .withColumn("line_text", F.col("texts")[0])
        )
        continuation_lines = F.slice("texts", 2, F.array_size("texts"))
        return layout.parse_headers(grouped_lines).select(
            "run_id",
            "line_no",
            "event_no",
            "level",
            layout.local_ts().alias("local_ts"),
            "elapsed_ms",
            "logger",
            "thread",
            F.concat_ws("\n", F.concat("prefix", "body"), continuation_lines).alias(
                "message"
            ),
            layout.client_id().alias("client_id"),
            layout.group_id().alias("group_id"),
        )

    def stray_lines(self) -> DataFrame:
        """Return orphan lines, which precede their run's first header and belong to no event."""
        flagged_lines = layout.parse_headers(self.lines).withColumn(
            "is_header", layout.is_header()
        )
        return _get_lines_before_first_header(self.lines, flagged_lines)

    def strays_and_events(self, *kinds: str) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`stray_lines` and the single-line :meth:`group_events`, parsing only once."""
        parsed = materialize(
            layout.classify_headers(layout.parse_headers(self.lines)).select(
                *_EVENT_COLUMNS,
                layout.is_header().alias("is_header"),
                F.when(~layout.is_header(), F.col("line_text")).alias("line_text"),
            )
        )
        events = self._runs.drop_copies(
            parsed.filter(is_kind(*kinds)).select(*_EVENT_COLUMNS)
        )
        return (
            _get_lines_before_first_header(parsed.select(self.lines.columns), parsed),
            events,
        )

    def group_events(self, *kinds: str) -> DataFrame:
        """Return consumer group events of the given kinds, with detail columns but no raw text.

        Lines are projected down to these columns before the first shuffle.
        """
        columns = list(_EVENT_COLUMNS)
        if ASSIGN not in kinds:
            headers = layout.parse_headers(
                self.lines.filter(layout.may_match_kind(kinds))
            )
            matching_events = layout.classify_headers(headers).filter(is_kind(*kinds))
            return self._runs.drop_copies(matching_events.select(columns))

        # Assign events can span multiple lines, so keep all headers as event boundaries.
        markers = F.struct(
            F.when(layout.is_header(), True).alias("_header"),
            layout.member_line().alias("_member"),
            layout.added_line().alias("_added"),
        )
        marked_lines = self._runs.drop_copies(
            layout.classify_headers(layout.parse_headers(self.lines))
            .withColumn("marks", evaluate_once(markers))
            .select(*columns, "marks.*")
            .filter("_header OR _member IS NOT NULL OR _added IS NOT NULL")
        )
        return (
            self._resolve_reconciles(marked_lines)
            .filter(is_kind(*kinds))
            .select(columns)
        )

    def rebalance_events(self, *kinds: str) -> DataFrame:
        """Return subscribe events and events of the given kinds, with their ``rebalance_no``.

        Each subscribe starts a rebalance, numbered from 1; events before the first get 0.
        """
        subscribe_count = running_sum(is_kind(SUBSCRIBE).cast("int"))
        return self.scan(
            self.group_events(SUBSCRIBE, *kinds), rebalance_no=subscribe_count
        )

    def _resolve_reconciles(self, marked_lines: DataFrame) -> DataFrame:
        """Convert reconciles to assigns when their member and added lines precede the next header."""

        def find_next_line(marker_col: str) -> RunningAggregate:
            line = F.struct("line_no", F.col(marker_col).alias("value"))
            return following(F.when(F.isnotnull(marker_col), line))

        def is_in_event(line_col: str) -> Column:
            next_header_line = F.col("next_header.line_no")
            return F.isnotnull(line_col) & (
                next_header_line.isNull()
                | (F.col(f"{line_col}.line_no") < next_header_line)
            )

        with_lookahead = self.scan(
            marked_lines,
            next_header=find_next_line("_header"),
            next_member=find_next_line("_member"),
            next_added=find_next_line("_added"),
        )
        is_assign = (
            is_kind(RECONCILE) & is_in_event("next_member") & is_in_event("next_added")
        )
        overrides = {
            "member": F.col("next_member.value"),
            "partitions": F.col("next_added.value"),
            "kind": F.lit(ASSIGN),
        }
        return with_lookahead.withColumns(
            {
                name: F.when(is_assign, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )


def explode_partitions(events: DataFrame, *, keep_others: bool = False) -> DataFrame:
    """Explode group events to one row per listed partition, as ``topic`` and ``partition_no``.

    With ``keep_others``, an event with no partitions keeps one row, with nulls in those columns.
    """
    explode = F.inline_outer if keep_others else F.inline
    return events.select(
        "*", explode(layout.parse_topic_partitions("partitions"))
    ).drop("partitions")


def run_log_events(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Write the event table from a table of log lines, or ``files:<folder>`` with one file per run.

    Lines before a run's first header go to ``quarantine``. A rerun overwrites both tables.
    """
    with scratch_scope():
        log = ClientLog(read_log_lines(spark, source))
        replace_table(log.stray_lines(), quarantine)
        return replace_table(log.events(), target)


def client_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``client_log_lines`` into typed events, preserving multi-line messages."""
    work_dir = new_work_dir(spark, "log_events")
    source = table_path(data_dir, "client_log_lines")
    return run_log_events(spark, source, f"{work_dir}/events", f"{work_dir}/quarantine")


def _get_lines_before_first_header(
    lines: DataFrame, flagged_lines: DataFrame
) -> DataFrame:
    """Return the lines that precede their run's first ``is_header`` row in ``flagged_lines``."""
    run_starts = flagged_lines.groupBy("run_id").agg(
        F.min("line_no").alias("first_line"),
        F.min(F.when(F.col("is_header"), F.col("line_no"))).alias("first_header"),
    )
    runs_with_orphans = materialize(
        run_starts.filter("first_header IS DISTINCT FROM first_line")
    )
    return (
        lookup_join(lines, runs_with_orphans, ["run_id"])
        .filter(
            "line_text IS NOT NULL AND (first_header IS NULL OR line_no < first_header)"
        )
        .select(lines.columns)
        .distinct()
    )
