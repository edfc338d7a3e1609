"""Log template mining, used to detect new message types.

No message formats are hard-coded. An event is counted under the template of its header line.
Continuation lines, such as those of a stack trace, get their own templates, with an empty logger
and level. There are three steps:

1. Mask words that contain a digit, and count lines per resulting candidate template (*shape*).
2. Mask variable words, such as topic names: those that mostly occur in high-cardinality slots.
   A *slot* is a token position at which otherwise identical candidates differ.
3. Flag a rare template as ``maybe_cut`` if it is a prefix of a far more common one. It could be
   either a truncated line or a new message, so it remains a separate template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs import layout
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.skew import lookup_join
from keyloom.sources.log_files import read_log_lines
from keyloom.sources.stored import StoredTable, replace_table
from keyloom.sources.tables import table_path
from keyloom.sources.workspace import new_work_dir

MASK = "<*>"

_WORD_PATTERN = r"[\p{L}\d_-]++(?:\.[\p{L}\d_-]++)*+"
_WORD_WITH_DIGIT_PATTERN = rf"(?<![\p{{L}}\d_-])(?=[\p{{L}}_.-]*+\d){_WORD_PATTERN}"
_TOKEN_PATTERN = rf"(?s)<\*>|{_WORD_PATTERN}|."
_MASK_LIST_PATTERN = r"<\*>(?:, <\*>)++"
_TRUNCATED_HEADER_PATTERN = rf"{layout.HEADER_START_PATTERN}|\A\[[^\]]*\z"
_BEFORE_LAST_WORD_PATTERN = r"(?s)\A(.*?)(?:<\*>[., ]*+)?[\p{L}_.-]*+\z"

_VARIABLE_CARDINALITY_THRESHOLD = 4
_TRUNCATION_RARITY_FACTOR = 20
_RARE_FREQUENCY_THRESHOLD = 0.001
_TEMPLATE_KEY = ["logger", "level", "template"]


def learn_templates(lines: DataFrame) -> DataFrame:
    """Return ``line_count``, an example and ``maybe_cut`` per logger, level and ``template``."""
    messages = layout.parse_headers(lines).selectExpr(
        "run_id", "line_no", "logger", "level", "coalesce(body, line_text) AS body"
    )
    messages = messages.fillna("", ["logger", "level"]).distinct()
    candidates = _merge_duplicate_templates(
        messages.select(
            "logger",
            "level",
            F.regexp_replace("body", _WORD_WITH_DIGIT_PATTERN, MASK).alias("template"),
            F.lit(1).alias("line_count"),
            F.struct("run_id", "line_no", "body").alias("example"),
        )
    )
    return _flag_truncated_templates(
        _merge_duplicate_templates(_mask_variable_words(candidates))
    )


def run_log_templates(
    spark: SparkSession,
    source: str,
    target: str,
    load_id: str,
    last_known_run: int | None = None,
) -> DataFrame:
    """Report the log templates in ``source`` and store them for the next load.

    ``is_rare`` marks templates that cover less than 0.1% of lines. ``is_new`` marks those seen
    neither in an earlier load nor in this load's runs up to ``last_known_run``. Writes ``known``
    and ``report`` under ``target``, and returns the report.
    """
    known = StoredTable(
        spark, f"{target}/known", "logger string, level string, template string"
    )
    with scratch_scope():
        templates = learn_templates(read_log_lines(spark, source))
        added = known.append(
            known.unknown(templates, _TEMPLATE_KEY, before=load_id), load_id
        )
        line_share = F.col("line_count") / templates.agg(F.sum("line_count")).first()[0]
        in_known_run = (F.col("example.run_id") <= F.lit(last_known_run)).eqNullSafe(
            True
        )
        report = templates.join(
            added.withColumn("new", F.lit(True)), _TEMPLATE_KEY, "left"
        ).select(
            *_TEMPLATE_KEY,
            F.expr("if(level = '', 0, line_count)").alias("event_count"),
            "line_count",
            line_share.alias("line_share"),
            (line_share < _RARE_FREQUENCY_THRESHOLD).alias("is_rare"),
            (F.isnotnull("new") & ~in_known_run).alias("is_new"),
            "maybe_cut",
            F.col("example.run_id").alias("example_run_id"),
            F.col("example.line_no").alias("example_line_no"),
            F.col("example.body").alias("example"),
        )
        return replace_table(report, f"{target}/report")


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message templates in ``client_log_lines``.

    Templates absent from the first half of the runs are flagged as new.
    """
    source = table_path(data_dir, "client_log_lines")
    runs = read_log_lines(spark, source).select("run_id").distinct()
    median_run_id = runs.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    return run_log_templates(
        spark, source, new_work_dir(spark, "templates"), "all", median_run_id
    )


def _merge_duplicate_templates(templates: DataFrame) -> DataFrame:
    """Merge duplicate templates, collapsing lists of masks so that list length is ignored."""
    return materialize(
        templates.withColumn(
            "template", F.regexp_replace("template", _MASK_LIST_PATTERN, MASK)
        )
        .groupBy(_TEMPLATE_KEY)
        .agg(F.sum("line_count").alias("line_count"), F.min("example").alias("example"))
    )


def _mask_variable_words(templates: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all("template", F.lit(_TOKEN_PATTERN), 0)
    exploded_tokens = templates.select(
        F.col("example").dropFields("body").alias("shape"),
        "line_count",
        tokens.alias("tokens"),
        _fingerprint(tokens).alias("fingerprint"),
    ).select(
        "shape",
        "line_count",
        "fingerprint",
        F.posexplode("tokens").alias("place", "word"),
    )
    # XOR a word's hash out of the fingerprint to get the hash of its surrounding context.
    slot_hash = F.col("fingerprint").bitwiseXOR(F.xxhash64("place", "word"))
    words = exploded_tokens.filter(F.col("word").rlike(r"\p{L}|<\*>"))
    words = materialize(words.withColumn("slot", slot_hash).drop("fingerprint"))

    variable_slots = (
        words.filter("place > 0")
        .groupBy("slot")
        .agg(
            F.count("*").alias("fillers"), F.max(F.col("word") == MASK).alias("masked")
        )
        .filter(
            F.col("fillers")
            >= F.when(F.col("masked"), 2).otherwise(_VARIABLE_CARDINALITY_THRESHOLD)
        )
    )
    vote = F.when(F.isnotnull("fillers"), F.col("line_count")).otherwise(
        -F.col("line_count")
    )
    variable_words = (
        lookup_join(words, materialize(variable_slots), ["slot"], "left")
        .groupBy("word")
        .agg(F.sum(vote).alias("votes"))
        .filter("votes > 0")
    )
    mask_positions = (
        lookup_join(words, materialize(variable_words), ["word"], "left_semi")
        .groupBy("shape")
        .agg(F.collect_list("place").alias("places"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("places", position), MASK).otherwise(token)

    return (
        templates.withColumn("shape", F.col("example").dropFields("body"))
        .join(mask_positions, "shape", "left")
        .withColumn("template", F.array_join(F.transform(tokens, mask_token), ""))
    )


def _fingerprint(tokens: Column) -> Column:
    hashes = F.transform(tokens, lambda token, position: F.xxhash64(position, token))
    return F.aggregate(
        hashes, F.xxhash64("logger", "level"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _flag_truncated_templates(templates: DataFrame) -> DataFrame:
    """Add ``maybe_cut`` to flag templates that may come from truncated lines.

    Truncation can occur inside a variable, so templates are also matched with the last word masked.
    """
    prefixes = materialize(
        templates.filter(F.col("line_count") >= _TRUNCATION_RARITY_FACTOR)
        .filter(F.length("template") > 0)
        .withColumn("kept", F.explode(F.sequence(F.lit(0), F.length("template") - 1)))
        .groupBy(
            "logger", "level", F.xxhash64(F.left("template", "kept")).alias("beginning")
        )
        .agg(F.max("line_count").alias("whole_lines"))
    )
    last_masked = F.concat(
        F.regexp_extract("template", _BEFORE_LAST_WORD_PATTERN, 1), F.lit(MASK)
    )
    join_key = F.explode(F.array(F.xxhash64("template"), F.xxhash64(last_masked)))
    truncated = (
        lookup_join(
            templates.withColumn("beginning", join_key), prefixes, prefixes.columns[:3]
        )
        .filter(F.col("whole_lines") >= F.col("line_count") * _TRUNCATION_RARITY_FACTOR)
        .select(*_TEMPLATE_KEY, F.lit(True).alias("cut"))
        .distinct()
    )
    is_truncated = F.col("cut") | F.col("template").rlike(_TRUNCATED_HEADER_PATTERN)
    flagged = templates.join(truncated, _TEMPLATE_KEY, "left").withColumn(
        "maybe_cut", is_truncated.eqNullSafe(True)
    )
    return materialize(flagged.drop("cut"))
