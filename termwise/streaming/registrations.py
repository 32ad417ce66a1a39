"""Registration streams: credit loads and enrolled pairs kept current as extracts arrive.

Registration extracts land as Parquet files in a folder. Each job reads the
folder as a file stream with a declared schema, joins the static status codes
(stream-static broadcast join), and keeps its progress in a checkpoint, so a
stopped job resumes where it left off: files already committed are never read
again and none is skipped. There is no watermark: a registration changed
months after its term began still counts.

- Enrolled pairs: ``dropDuplicates`` on (term, person) keeps one state entry
  per pair; the Parquet file sink in append mode writes each new pair once
  (its commit log makes the output exactly-once across restarts).
- Credit load: a running ``sum`` per (term, person) in the state store;
  ``update`` mode emits only the keys a micro-batch changed, and
  ``foreachBatch`` writes them under ``changes/batch_id=N/attempt=...``. A
  replayed batch writes the same values into a new attempt folder and nothing
  is deleted; the current table is the value of the latest batch per key, so
  output stays exactly-once. ``compact_credit_load`` stores the current values
  as a snapshot so that reads only combine it with later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwise.config import DEFAULT, Rules
from termwise.plans.registration import ENROLLED, enrolled_courses, full_or_part_time
from termwise.functions.terms import term_in_years
from termwise.sources.schemas import SCHEMAS
from termwise.sources.tables import run_name


# Files per micro-batch: a backlog (such as the first run over years of extracts)
# is drained in bounded batches rather than one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def registration_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    table: str = "sfrstcr",
) -> DataFrame:
    """Rows of ``table`` (registrations by default) as a stream of appended files, with the declared schema.

    ``source_dir`` is a folder of Parquet files, or a pattern that matches one file or folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_enrolled_pairs(
    regs: DataFrame, statuses: DataFrame, out_dir: str, checkpoint: str, rules: Rules = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Start the stream that appends each new enrolled (term, person) pair of the year range once."""
    enrolled = enrolled_courses(regs, statuses, rules)
    term = F.col("sfrstcr_term_code")
    pairs = (
        enrolled.filter((F.col("stvrsts_incl_sect_enrl") == ENROLLED) & term_in_years(term, rules.first_year, rules.last_year))
        .select("sfrstcr_term_code", "sfrstcr_pidm")
        .dropDuplicates(["sfrstcr_term_code", "sfrstcr_pidm"])
    )
    writer = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once).start()


def read_enrolled_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pairs written so far (only files the sink committed)."""
    return spark.read.parquet(out_dir).select("sfrstcr_term_code", "sfrstcr_pidm")


def start_credit_load(
    regs: DataFrame, statuses: DataFrame, out_dir: str, checkpoint: str, rules: Rules = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Start the stream that keeps enrolled credits per (term, person) current."""
    enrolled = enrolled_courses(regs, statuses, rules)
    sums = (
        enrolled.filter(F.col("stvrsts_incl_sect_enrl") == ENROLLED)
        .groupBy("sfrstcr_term_code", "sfrstcr_pidm")
        .agg(F.sum("sfrstcr_credit_hr").alias("term_registered_credits"))
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder; it carries the same values.
        batch.write.mode("errorifexists").parquet(f"{out_dir}/changes/batch_id={batch_id}/attempt={run_name()}")

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_changes)
    return _trigger(writer, once).start()


def _latest_values(changes: DataFrame) -> DataFrame:
    order = F.struct("batch_id", "attempt")
    return changes.groupBy("sfrstcr_term_code", "sfrstcr_pidm").agg(
        F.max_by("term_registered_credits", order).alias("term_registered_credits"), F.max(order).alias("_at")
    )


def _snapshot_and_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the newest snapshot (if any) and of every change batch after it."""
    changes = spark.read.parquet(f"{out_dir}/changes").select(
        "sfrstcr_term_code", "sfrstcr_pidm", "term_registered_credits", "batch_id", "attempt"
    )
    try:
        snaps = spark.read.parquet(f"{out_dir}/snapshots")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return changes
    upto = snaps.agg(F.max("upto")).first()[0]
    base = snaps.filter(F.col("upto") == upto).select(
        "sfrstcr_term_code", "sfrstcr_pidm", "term_registered_credits", F.col("upto").alias("batch_id"), F.lit("").alias("attempt")
    )
    return base.unionByName(changes.filter(F.col("batch_id") > upto))


def compact_credit_load(spark: SparkSession, out_dir: str) -> None:
    """Store the current values as a snapshot, so later reads skip the batches it covers.

    The snapshot covers every batch but the newest, which may still be being
    written; nothing is deleted (old batches are left to the site's retention
    policy). Safe to run while the stream runs: later batches are read on top of it.
    """
    rows = _snapshot_and_changes(spark, out_dir)
    newest = rows.agg(F.max("batch_id")).first()[0]
    upto = None if newest is None else rows.filter(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    current = _latest_values(rows.filter(F.col("batch_id") <= upto)).drop("_at")
    current.write.mode("errorifexists").parquet(f"{out_dir}/snapshots/upto={upto}/v={run_name()}")


def read_credit_load(spark: SparkSession, out_dir: str, rules: Rules = DEFAULT) -> DataFrame:
    """Current credit load: the latest value of every (term, person), with FT/PT."""
    latest = _latest_values(_snapshot_and_changes(spark, out_dir))
    return latest.select(
        "sfrstcr_term_code",
        "sfrstcr_pidm",
        F.col("term_registered_credits").cast("decimal(17,3)").alias("term_registered_credits"),
        full_or_part_time(F.col("term_registered_credits"), rules.full_time_credits).alias("ft_pt_ind"),
    )
