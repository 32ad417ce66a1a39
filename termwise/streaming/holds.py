"""Registrations made under a registration hold, found while both arrive as streams.

Each side keeps one state entry per distinct row, and the join matches a person's rows whichever comes first.
There is no watermark: a registration or a hold entered months late still counts, so the state grows
with the data and belongs into the RocksDB state store. The Parquet sink and the checkpoint let a stopped run go on
without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwise.plans.holds import in_force
from termwise.plans.registration import ENROLLED

REGISTRATION = ["sfrstcr_term_code", "sfrstcr_pidm", "sfrstcr_crn", "sfrstcr_activity_date"]
HOLD = ["sprhold_hldd_code", "sprhold_from_date", "sprhold_to_date"]


def _filled(column: str, kind: str, value: str | int) -> Column:
    """A column that holds no NULLs, declared so. Otherwise it counts as nullable only in batches without rows of its side, and the state of a stopped run no longer fits."""
    return F.coalesce(F.col(column), F.lit(value).cast(kind)).alias(column)


def registrations_under_hold(regs: DataFrame, statuses: DataFrame, holds: DataFrame, hold_types: DataFrame) -> DataFrame:
    """Enrolled registrations, each with every unreleased registration hold in force when it was made.

    ``regs`` and ``holds`` may be streams or tables; repeated rows count once. A hold without an end is never in force.
    """
    counted = statuses.filter(F.col("stvrsts_incl_sect_enrl") == ENROLLED).select("stvrsts_code")
    blocking = hold_types.filter(F.col("stvhldd_reg_hold_ind") == "Y").select("stvhldd_code")
    never = "1900-01-01 00:00:00"
    made = regs.filter(F.col("sfrstcr_activity_date").isNotNull() & F.col("sfrstcr_pidm").isNotNull())
    made = made.join(F.broadcast(counted), F.col("sfrstcr_rsts_code") == F.col("stvrsts_code"), "left_semi").select(
        "sfrstcr_term_code", _filled("sfrstcr_pidm", "long", 0), "sfrstcr_crn", _filled("sfrstcr_activity_date", "timestamp_ntz", never)
    )
    held = holds.filter((F.col("sprhold_release_ind") == "N") & (F.col("sprhold_from_date") <= F.col("sprhold_to_date")) & F.col("sprhold_pidm").isNotNull())
    held = held.join(F.broadcast(blocking), F.col("sprhold_hldd_code") == F.col("stvhldd_code"), "left_semi").select(
        _filled("sprhold_pidm", "long", 0), _filled("sprhold_hldd_code", "string", ""),
        *[_filled(c, "timestamp_ntz", never) for c in ("sprhold_from_date", "sprhold_to_date")],
    )
    same = F.col("sfrstcr_pidm") == F.col("sprhold_pidm")
    during = in_force(F.col("sprhold_from_date"), F.col("sprhold_to_date"), F.col("sfrstcr_activity_date"))
    return made.dropDuplicates().join(held.dropDuplicates(), same & during).select(*REGISTRATION, *HOLD)


REGISTRATIONS_UNDER_HOLD_SQL = """
SELECT DISTINCT r.sfrstcr_term_code, r.sfrstcr_pidm, r.sfrstcr_crn, r.sfrstcr_activity_date, h.sprhold_hldd_code, h.sprhold_from_date, h.sprhold_to_date
FROM sfrstcr r JOIN stvrsts v ON v.stvrsts_code = r.sfrstcr_rsts_code AND v.stvrsts_incl_sect_enrl = 'Y'
JOIN sprhold h ON h.sprhold_pidm = r.sfrstcr_pidm AND r.sfrstcr_activity_date BETWEEN h.sprhold_from_date AND h.sprhold_to_date
JOIN stvhldd t ON t.stvhldd_code = h.sprhold_hldd_code AND t.stvhldd_reg_hold_ind = 'Y'
WHERE h.sprhold_release_ind = 'N'
"""


def start_registrations_under_hold(found: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append what the stream ``found`` gives to the table at ``out_dir``."""
    writer = found.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
