"""What changed between two versions of the referral table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(landed: DataFrame, earlier: dt.datetime) -> DataFrame:
    """Rows that the current table holds more or less often than the one known at ``earlier``.

    A version holds, for every referral, its rows from the latest export known
    at that time, repeats included. Returns the columns of ``landed`` but for
    the export's own, with ``n_before`` and ``n_after``. Referrals without a new
    export are dropped before any row is compared.
    """
    export, before = F.struct("exported_at", "source_file"), F.col("exported_at") < F.lit(earlier)
    latest = landed.groupBy(F.col("referral_id").alias("id")).agg(
        F.max(F.when(before, export)).alias("old"), F.max(export).alias("new")).where("not old <=> new")
    same_id = F.col("referral_id").eqNullSafe(F.col("id"))
    rows = landed.join(latest, same_id & (export.eqNullSafe(F.col("old")) | export.eqNullSafe(F.col("new"))))
    content = [c for c in landed.columns if c not in ("exported_at", "source_file")]
    return rows.groupBy(*content).agg(
        F.count_if(export.eqNullSafe(F.col("old"))).alias("n_before"),
        F.count_if(export.eqNullSafe(F.col("new"))).alias("n_after")).where("n_before != n_after")
