"""Reports over the history of report runs: ``run_id, question, status, ...`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import number_rows
from marquee.plans.export import audit_totals


def audit_run_totals(history: DataFrame) -> DataFrame:
    """Reports that succeeded, failed and ran, per run; repeated deliveries count once."""
    return audit_totals(history.distinct().select("run_id", "status"))


AUDIT_RUN_TOTALS_SQL = """
SELECT run_id, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) AS total
FROM (SELECT DISTINCT * FROM report_audit) GROUP BY run_id
"""


def report_failure_streaks(history: DataFrame) -> DataFrame:
    """Unbroken series of failed runs per report, and the run that ended each.

    Rows are numbered per report, once over all runs and once over the failed
    ones. The two numbers keep their distance exactly as long as a streak lasts.
    """
    runs = number_rows(history.distinct().select("question", "run_id", "status", "last_update"),
                       ["run_id"], "at", partition_by=["question"]).checkpoint(eager=True)
    failed = number_rows(runs.where("status = 'FAILED'"), ["run_id"], "nth", partition_by=["question"])
    streaks = (failed.groupBy("question", (F.col("at") - F.col("nth")).alias("distance"))
               .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
                    F.count(F.lit(1)).alias("failures"),
                    F.min_by("last_update", "run_id").alias("failed_since"),
                    (F.max("at") + 1).alias("at")))
    following = runs.select("question", "at", F.col("run_id").alias("next_run"))
    return streaks.join(following, ["question", "at"], "left").select(
        "question", "first_run", "last_run", "failures", "failed_since", "next_run")


REPORT_FAILURE_STREAKS_SQL = """
WITH runs AS (
  SELECT *, lead(run_id) OVER w AS following,
         coalesce(lag(status) OVER w, '') <> 'FAILED' AS starts
  FROM (SELECT DISTINCT * FROM report_audit) WINDOW w AS (PARTITION BY question ORDER BY run_id)),
streaks AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY question ORDER BY run_id) AS streak
  FROM runs WHERE status = 'FAILED')
SELECT question, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS failures,
       arg_min(last_update, run_id) AS failed_since,
       nullif(max(coalesce(following, 9223372036854775807)), 9223372036854775807) AS next_run
FROM streaks GROUP BY question, streak
"""


def report_slowdowns(history: DataFrame, window: int = 31, factor: int = 3) -> DataFrame:
    """Successful runs that took over ``factor`` times the median of the ``window`` (an odd
    number) successful runs of the same report before them.

    Runs are numbered per report and dealt into blocks that overlap by one window, so the
    history of one report spreads over many tasks. Times are compared to four decimals.
    """
    runs = number_rows(history.distinct().where("status = 'SUCCESS'").select("question", "run_id", "execution_time"),
                       ["run_id"], "at", start=0, partition_by=["question"])
    size = 100 * window
    first, last = F.floor(F.col("at") / size), F.floor((F.col("at") + window) / size)
    blocks = runs.withColumn("block", F.explode(F.array_distinct(F.array(first, last))))
    before = Window.partitionBy("question", "block").orderBy("at").rowsBetween(-window, -1)
    times = F.array_sort(F.collect_list("execution_time").over(before))
    judged = (blocks.withColumn("times", times)
              .where((F.col("block") == first) & (F.size("times") == window))
              .withColumn("usual_time", F.col("times")[window // 2]))
    exact = [F.round(c, 4).cast("decimal(20,4)") for c in ("execution_time", "usual_time")]
    return judged.where(exact[0] > exact[1] * factor).select("question", "run_id", "execution_time", "usual_time")


REPORT_SLOWDOWNS_SQL = """
SELECT question, run_id, execution_time, usual_time
FROM (SELECT *, median(execution_time) OVER w AS usual_time, count(*) OVER w AS earlier
      FROM (SELECT DISTINCT * FROM report_audit) WHERE status = 'SUCCESS'
      WINDOW w AS (PARTITION BY question ORDER BY run_id ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING))
WHERE earlier = 31 AND execution_time::DECIMAL(20,4) > 3 * usual_time::DECIMAL(20,4)
"""
