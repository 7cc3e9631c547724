"""Read-outs of the site's A/B experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import conform, json_value
from souk.plans.base import clean_events
from souk.plans.sql_common import CLEAN_EVENTS
from souk.session import use_utc
from souk.sources.tables import Tables

CONTROL = "A"


def experiment_readout(site_events: DataFrame) -> DataFrame:
    """Devices and conversion per experiment and arm, with lift and z-score against control.

    Devices that saw several arms of an experiment are left out of it. A device converts with
    a purchase at or after it first saw its arm.
    """
    events = clean_events(site_events)
    seen = (events.select("device_id", "event_time", json_value("props", "$.exp.id", "bigint").alias("experiment_id"),
                          json_value("props", "$.exp.arm", "string").alias("arm"))
                  .filter(F.col("experiment_id").isNotNull() & F.col("arm").isNotNull())
                  .groupBy("experiment_id", "device_id")
                  .agg(F.min("arm").alias("arm"), F.max("arm").alias("other"), F.min("event_time").alias("since"))
                  .filter(F.col("arm") == F.col("other")))
    bought = events.filter(F.col("event_type") == "purchase").groupBy("device_id").agg(F.max("event_time").alias("last"))
    arms = (seen.join(bought, "device_id", "left").groupBy("experiment_id", "arm")
                .agg(F.count("*").alias("devices"), F.count_if(F.col("last") >= F.col("since")).alias("converted")))

    n, x = F.col("devices"), F.col("converted")
    control = Window.partitionBy("experiment_id")  # holds one row for each arm
    n0, x0 = [F.max(F.when(F.col("arm") == CONTROL, c)).over(control) for c in (n, x)]
    arms = arms.withColumn("n0", n0).withColumn("x0", x0)
    joint = (x + F.col("x0")) / (n + F.col("n0"))
    spread = F.sqrt(joint * (1 - joint) * (1 / n + 1 / F.col("n0")))
    out = (arms.withColumn("conversion", x / n)
               .withColumn("lift", F.when(F.col("arm") != CONTROL, F.col("conversion") - F.col("x0") / F.col("n0")))
               .withColumn("z", F.try_divide("lift", spread)))
    return conform(out, "experiment_id bigint, arm string, devices bigint, converted bigint, "
                        "conversion double, lift double, z double")


def experiment_readout_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return experiment_readout(Tables(spark, root).site_events)


EXPERIMENT_READOUT_SQL = "WITH " + CLEAN_EVENTS + """,
x AS (SELECT device_id, event_time, CASE WHEN json_valid(props) THEN props END AS p FROM clean),
e AS (SELECT device_id, event_time, CAST(p ->> '$.exp.id' AS BIGINT) AS experiment_id, p ->> '$.exp.arm' AS arm FROM x
      WHERE json_type(p, '$.exp.id') IN ('UBIGINT', 'BIGINT') AND json_type(p, '$.exp.arm') = 'VARCHAR'),
d AS (SELECT experiment_id, device_id, any_value(arm) AS arm, min(event_time) AS since
      FROM e GROUP BY 1, 2 HAVING count(DISTINCT arm) = 1),
a AS (SELECT experiment_id, arm, count(*) AS n,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clean c WHERE c.device_id = d.device_id
                                            AND c.event_type = 'purchase' AND c.event_time >= d.since)) AS x
      FROM d GROUP BY 1, 2),
j AS (SELECT a.*, c.n AS n0, c.x AS x0, (a.x + c.x) / (a.n + c.n) AS p
      FROM a LEFT JOIN a c ON c.experiment_id = a.experiment_id AND c.arm = 'A' AND a.arm <> 'A')
SELECT experiment_id, arm, n AS devices, x AS converted, x / n AS conversion, x / n - x0 / n0 AS lift,
       CASE WHEN p > 0 AND p < 1 THEN (x / n - x0 / n0) / sqrt(p * (1 - p) * (1 / n + 1 / n0)) END AS z
FROM j
"""
