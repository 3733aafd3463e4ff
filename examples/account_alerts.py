"""Alert on address inserts and updates that closely follow a customer's email change.

This pattern indicates an account takeover. The pipeline is not a built-in job; run it by its
dotted path, with the common options and two custom ones::

    rowtide job examples.account_alerts.account_alerts --options '{
      "customer_table": "customers", "address_table": "addresses", "state_dir": ...}'
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, HOUR, period_number
from rowtide.jobs import Job, TwoSteps, Wiring
from rowtide.plans.running import run_job_on_archive
from rowtide.streaming.event_time import restore_event_time, with_watermark
from rowtide.streaming.flow import BatchHandler, Flow

# Salt the join key to reduce skew: a guest account owns a large share of all addresses.
SALT_BUCKETS = 8


def account_alerts(wiring: Wiring) -> Job:
    """Append alerts to account_alerts. ``alert_hours`` and ``late_hours`` both default to 24."""
    tables = [wiring.table("customer_table"), wiring.table("address_table")]
    alert_window = wiring.options.get("alert_hours", 24) * HOUR
    lateness = wiring.options.get("late_hours", 24) * HOUR

    def build_steps(sink: BatchHandler) -> TwoSteps:
        def build_flow(
            customers: DataFrame, addresses: DataFrame, clock: DataFrame
        ) -> Flow:
            streams = (
                with_watermark(df, lateness, clock) for df in (customers, addresses)
            )
            return Flow(
                find_address_writes_after_email_changes(*streams, alert_window), sink
            )

        return wiring.on_envelopes(tables, build_flow, before=["email"])

    return wiring.appending("account_alerts", build_steps)


def find_address_writes_after_email_changes(
    customers: DataFrame, addresses: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Join each email change to the same customer's address writes up to ``within`` later."""
    period = period_number("ts", within)
    is_new_email = F.isnotnull("before") & ~F.col("before.email").eqNullSafe(
        F.col("after.email")
    )
    email_changes = customers.filter((F.col("op") == "u") & is_new_email).select(
        F.col("after.id").alias("customer_id"),
        F.col("before.email").alias("old_email"),
        F.col("after.email").alias("new_email"),
        F.col("ts").alias("email_ts"),
        F.explode(F.array(period, period + 1)).alias("period"),
        F.explode(F.lit(list(range(SALT_BUCKETS)))).alias("lane"),
    )
    address_writes = addresses.filter(F.col("op").isin("c", "u")).select(
        "after.customer_id",
        F.col("after.id").alias("address_id"),
        F.col("ts").alias("address_ts"),
        period.alias("period"),
        F.pmod(F.hash("offset_no"), F.lit(SALT_BUCKETS)).alias("lane"),
    )
    event_time_cols = restore_event_time("email_ts"), restore_event_time("address_ts")
    return (
        email_changes.join(address_writes, ["customer_id", "period", "lane"])
        .filter(
            F.col("address_ts").between(
                F.col("email_ts"), F.col("email_ts") + F.lit(within)
            )
        )
        .select("customer_id", "address_id", "old_email", "new_email", *event_time_cols)
    )


def user_pipeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a complete topic archive through the standard job entry point."""
    return run_job_on_archive(
        spark,
        data_dir,
        "examples.account_alerts.account_alerts",
        customer_table="customers",
        address_table="addresses",
        input_is_complete=True,
    )
