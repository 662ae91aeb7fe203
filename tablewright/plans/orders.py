"""Order state machines: step-to-step transitions, their counts and durations, and each
order's final state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import timefmt
from tablewright.operators.transitions import expand, weighted_transitions
from tablewright.sources.tables import read_table

TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_steps")


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted transitions; steps ordered by time, then state ascending with null first."""
    steps = read_steps(spark, data_dir).where(F.col("order_time").isNotNull())
    order = [F.col("order_time").asc(), F.col("order_type").asc_nulls_first()]
    return weighted_transitions(steps, "order_id", order, "order_type", "order_time")


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step paired with the step before it in its order."""
    return expand(step_transitions(spark, data_dir)).select(
        "order_id", "from_type", "to_type", "from_time", "to_time")


def order_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (step_transitions(spark, data_dir).groupBy("from_type", "to_type")
            .agg(F.sum("weight").alias("transitions"), F.countDistinct("order_id").alias("orders")))


def epoch_of_utc_text(text: Column) -> Column:
    """Epoch seconds of a real ``yyyy-MM-dd HH:mm:ss`` value read as UTC, else null; the
    explicit offset keeps the result independent of the session time zone."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(TIME_SHAPE), F.unix_seconds(parsed))


def order_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest seconds between consecutive states, per state pair."""
    t = step_transitions(spark, data_dir)
    secs = (epoch_of_utc_text(F.col("to_time")) - epoch_of_utc_text(F.col("from_time"))).alias("seconds")
    timed = t.where(F.col("to_type").isNotNull()).select("from_type", "to_type", "weight", secs).where(
        F.col("seconds").isNotNull())
    return (timed.groupBy("from_type", "to_type")
            .agg(F.sum("weight").alias("transitions"),
                 (F.sum(F.col("seconds") * F.col("weight")) / F.sum("weight")).alias("avg_seconds"),
                 F.max("seconds").alias("max_seconds")))


def order_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every order (ties: the larger state), with its number of steps.

    ``max`` over ``struct(time, state)`` is a hash aggregate with partial aggregation, so even
    an order with very many steps is reduced inside each task.
    """
    steps = read_steps(spark, data_dir).where(F.col("order_type").isNotNull() & F.col("order_time").isNotNull())
    return (steps.groupBy("order_id")
            .agg(F.max(F.struct("order_time", "order_type")).alias("_last"), F.count(F.lit(1)).alias("steps"))
            .select("order_id", F.col("_last.order_type").alias("final_type"),
                    F.col("_last.order_time").alias("final_time"), "steps"))


# The order states, in their usual sequence.
FUNNEL_STATES = ("created", "paid", "shipped", "delivered", "cancelled", "refunded", "returned")


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached each state, and their share of the orders that were created.

    States are compared after trimming and lower-casing, so ``Paid`` and `` paid`` are the
    same state; steps with another or no state are left out. Steps are first made distinct
    per ``(order, state)``, so repeated steps count once.
    """
    state = F.lower(F.trim(F.col("order_type")))
    reached = (read_steps(spark, data_dir).select("order_id", state.alias("state"))
               .where(F.col("state").isin(list(FUNNEL_STATES))).distinct())
    counts = reached.groupBy("state").agg(F.count(F.lit(1)).alias("orders"))
    created = F.max(F.when(F.col("state") == "created", F.col("orders"))).over(Window.partitionBy())
    return counts.withColumn("share_of_created", F.col("orders") / created)


def fulfilment_times(steps: DataFrame, hours_to_pay: int = 24) -> DataFrame:
    """When each created order was paid, shipped and delivered, in that order (see :func:`order_fulfilment_times`).

    Steps are first made distinct, so the windows of an order hold each second at most once per state. Every step needs only
    the time of the one before it, which one more column carries along.
    """
    seconds = epoch_of_utc_text(F.col("order_time"))
    state = F.translate(F.trim(F.col("order_type")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    stages = ["created", "paid", "shipped", "delivered"]
    timed = (steps.select("order_id", F.array_position(F.array(*map(F.lit, stages)), state).alias("stage"), seconds.alias("at"))
             .where((F.col("stage") > 0) & F.col("at").isNotNull()).distinct())
    # At the same second a step comes after the one that it needs.
    order = Window.partitionBy("order_id").orderBy("at", "stage").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("order_id")
    last_created = F.max(F.when(F.col("stage") == 1, F.col("at"))).over(order)
    timed = timed.withColumn("created", F.min(F.when(F.col("stage") == 1, F.col("at"))).over(whole))
    in_time = (F.col("stage") == 2) & (F.col("at") - last_created <= hours_to_pay * 3600)
    timed = timed.withColumn("in_time", in_time).withColumn("paid", F.min(F.when(F.col("in_time"), F.col("at"))).over(whole))
    timed = timed.withColumn("shipped", F.min(F.when((F.col("stage") == 3) & (F.col("at") >= F.col("paid")), F.col("at"))).over(whole))
    delivered = F.min(F.when((F.col("stage") == 4) & (F.col("at") >= F.col("shipped")), F.col("at")))
    found = timed.where("created is not null").groupBy("order_id").agg(*(F.first(c).alias(c) for c in ("created", "paid", "shipped")), delivered.alias("delivered"))
    return found.select("order_id", *(timefmt.datetime_string(F.col(c)).alias(f"{c}_time") for c in stages))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First creation of every order, its first payment within a day of a creation, and the first shipping and delivery after that.

    A time is null where the step is missing or the one before it is.
    """
    return fulfilment_times(read_steps(spark, data_dir))
