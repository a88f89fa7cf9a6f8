"""Tables over time: the daily backlog of open orders, and where each buying
person lived.

Neither expands a row into one row per day or gathers a person's orders in one
task: the backlog sums entries and exits per date, and address versions compare
neighbours in one global order of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.ranking import global_positions
from starmart.plans import model as M
from starmart.schemas import NOT_INFORMED
from starmart.sources.raw import ORD, Sources

OPEN_STAGES = ("purchased", "approved", "shipped")


def daily_order_backlog(src: Sources) -> DataFrame:
    """Open orders at the end of each day by stage, and how many of them are past
    their estimated delivery date, from the first to the last purchase date.

    An order is in the furthest stage dated that day or earlier, even if steps
    before it are missing, and leaves the backlog when delivered.  Canceled and
    unavailable orders never count, nor do delivered ones without a delivery
    time."""
    times = {"purchased": "order_purchase_timestamp", "approved": "order_approved_at", "shipped": "order_delivered_carrier_date",
             "delivered": "order_delivered_customer_date", "due": "order_estimated_delivery_date"}
    first = M.first_headers(src["order_headers"].select("order_id", "order_status", *times.values(), ORD))
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    orders = first.select(status.alias("status"), *[F.to_date(C.parse_timestamp(c)).alias(name) for name, c in times.items()]) \
        .filter(F.col("purchased").isNotNull() & ~F.col("status").isin("canceled", "unavailable")
                & ((F.col("status") != "delivered") | F.col("delivered").isNotNull()))

    # An order is in a stage from its date until the first later step, and overdue there from the day after it was due.
    never = F.lit("9999-12-31").cast("date")
    steps = [*OPEN_STAGES, "delivered"]
    spans = []
    for i, stage in enumerate(OPEN_STAGES):
        start = F.greatest("purchased", F.coalesce(stage, never))
        end = F.least(*[F.coalesce(later, never) for later in steps[i + 1:]], never)
        late = F.greatest(start, F.coalesce(F.date_add("due", 1), never))
        spans += [F.struct(F.lit(stage).alias("stage"), start.alias("start"), end.alias("end"), F.lit(1).alias("open"), F.lit(0).alias("overdue")),
                  F.struct(F.lit(stage).alias("stage"), late.alias("start"), end.alias("end"), F.lit(0).alias("open"), F.lit(1).alias("overdue"))]
    span = orders.select(F.explode(F.array(*spans)).alias("s")).select("s.*").filter("start < end")
    events = span.select("stage", F.explode(F.array(
        F.struct(F.col("start").alias("date"), "open", "overdue"),
        F.struct(F.col("end").alias("date"), (-F.col("open")).alias("open"), (-F.col("overdue")).alias("overdue")))).alias("e")) \
        .groupBy("stage", F.col("e.date").alias("snapshot_date")).agg(F.sum("e.open").alias("open"), F.sum("e.overdue").alias("overdue"))

    days = orders.agg(F.min("purchased").alias("lo"), F.max("purchased").alias("hi")).filter("lo is not null") \
        .select(F.explode(F.sequence("lo", "hi")).alias("snapshot_date"), F.array(*map(F.lit, OPEN_STAGES)).alias("stages")) \
        .select("snapshot_date", F.explode("stages").alias("stage"))
    # One row per day and stage: a stage's window holds some hundred rows a year.
    so_far = Window.partitionBy("stage").orderBy("snapshot_date")

    def total(column: str) -> F.Column:
        return F.sum(F.coalesce(column, F.lit(0))).over(so_far).cast("bigint")

    return days.join(events, ["snapshot_date", "stage"], "left") \
        .select("snapshot_date", "stage", total("open").alias("open_orders"), total("overdue").alias("overdue_orders"))


def dim_customer_history(src: Sources) -> DataFrame:
    """Dated address versions of every buying person: one per unbroken run of
    orders (by purchase time, then id) with the same postcode prefix, without gap
    or overlap; the last is valid without end."""
    orders = M.first_headers(src["order_headers"].select("order_id", "customer_id", "order_purchase_timestamp", ORD)) \
        .select("order_id", "customer_id", C.parse_timestamp("order_purchase_timestamp").alias("time")).filter("time is not null")
    places = M.first_customers(src["shop_customers"].select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", ORD))
    bought = orders.join(places, "customer_id").select("customer_unique_id", "time", "order_id", F.col("customer_zip_code_prefix").alias("zip"), "customer_city", "customer_state")
    placed = global_positions(bought, ["customer_unique_id", "time", "order_id"])

    before = placed.select((F.col("pos") + 1).alias("pos"), F.col("customer_unique_id").alias("person_before"), F.col("zip").alias("zip_before"))
    starts = placed.join(before, "pos", "left").filter(
        ~(F.col("customer_unique_id").eqNullSafe(F.col("person_before")) & F.col("zip").eqNullSafe(F.col("zip_before")) & F.col("person_before").isNotNull()))
    runs = global_positions(starts.drop("person_before", "zip_before"), ["pos"], "run")
    after = runs.select((F.col("run") - 1).alias("run"), F.col("pos").alias("next_pos"), F.col("time").alias("next_time"), F.col("customer_unique_id").alias("next_person"))
    firsts = runs.groupBy("customer_unique_id").agg(F.min("run").alias("first_run"))
    end = placed.agg((F.max("pos") + 1).alias("end"))  # one row
    return runs.join(after, "run", "left").join(firsts, "customer_unique_id").crossJoin(F.broadcast(end)).select(
        "customer_unique_id", (F.col("run") - F.col("first_run") + 1).cast("int").alias("version"), F.col("zip").alias("zip_code_prefix"),
        C.fill_label("customer_city", NOT_INFORMED).alias("customer_city"), C.fill_label("customer_state", NOT_INFORMED).alias("customer_state"),
        F.col("time").alias("valid_from"), F.when(F.col("next_person") == F.col("customer_unique_id"), F.col("next_time")).alias("valid_to"),
        (F.coalesce("next_pos", "end") - F.col("pos")).alias("orders"))
