"""Visits: a host's requests up to the next long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.predicates import is_failed


def host_visits(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit of each host, with its entry and exit page, length and errors.

    A visit goes on as long as each request comes at most ``pause_minutes``
    after the one before. Requests without ``event_time`` are left out. Of
    several endpoints requested at a visit's first or last instant, the first
    in code-point order is the entry or exit.

    Requests of one host within one clock slot as long as the pause always
    belong together. So they are combined per slot first, and only the slots
    are put in order: their number per host depends on the time covered, not
    on how busy the host is.
    """
    seconds = pause_minutes * 60
    slot = F.floor(F.unix_seconds("event_time") / seconds)
    pages = logs.where(F.col("event_time").isNotNull()).groupBy("host", slot.alias("slot"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failed()).alias("errors"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    in_order = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = (
        pages.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", F.when(F.coalesce(pause > seconds * 1_000_000, F.lit(True)), F.col("first")))
        .select("host", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("visit_start"))
    )
    per_page = pages.join(visits, ["host", "slot"]).groupBy("host", "visit_start", "endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return per_page.groupBy("host", "visit_start").agg(
        F.max("last").alias("visit_end"),
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("endpoints"),
        F.sum("errors").alias("errors"),
        F.min(F.struct("first", "endpoint"))["endpoint"].alias("entry_endpoint"),
        F.min(F.struct(-F.unix_micros("last"), "endpoint"))["endpoint"].alias("exit_endpoint"),
    )


def visit_slots(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each host's requests by clock slots as long as the pause: partial visits that can be added up later.

    Slots of the same host and number, from any batches, belong together, however late they come.
    """
    slot = F.floor(F.unix_seconds("event_time") / (pause_minutes * 60))
    return logs.where(F.col("event_time").isNotNull()).groupBy("host", slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("requests"), F.count_if(is_failed()).alias("errors"))


def visits_of_slots(slots: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """The visits that ``visit_slots`` of any number of batches make up: host, visit_start, visit_end, requests, errors."""
    whole = slots.groupBy("host", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    in_order = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)), F.col("first"))
    return (
        whole.withColumn("begins", begins)
        .withColumn("visit_start", F.last("begins", ignorenulls=True).over(in_order))
        .groupBy("host", "visit_start")
        .agg(F.max("last").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    )


def page_transitions(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """How often each endpoint is followed by each other one within a visit, and by how many hosts.

    Rows equal in every column count once; requests without ``event_time`` are
    left out. Requests of the same instant follow each other by endpoint.

    A host's requests are ordered within clock slots twice as long as the
    pause, so that a busy host isn't sorted as a whole. The first request of a
    slot can only follow the last one of the slot before, and only if that one
    came in the slot's second half.
    """
    time, seconds = F.unix_seconds("event_time"), pause_minutes * 120
    slot = F.floor(time / seconds)
    requests = logs.where(F.col("event_time").isNotNull())
    in_order = Window.partitionBy("host", "slot").orderBy("event_time", "endpoint")
    within = requests.distinct().select("host", slot.alias("slot"), "event_time", "endpoint").select(
        "*", F.lag("event_time").over(in_order).alias("time_before"), F.lag("endpoint").over(in_order).alias("endpoint_before"))
    second_half = F.pmod(time, F.lit(seconds)) >= seconds / 2
    last = requests.where(second_half).groupBy("host", (slot + 1).alias("slot")).agg(F.max(F.struct("event_time", "endpoint")).alias("last"))
    opens_slot = F.col("time_before").isNull()
    steps = within.join(last, ["host", "slot"], "left").select(
        "host", "event_time", "endpoint",
        F.when(opens_slot, F.col("last.event_time")).otherwise(F.col("time_before")).alias("time_before"),
        F.when(opens_slot, F.col("last.endpoint")).otherwise(F.col("endpoint_before")).alias("endpoint_before"),
    )
    pause = F.unix_micros("event_time") - F.unix_micros("time_before")
    per_host = (
        steps.where(pause <= pause_minutes * 60_000_000)
        .groupBy(F.col("endpoint_before").alias("from_endpoint"), F.col("endpoint").alias("to_endpoint"), "host")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    return per_host.groupBy("from_endpoint", "to_endpoint").agg(F.sum("transitions").alias("transitions"), F.count(F.lit(1)).alias("hosts"))
