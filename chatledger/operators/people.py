"""Reports about users: who comes back, whom messages no longer reach, which texts get an answer, and how conversations go.

None of them needs all rows of a user in one task.  Rows are first summed up by day or week, so the busiest user spreads
over as many tasks as everyone else's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.pairs import epoch_micros

_DAY = 24 * 3600 * 1_000_000


def user_retention(messages: DataFrame) -> DataFrame:
    """``cohort_week, weeks_after, cohort_users, active_users``: users who first wrote in a week, and who still write later.

    Weeks are named by their Monday.  Each cohort has a row for every week up to the last one in which anybody wrote.
    """
    written = messages.where((F.col("direction") == "inbound") & F.col("masked_from_addr").isNotNull())
    weeks = written.groupBy("masked_from_addr").agg(F.collect_set(F.date_trunc("week", "inserted_at").cast("date")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there is at most one row for every two weeks of history.
    last = active.withColumn("last", F.max("week").over(Window.partitionBy())).where("week = cohort_week")
    every = last.select("cohort_week", F.col("active_users").alias("cohort_users"), F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return every.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_after"), "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"))


def unreachable_users(ms: DataFrame) -> DataFrame:
    """``user, missed_messages, missed_since, last_reached_at`` for users whom the latest messages of ``ms`` don't reach.

    ``ms`` is message_status.  A message was on its way if it was sent, delivered or read, and reached the user if it was
    delivered or read.  The missed ones are those recorded after the last that reached the user.
    """
    on_its_way = F.coalesce("sent_at", "delivered_at", "read_at").isNotNull()
    reached = F.coalesce("delivered_at", "read_at").isNotNull()
    rows = ms.where((F.col("direction") == "outbound") & F.col("masked_addressees").isNotNull() & on_its_way).select(
        F.col("masked_addressees").alias("user"), F.to_date("inserted_at").alias("day"), "uuid", "inserted_at", reached.alias("reached"))
    days = rows.groupBy("user", "day").agg(F.max(F.when(F.col("reached"), F.col("inserted_at"))).alias("reached_at"))
    days = days.select("user", "day", F.max("reached_at").over(Window.partitionBy("user")).alias("last_reached_at"))
    missed = rows.where(~F.col("reached")).join(days, ["user", "day"]).where("last_reached_at IS NULL OR inserted_at > last_reached_at")
    by_id = missed.groupBy("user", "uuid").agg(F.min("inserted_at").alias("since"), F.first("last_reached_at").alias("last_reached_at"))
    return by_id.groupBy("user").agg(F.count(F.lit(1)).alias("missed_messages"), F.min("since").alias("missed_since"), F.first("last_reached_at").alias("last_reached_at"))


def content_performance(ms: DataFrame, messages: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """``content, messages, sent, delivered, read, answered``: distinct messages with each text that the bot sent since then.

    A message is answered if its addressee wrote back to the same line later, by at most 24 hours.  Days are as long as that
    wait.  So a reply counts if it is the last one of the message's day and later than it, or the first one of the next
    day and early enough; two times for each conversation and day tell, and no message meets its replies.
    """
    def day(offset: int = 0):
        return (F.floor(epoch_micros(F.col("inserted_at")) / _DAY) + offset).alias("day")

    at = F.col("inserted_at")
    replies = messages.where((F.col("direction") == "inbound") & F.col("masked_from_addr").isNotNull() & F.col("masked_addressees").isNotNull()).select(
        F.col("masked_from_addr").alias("user"), F.col("masked_addressees").alias("line"),
        F.inline(F.array(F.struct(day(), at.alias("same"), F.lit(None).cast("timestamp_ntz").alias("next")), F.struct(day(-1), F.lit(None).cast("timestamp_ntz").alias("same"), at.alias("next")))))
    replies = replies.groupBy("user", "line", "day").agg(F.max("same").alias("last_same"), F.min("next").alias("first_next"))
    sent = ms.where((F.col("direction") == "outbound") & F.col("content").isNotNull() & (at >= F.lit(since).cast("timestamp_ntz"))).select(
        F.col("masked_addressees").alias("user"), F.col("masked_from_addr").alias("line"), day(), "uuid", "content", "inserted_at", *[F.col(f"{s}_at").isNotNull().alias(s) for s in ("sent", "delivered", "read")])
    answered = (F.col("last_same") > at) | (F.col("first_next") <= at + F.expr("INTERVAL 24 HOURS"))
    marked = sent.join(replies, ["user", "line", "day"], "left").withColumn("answered", F.coalesce(answered, F.lit(False)))
    marks = ("sent", "delivered", "read", "answered")
    by_id = marked.groupBy("content", "uuid").agg(*[F.bool_or(m).alias(m) for m in marks])
    return by_id.groupBy("content").agg(F.count(F.lit(1)).alias("messages"), *[F.count_if(m).alias(m) for m in marks])


def user_lines(messages: DataFrame) -> DataFrame:
    """``user, line, inbound, uuid, inserted_at`` of each message between a user and a bot line, whoever wrote it."""
    inbound = F.col("direction") == "inbound"
    sender, addressee = F.col("masked_from_addr"), F.col("masked_addressees")
    return messages.where(F.col("direction").isin("inbound", "outbound") & sender.isNotNull() & addressee.isNotNull()).select(
        F.when(inbound, sender).otherwise(addressee).alias("user"), F.when(inbound, addressee).otherwise(sender).alias("line"), inbound.alias("inbound"), "uuid", "inserted_at")


def user_conversations(messages: DataFrame, pause_hours: int = 24) -> DataFrame:
    """``user, line, started_at, ended_at, started_by_user, inbound_messages, outbound_messages``, one row per conversation.

    A conversation ends where neither side writes for more than ``pause_hours``.  Time is cut into spans of that length:
    rows of one span always belong together, so only the first and last time of each span are put in order.
    """
    pause = pause_hours * 3600 * 1_000_000
    rows = user_lines(messages).withColumn("span", F.floor(epoch_micros(F.col("inserted_at")) / pause))
    spans = rows.groupBy("user", "line", "span").agg(
        F.min("inserted_at").alias("first"), F.max("inserted_at").alias("last"), F.min(F.when(F.col("inbound"), F.col("inserted_at"))).alias("first_inbound"))
    in_order = Window.partitionBy("user", "line").orderBy("span")
    gap = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(in_order))
    spans = spans.withColumn("starts", (F.coalesce(gap, F.lit(pause + 1)) > pause).cast("int")).withColumn("number", F.sum("starts").over(in_order))
    whole = Window.partitionBy("user", "line", "number")
    spans = spans.select("user", "line", "span", F.min("first").over(whole).alias("started_at"), F.max("last").over(whole).alias("ended_at"), F.min("first_inbound").over(whole).alias("first_inbound"))
    conversation = ["user", "line", "started_at"]
    by_id = rows.join(spans, ["user", "line", "span"]).groupBy(*conversation, "uuid").agg(
        F.bool_or("inbound").alias("inbound"), F.bool_or(~F.col("inbound")).alias("outbound"), F.first("ended_at").alias("ended_at"), F.first("first_inbound").alias("first_inbound"))
    return by_id.groupBy(*conversation).agg(
        F.first("ended_at").alias("ended_at"), F.coalesce(F.first("first_inbound") == F.col("started_at"), F.lit(False)).alias("started_by_user"),
        F.count_if("inbound").alias("inbound_messages"), F.count_if("outbound").alias("outbound_messages"))
