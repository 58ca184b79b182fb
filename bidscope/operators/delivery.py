"""Which outbox messages are still to be sent, for a delivery worker outside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = ["run_id", "feed", "rule_id", "listing_id"]


def _tries(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("run_id", "feed", F.coalesce("rule_id", F.lit(0)).alias("rule_id"), "listing_id", "attempted_at", "delivered")


def outbox_pending(outbox: DataFrame, deliveries: DataFrame, *, send: bool = True, feeds: dict[str, bool] | None = None,
                   channels: dict[str, str] | None = None) -> DataFrame:
    """Messages that no attempt has delivered, with the number and time of the attempts so far.

    One delivered attempt is enough, whatever came before or after it; an attempt
    that failed or got no answer delivers nothing.  Nothing is pending without
    ``send``, nor in a feed that ``feeds`` switches off.  ``channels`` names another
    channel for all messages of a feed; '' leaves that of each message.  Attempts
    are reduced to one row per message before the join.
    """
    tries = _tries(deliveries).groupBy(*MESSAGE).agg(
        F.bool_or(F.coalesce("delivered", F.lit(False))).alias("sent"), F.count("*").alias("attempts"),
        F.max("attempted_at").alias("last_attempt"))
    off = [feed for feed, on in (feeds or {}).items() if not on]
    channel = F.col("channel")
    for feed, name in (channels or {}).items():
        if name:
            channel = F.when(F.col("feed") == feed, F.lit(name)).otherwise(channel)
    wanted = outbox.filter(F.lit(send) & ~F.col("feed").isin(off))
    return wanted.join(tries, MESSAGE, "left").filter(~F.coalesce("sent", F.lit(False))).select(
        *MESSAGE, channel.alias("channel"), "rank", "message",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt")


def sent(messages: DataFrame) -> DataFrame:
    """Delivered attempts for ``messages``, made now, in the columns that ``outbox_pending`` reads."""
    return messages.select(*MESSAGE, F.current_timestamp().alias("attempted_at"), F.lit(True).alias("delivered"))


def all_attempts(*deliveries: DataFrame) -> DataFrame:
    """Attempts from several places in one table."""
    first, *others = map(_tries, deliveries)
    for other in others:
        first = first.unionByName(other)
    return first
