"""Key correspondents: whom mail from well-connected people reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.operators.generate import bucketed
from courier.operators.senders import address_of
from courier.operators.threads import one_per_message
from courier.session import fresh_dir
from courier.sources.store import write_table

# Share of a person's score that their mail hands on to its recipients.
HANDED_ON = 0.85
# Steps in one plan, and the relative change of a score over these steps at which the work ends.
STEPS, PRECISION = 5, 1e-7


def mail_links(records: DataFrame) -> DataFrame:
    """(sender, recipient, n): messages from one address to another; a message counts once per recipient."""
    mail = one_per_message(records, "from_addr", "to_addrs").select(address_of(F.col("from_addr")).alias("sender"), "to_addrs")
    each = mail.select("sender", F.explode(F.array_distinct(F.transform("to_addrs", address_of))).alias("recipient"))
    return each.where("sender != '' and recipient != '' and sender != recipient").groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("n"))


def key_correspondents(links: DataFrame) -> DataFrame:
    """(address, score, n_received) for each end of ``links`` (sender, recipient, n); scores sum to 1.

    A score is a part that all people have alike, plus what senders hand on in proportion to their
    messages; people who send nothing hand theirs on to everyone. What goes to everyone changes
    scores by a common factor only, so the steps leave it out and the scores are scaled at the end.
    Each few steps are stored in the shared folder, so a lost executor costs no more than these.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "correspondents")
    links = write_table(links, f"{folder}/links")
    sent = links.groupBy("sender").agg(F.sum("n").alias("sent"))
    shares = links.join(sent, "sender").select("sender", "recipient", (HANDED_ON * F.col("n") / F.col("sent")).alias("share"))
    # In buckets of senders, shares stay where they are in every step, and no scores pass through the driver.
    shares = bucketed(spark, shares, f"{folder}/shares", ("sender",))
    ends = links.select(F.col("recipient").alias("address"), "n", F.lit(0).alias("sends")).union(links.select("sender", F.lit(0).cast("long"), F.lit(1)))
    people = write_table(ends.groupBy("address").agg(F.sum("n").alias("n_received"), F.max("sends").alias("sends")), f"{folder}/people")

    alike = people.select("address", F.lit(1.0).alias("score"))
    scores, change, k = alike, 1.0, 0
    n, total, handing = people.agg(F.count(F.lit(1)), F.sum(F.lit(1.0)), F.sum("sends")).first()
    while n and change > PRECISION:
        # Scaled to the sum that the final scores have, so that only their proportions are left to settle.
        scores = scores.select("address", (F.col("score") * (n / (total - HANDED_ON * handing))).alias("score"))
        after = scores
        for _ in range(STEPS):
            handed = shares.join(after.hint("shuffle_hash"), shares.sender == after.address).select(F.col("recipient").alias("address"), (F.col("share") * F.col("score")).alias("score"))
            after = handed.union(alike).groupBy("address").agg(F.sum("score").alias("score"))
        k += 1
        after = write_table(after, f"{folder}/scores-{k}")
        both = after.join(scores.select("address", F.col("score").alias("before")).hint("shuffle_hash"), "address").join(people.hint("shuffle_hash"), "address")
        moved = F.max(F.abs(1 - F.col("before") / F.col("score")))
        change, total, handing = both.agg(moved, F.sum("score"), F.sum(F.col("score") * F.col("sends"))).first()
        scores = after
    return scores.join(people.hint("shuffle_hash"), "address").select("address", (F.col("score") / F.lit(total)).alias("score"), "n_received")
