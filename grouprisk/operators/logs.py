"""Matching a log of per-round predictions to the labelled contacts.

Training runs log one score per (run, round, contact). Every audit of such a
log starts from the same *scored rows*: the log with redelivered messages
counted once and null scores dropped, inner-joined to the contacts (each
contact once) for its label and groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.functions.losses import predicted_class
from grouprisk.sources.tables import distinct_contacts, once_per_key

LOG_COLUMNS = ["log_id", "run_id", "round", "contact_id", "split", "score"]


def contact_labels(contacts: DataFrame, group_cols: Sequence[str] = ("job",)) -> DataFrame:
    """``contact_id``, the group columns and ``y`` = 1 if ``subscribed`` is 'yes'."""
    people = distinct_contacts(contacts, [*group_cols, "subscribed"])
    return people.select(
        "contact_id",
        *group_cols,
        (F.col("subscribed") == "yes").cast("int").alias("y"),
    )


def scored_log(
    score_log: DataFrame,
    contacts: DataFrame,
    group_cols: Sequence[str] = ("job",),
    threshold: float = 0.5,
) -> DataFrame:
    """Scored rows: one per distinct ``log_id`` with a score and a known contact.

    Copies of a ``log_id`` are identical rows, so removing exact copies
    keeps one per ``log_id``; the partial aggregate drops copies on the map
    side, before any shuffle. The join to the contacts then shuffles the log
    by ``contact_id``; a contact with a very large share of the log makes a
    skewed partition there, which adaptive execution's skew-join handling
    splits across tasks.

    Columns: the log columns, the group columns, ``y`` and ``pred``
    (1 where ``score`` is strictly above ``threshold``).
    """
    log = once_per_key(score_log.select(*LOG_COLUMNS).filter(F.col("score").isNotNull()), "log_id")
    people = contact_labels(contacts, group_cols)
    return log.join(people, "contact_id", "inner").withColumn(
        "pred", predicted_class("score", threshold)
    )
