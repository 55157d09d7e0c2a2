"""Labelling rules: tag priority, list category, recency label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailplan.params import BACKFILL_HISTORICAL_LABEL, BACKFILL_RECENT_LABEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_new_tagged(tags) -> Column:
    """Tags mention 'new' anywhere, ignoring case ('renewal' counts); null is false."""
    return F.coalesce(F.lower(_col(tags)).contains("new"), F.lit(False))


def tag_priority(tags) -> Column:
    """New-offer test priority from free-text tags; the first matching rule wins.
    Substrings count inside words, so 'New laptop' holds both 'new' and 'top'."""
    t = F.coalesce(F.lower(_col(tags)), F.lit(""))
    new, top, must = t.contains("new"), t.contains("top"), t.contains("must try")
    return (F.when(new & top & must, 1).when(new & must, 2).when(new & top, 3)
            .when(new, 4).otherwise(99).cast("int"))


def file_category(datafile) -> Column:
    """'CLS' when the list name holds 'CLS' in any case, else 'OPS' likewise, else 'Normal'."""
    u = F.upper(_col(datafile))
    return (F.when(u.contains("CLS"), "CLS").when(u.contains("OPS"), "OPS")
            .otherwise("Normal"))


def recency_label(offer_date, cutoff: str) -> Column:
    """Backfill label: historical before the recency cutoff, recent otherwise."""
    return F.when(_col(offer_date) < F.to_timestamp(F.lit(cutoff)), BACKFILL_HISTORICAL_LABEL) \
        .otherwise(BACKFILL_RECENT_LABEL)


def last_send_date(offer_date) -> Column:
    """The offer date as printed in a plan: 'yyyy-MM-dd', or 'N/A' when absent."""
    return F.coalesce(F.date_format(_col(offer_date), "yyyy-MM-dd"), F.lit("N/A"))
