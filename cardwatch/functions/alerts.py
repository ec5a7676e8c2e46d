"""Alert fields: type, message text, replay-safe id and ISO time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.config import FRAUD_TYPE

# Default wording of the alert message; it names the card, the amount of the
# transaction that raised the alert and the window mean.
DETAILS_TEMPLATE = "Card %d: amount %.1f outside normal range; window mean %.4f"


def fraud_details(card_id="card_id", amount="amount", mean="mean", template: str = DETAILS_TEMPLATE) -> Column:
    return F.format_string(template, F.col(card_id), F.col(amount).cast("double"), F.col(mean))


def replay_safe_id(*parts) -> Column:
    """32 lower-case hex digits from the window key and bounds.

    Rerunning a job over the same data gives the same id, so retried writes
    can be recognised downstream; pass times as numbers, whose text does not
    depend on the session's time zone.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]))


def random_id() -> Column:
    """A random UUID per alert, for callers that want a fresh id on every run."""
    return F.expr("uuid()")


def fraud_type() -> Column:
    return F.lit(FRAUD_TYPE)


def iso_local_text(ts) -> Column:
    """ISO-8601 date-time in UTC without zone, shortest exact form.

    yyyy-MM-ddTHH:mm, then :ss unless seconds and fraction are zero, then a
    dot and 3 or 6 fraction digits when there is a fraction.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    frac = F.pmod(micros, 1_000_000)
    secs = F.pmod(F.floor(micros / 1_000_000), 60)
    utc = F.to_utc_timestamp(t, F.current_timezone())
    base = F.date_format(utc, "yyyy-MM-dd'T'HH:mm")
    ss = F.date_format(utc, ":ss")
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when((secs == 0) & (frac == 0), base)
        .when(frac == 0, F.concat(base, ss))
        .when(F.pmod(frac, 1000) == 0, F.concat(base, ss, F.lit("."), F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0")))
        .otherwise(F.concat(base, ss, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
