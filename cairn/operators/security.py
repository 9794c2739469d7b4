"""Row-level access: rows visible only to viewers from allowed e-mail domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@' (null when there is none)."""
    return F.nullif(F.lower(F.regexp_extract(email, r"@([^@]+)$", 1)), F.lit(""))


def restrict_rows(df: DataFrame, viewer: str | Column, allowed_domains: str) -> DataFrame:
    """Rows whose ``allowed_domains`` array holds the viewer's e-mail domain.

    ``viewer`` is an e-mail address, or a column such as ``current_user()``
    where the session user is an address.
    """
    who = F.lit(viewer) if isinstance(viewer, str) else viewer
    domain = email_domain(who)
    allowed = F.transform(F.col(allowed_domains), lambda d: F.lower(d))
    return df.filter(F.coalesce(F.array_contains(allowed, domain), F.lit(False)))
