"""Entity resolution: identify user accounts that belong to the same person."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import cluster_by_shared_value
from millrace.operators.frames import melt

CONTACT_FIELDS = ("email", "address")


def cluster_users(
    user_log: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Cluster user ids transitively linked by shared contact details, including historical values and deleted users.

    Values are trimmed and their ASCII letters lowercased before comparison. Blank values never
    match.
    """
    users = user_log.select("record_value.after.*").where("id IS NOT NULL")
    normalized_fields = {
        name: F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
        for name in fields
    }
    return cluster_by_shared_value(
        users, melt(users, ["id"], normalized_fields).where("value != ''")
    )
