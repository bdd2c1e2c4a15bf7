"""All reference SQL by query name."""

from claimwise.plans import claim_sql, policy_sql, serving_sql, topic_sql
from claimwise.streaming import stream_sql


def reference_sql() -> dict[str, str]:
    return {**policy_sql.SQL, **claim_sql.SQL, **topic_sql.SQL, **serving_sql.SQL, **stream_sql.SQL}
