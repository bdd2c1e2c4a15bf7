"""Reference SQL (DuckDB dialect) for the queries that read the topics."""

from claimwise.plans.claim_sql import CLAIM_CLEAN
from claimwise.plans.policy_sql import POLICY_CLEAN, RATED

POLICY_FIELDS = ["id", "Gender", "Age", "Driving_License", "Region_Code", "Previously_Insured", "Vehicle_Age",
                 "Vehicle_Damage", "Annual_Premium", "Policy_Sales_Channel", "Vintage", "Response"]
CLAIM_FIELDS = ["claim_id", "customer_id", "claim_amount", "claim_date", "claim_status", "branch"]


def _landed(fields: list[str], extra: str = "") -> str:
    cols = ", ".join(f"coalesce(json_extract_string(value, '$.{f}'), '') AS {f}" for f in fields)
    return f"SELECT {extra}{cols} FROM"


LANDED_POLICIES = f"landed_policies AS ({_landed(POLICY_FIELDS)} policy_messages)"
LANDED_CLAIMS = f"landed_claims AS ({_landed(CLAIM_FIELDS)} claim_messages)"

_POLICY_TYPES = {"id": "BIGINT", "Age": "INTEGER", "Driving_License": "INTEGER", "Region_Code": "DOUBLE",
                 "Previously_Insured": "INTEGER", "Annual_Premium": "DECIMAL(12,2)",
                 "Policy_Sales_Channel": "DOUBLE", "Vintage": "INTEGER", "Response": "INTEGER"}


def _typed(f: str) -> str:
    t = _POLICY_TYPES.get(f)
    return f"CAST(NULLIF({f}, '') AS {t}) AS {f}" if t else f"NULLIF({f}, '') AS {f}"


TYPED_POLICIES = (LANDED_POLICIES + ", typed_policies AS (SELECT "
                  + ", ".join(_typed(f) for f in POLICY_FIELDS) + " FROM landed_policies)")

TYPED_CLAIMS = LANDED_CLAIMS + """, typed_claims AS (
  SELECT NULLIF(claim_id, '') AS claim_id, CAST(NULLIF(customer_id, '') AS BIGINT) AS customer_id,
         CAST(NULLIF(claim_amount, '') AS DECIMAL(12,2)) AS claim_amount, NULLIF(claim_date, '') AS claim_date,
         NULLIF(claim_status, '') AS claim_status, NULLIF(branch, '') AS branch
  FROM landed_claims)"""

TOPIC_CLAIM_TOTALS = TYPED_CLAIMS + """,
topic_claims_clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
             ORDER BY customer_id, claim_amount, claim_date, claim_status, branch) AS rn
    FROM typed_claims
    WHERE claim_id IS NOT NULL AND customer_id IS NOT NULL AND claim_amount IS NOT NULL AND claim_date IS NOT NULL
      AND claim_status IS NOT NULL AND branch IS NOT NULL) WHERE rn = 1
),
topic_claim_totals AS (
  SELECT customer_id, CAST(sum(claim_amount) AS DECIMAL(12,2)) AS Total_Claim_Amount FROM topic_claims_clean
  WHERE customer_id IN (SELECT id FROM policy_rows WHERE id IS NOT NULL) GROUP BY customer_id
)"""

TOPIC_RATED = TYPED_POLICIES + "," + RATED.replace("FROM policy_rows", "FROM typed_policies")

DRAIN_POLICIES_SQL = "WITH " + LANDED_POLICIES + " SELECT * FROM landed_policies"
DRAIN_CLAIMS_SQL = "WITH " + LANDED_CLAIMS + " SELECT * FROM landed_claims"
CAST_FOR_LOAD_SQL = "WITH " + TYPED_POLICIES + " SELECT * FROM typed_policies"
PREMIUM_FROM_TOPIC_SQL = "WITH " + TOPIC_RATED + " SELECT id, Base_Premium, Final_Premium, Premium_Status FROM rated"
CLAIMS_FROM_TOPIC_SQL = "WITH " + TOPIC_CLAIM_TOTALS + " SELECT * FROM topic_claim_totals"

_EXPORT_CLEAN = POLICY_CLEAN
_TOPIC_CLEAN = (TYPED_POLICIES + "," + POLICY_CLEAN.replace("FROM policy_rows", "FROM typed_policies")
                .replace("policy_complete", "topic_complete").replace("policy_ranked", "topic_ranked")
                .replace("policy_clean", "topic_clean"))
_CHANGED = ", ".join(f"CASE WHEN e.{f} IS DISTINCT FROM t.{f} THEN '{f}' END" for f in POLICY_FIELDS[1:])

POLICY_VERSION_CHANGES_SQL = "WITH " + _EXPORT_CLEAN + "," + _TOPIC_CLEAN + f"""
SELECT * FROM (
  SELECT e.id, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_fields,
         e.Annual_Premium AS export_premium, t.Annual_Premium AS topic_premium
  FROM policy_clean e JOIN topic_clean t USING (id))
WHERE len(changed_fields) > 0"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH messages AS (SELECT * FROM policy_messages UNION ALL SELECT * FROM claim_messages),
ordered AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev_ts FROM messages)
SELECT topic, partition, count(*) AS message_count, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE timestamp < prev_ts) AS out_of_order
FROM ordered GROUP BY topic, partition"""

_REFRESH_FIELDS = ", ".join(POLICY_FIELDS)
_REFRESH_RATED = RATED.replace(POLICY_CLEAN, "").lstrip(",").replace("policy_clean", "current_policies")

REFRESH_FROM_TOPICS_SQL = "WITH " + POLICY_CLEAN + "," + CLAIM_CLEAN + "," + TYPED_CLAIMS + f""",
arrived_policies AS (
  SELECT timestamp, partition, "offset", {", ".join(_typed(f).replace(f"({f},", f"(json_extract_string(value, '$.{f}'),") for f in POLICY_FIELDS)}
  FROM policy_messages),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS place
  FROM arrived_policies
  WHERE id IS NOT NULL AND Age IS NOT NULL AND Previously_Insured IS NOT NULL AND Vehicle_Age IS NOT NULL
    AND Vehicle_Damage IS NOT NULL AND Annual_Premium IS NOT NULL),
current_policies AS (
  SELECT {_REFRESH_FIELDS}, 'topic' AS source FROM newest WHERE place = 1
  UNION ALL
  SELECT {_REFRESH_FIELDS}, 'export' FROM policy_clean WHERE id NOT IN (SELECT id FROM newest)),
{_REFRESH_RATED},
all_claims AS (
  SELECT claim_id, customer_id, CAST(claim_amount AS DECIMAL(12,2)) AS claim_amount, claim_date, claim_status, branch
  FROM claims_complete
  UNION ALL
  SELECT claim_id, customer_id, claim_amount, claim_date, claim_status, branch FROM typed_claims
  WHERE claim_id IS NOT NULL AND customer_id IS NOT NULL AND claim_amount IS NOT NULL AND claim_date IS NOT NULL
    AND claim_status IS NOT NULL AND branch IS NOT NULL),
each_claim AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
                               ORDER BY customer_id, claim_amount, claim_date, claim_status, branch) AS place
  FROM all_claims),
totals AS (SELECT customer_id, sum(claim_amount) AS total FROM each_claim WHERE place = 1 GROUP BY customer_id)
SELECT r.id, c.source, r.Base_Premium, r.Final_Premium, r.Premium_Status, r.Risk_Score, r.Risk_Level,
       CAST(t.total AS DECIMAL(12,2)) AS Total_Claim_Amount
FROM rated r JOIN current_policies c USING (id) LEFT JOIN totals t ON t.customer_id = r.id"""

SQL = {
    "refresh_from_topics": REFRESH_FROM_TOPICS_SQL,
    "drain_policies": DRAIN_POLICIES_SQL,
    "drain_claims": DRAIN_CLAIMS_SQL,
    "drain_resume": DRAIN_CLAIMS_SQL,
    "stream_bounded_batches": DRAIN_POLICIES_SQL,
    "cast_for_load": CAST_FOR_LOAD_SQL,
    "premium_from_topic": PREMIUM_FROM_TOPIC_SQL,
    "claims_from_topic": CLAIMS_FROM_TOPIC_SQL,
    "policy_version_changes": POLICY_VERSION_CHANGES_SQL,
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY_SQL,
}
