"""Reference SQL (DuckDB dialect) for the streaming queries' final results."""

from claimwise.plans.claim_sql import calendar_date
from claimwise.plans.topic_sql import CLAIM_FIELDS, LANDED_CLAIMS, LANDED_POLICIES, TOPIC_CLAIM_TOTALS, TYPED_POLICIES

_ISO = """CASE WHEN regexp_full_match(json_extract_string(value, '$.claim_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(value, '$.claim_date'), '%Y-%m-%d') AS DATE) END"""

LATE_CLAIM_ARRIVALS_SQL = f"""
SELECT * FROM (
  SELECT partition, "offset", coalesce(json_extract_string(value, '$.claim_id'), '') AS claim_id,
         {_ISO} AS claim_date, timestamp AS arrival,
         CAST(date_diff('day', {_ISO}, CAST(timestamp AS DATE)) AS INTEGER) AS days_late
  FROM claim_messages)
WHERE claim_date IS NOT NULL AND days_late > 30"""

STREAM_CLAIM_TOTALS_SQL = "WITH " + TOPIC_CLAIM_TOTALS + " SELECT * FROM topic_claim_totals"

STREAM_DEDUP_CLAIMS_SQL = """
WITH m AS (SELECT *, coalesce(json_extract_string(value, '$.claim_id'), '') AS claim_id FROM claim_messages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY timestamp, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY claim_id) AS copies
  FROM m WHERE claim_id <> '')
SELECT claim_id, partition AS first_partition, "offset" AS first_offset, timestamp AS first_timestamp, copies
FROM ranked WHERE rn = 1"""

STREAM_CLAIMS_DAILY_WINDOWS_SQL = """
SELECT date_trunc('day', timestamp) AS window_start, count(*) AS message_count,
       CAST(coalesce(sum(CAST(NULLIF(json_extract_string(value, '$.claim_amount'), '') AS DECIMAL(12,2))), 0)
            AS DECIMAL(22,2)) AS amount_total
FROM claim_messages GROUP BY 1"""

STREAM_ORPHAN_CLAIMS_SQL = """
SELECT partition, "offset", coalesce(json_extract_string(value, '$.claim_id'), '') AS claim_id,
       CAST(json_extract_string(value, '$.customer_id') AS BIGINT) AS customer_id
FROM claim_messages
WHERE coalesce(json_extract_string(value, '$.customer_id'), '') <> ''
  AND CAST(json_extract_string(value, '$.customer_id') AS BIGINT)
      NOT IN (SELECT id FROM policy_rows WHERE id IS NOT NULL)"""

MESSAGE_REDELIVERIES_SQL = """
SELECT topic, value, count(*) AS copies, min(timestamp) AS first_timestamp
FROM (SELECT topic, value, timestamp FROM policy_messages UNION ALL SELECT topic, value, timestamp FROM claim_messages)
GROUP BY topic, value HAVING count(*) >= 2"""

_POSITIONED = TYPED_POLICIES.replace(
    "landed_policies AS (SELECT ", 'landed_policies AS (SELECT partition, "offset", ').replace(
    "typed_policies AS (SELECT ", 'typed_policies AS (SELECT partition, "offset", ')

STREAM_POLICY_SCORING_SQL = "WITH " + _POSITIONED + """,
rates AS (
  SELECT partition, "offset", id, Annual_Premium,
         CAST((CASE WHEN Age > 60 THEN 0.15 ELSE 0 END) + (CASE WHEN Vehicle_Age = '> 2 Years' THEN 0.10 ELSE 0 END)
            + (CASE WHEN Vehicle_Damage = 'Yes' THEN 0.08 ELSE 0 END)
            + (CASE WHEN Previously_Insured = 0 THEN 0.05 ELSE 0 END) AS DECIMAL(3,2)) AS rate,
         CAST((CASE WHEN Age > 60 THEN 30 ELSE 0 END) + (CASE WHEN Vehicle_Age = '> 2 Years' THEN 20 ELSE 0 END)
            + (CASE WHEN Vehicle_Damage = 'Yes' THEN 25 ELSE 0 END)
            + (CASE WHEN Previously_Insured = 0 THEN 15 ELSE 0 END)
            + (CASE WHEN Annual_Premium > 50000 THEN 10 ELSE 0 END) AS INTEGER) AS Risk_Score
  FROM typed_policies
  WHERE id IS NOT NULL AND Age IS NOT NULL AND Previously_Insured IS NOT NULL AND Vehicle_Age IS NOT NULL
    AND Vehicle_Damage IS NOT NULL AND Annual_Premium IS NOT NULL
)
SELECT partition, "offset", id, CAST(ROUND(Annual_Premium * (1 + rate), 2) AS DECIMAL(12,2)) AS Final_Premium,
       CASE WHEN ROUND(Annual_Premium * (1 + rate), 2) > 60000 THEN 'High' ELSE 'Normal' END AS Premium_Status,
       Risk_Score,
       CASE WHEN Risk_Score <= 30 THEN 'Low' WHEN Risk_Score <= 60 THEN 'Medium' ELSE 'High' END AS Risk_Level
FROM rates"""

CLAIMS_WITH_POLICY_AT_ARRIVAL_SQL = f"""
WITH scored AS ({STREAM_POLICY_SCORING_SQL}),
versions AS (SELECT s.*, m.timestamp FROM scored s JOIN policy_messages m USING (partition, "offset")),
arrivals AS (
  SELECT partition, "offset", timestamp, coalesce(json_extract_string(value, '$.claim_id'), '') AS claim_id,
         CAST(NULLIF(json_extract_string(value, '$.customer_id'), '') AS BIGINT) AS customer_id
  FROM claim_messages)
SELECT partition, "offset", claim_id, customer_id, policy_timestamp, Final_Premium, Premium_Status, Risk_Score, Risk_Level
FROM (
  SELECT c.*, v.timestamp AS policy_timestamp, v.Final_Premium, v.Premium_Status, v.Risk_Score, v.Risk_Level,
         row_number() OVER (PARTITION BY c.partition, c."offset"
                            ORDER BY v.timestamp DESC NULLS LAST, v.partition DESC, v."offset" DESC) AS place
  FROM arrivals c LEFT JOIN versions v ON v.id = c.customer_id AND v.timestamp <= c.timestamp)
WHERE place = 1"""

_FIRST_CLAIMS = f"""first_claims AS (
  SELECT claim_id, timestamp, {calendar_date("json_extract_string(value, '$.claim_date')")} AS claim_date,
         CAST(NULLIF(json_extract_string(value, '$.customer_id'), '') AS BIGINT) AS customer_id,
         CAST(NULLIF(json_extract_string(value, '$.claim_amount'), '') AS DECIMAL(12,2)) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY timestamp, partition, "offset") AS place
        FROM (SELECT *, json_extract_string(value, '$.claim_id') AS claim_id FROM claim_messages) WHERE claim_id <> '')
  WHERE place = 1)"""

_DELAYS = _FIRST_CLAIMS + """,
delays AS (
  SELECT CAST(date_trunc('month', claim_date) AS DATE) AS claim_month,
         CAST((year(timestamp) - year(claim_date)) * 12 + month(timestamp) - month(claim_date) AS INTEGER) AS delay_months,
         count(*) AS claim_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount_total
  FROM first_claims GROUP BY 1, 2)"""

CLAIM_REPORTING_DELAYS_SQL = "WITH " + _DELAYS + """
SELECT *, CAST(sum(amount_total) OVER (PARTITION BY claim_month ORDER BY delay_months) AS DECIMAL(22,2)) AS cumulative_amount
FROM delays"""

CLAIM_RESERVES_SQL = "WITH " + _DELAYS + """,
cells AS (
  SELECT claim_month, 2024 * 12 + 12 - year(claim_month) * 12 - month(claim_month) AS age,
         greatest(delay_months, 0) AS delay, amount_total
  FROM delays WHERE claim_month <= DATE '2024-12-01'),
months AS (SELECT DISTINCT claim_month, age FROM cells WHERE delay <= age),
grown AS (
  SELECT m.claim_month, m.age, d.delay,
         (SELECT coalesce(sum(amount_total), 0) FROM cells c WHERE c.claim_month = m.claim_month AND c.delay <= d.delay) AS amount
  FROM months m, (SELECT unnest(range(0, (SELECT max(age) + 1 FROM months))) AS delay) d WHERE d.delay <= m.age),
factors AS (
  SELECT a.delay, CASE WHEN sum(a.amount) > 0 THEN CAST(sum(b.amount) AS DOUBLE) / CAST(sum(a.amount) AS DOUBLE) ELSE 1 END AS f
  FROM grown a JOIN grown b ON a.claim_month = b.claim_month AND b.delay = a.delay + 1 GROUP BY a.delay),
result AS (
  SELECT claim_month, amount AS reported_amount,
         coalesce((SELECT product(f) FROM factors WHERE factors.delay >= g.age), 1) AS growth_factor,
         (SELECT coalesce(sum(amount_total), 0) FROM cells c WHERE c.claim_month = g.claim_month AND c.delay > g.age) AS later_amount
  FROM grown g WHERE delay = age)
SELECT claim_month, CAST(reported_amount AS DECIMAL(22,2)) AS reported_amount, growth_factor,
       CAST(reported_amount AS DOUBLE) * growth_factor AS expected_amount, CAST(later_amount AS DECIMAL(22,2)) AS later_amount
FROM result"""

CLAIM_BURSTS_SQL = "WITH " + _FIRST_CLAIMS + """,
gaps AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) <= INTERVAL 168 HOURS AS soon
  FROM first_claims WHERE customer_id IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN soon THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY timestamp
                                                        ROWS UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT customer_id, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS claim_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount_total
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 3"""

CLAIMS_AFTER_POLICY_CHANGE_SQL = "WITH " + _FIRST_CLAIMS + """,
versions AS (
  SELECT timestamp, partition, "offset", CAST(NULLIF(json_extract_string(value, '$.id'), '') AS BIGINT) AS id
  FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS place
        FROM policy_messages) WHERE place = 1)
SELECT c.claim_id, c.customer_id, c.timestamp AS claim_timestamp, v.partition AS policy_partition,
       v."offset" AS policy_offset, v.timestamp AS policy_timestamp
FROM first_claims c JOIN versions v ON v.id = c.customer_id
WHERE c.timestamp BETWEEN v.timestamp AND v.timestamp + INTERVAL 720 HOURS"""

_OBJECT = "json_valid(value) AND json_type(value) = 'OBJECT'"


def _unconvertible(fields: dict[str, str]) -> str:
    return " OR ".join(f"({f} <> '' AND TRY_CAST({f} AS {t}) IS NULL)" for f, t in fields.items())


SCREEN_TOPICS_SQL = f"""
WITH {LANDED_POLICIES.replace("SELECT ", 'SELECT topic, partition, "offset", value, ', 1).replace("policy_messages", f"policy_messages WHERE {_OBJECT}")},
{LANDED_CLAIMS.replace("SELECT ", 'SELECT topic, partition, "offset", value, ', 1).replace("claim_messages", f"claim_messages WHERE {_OBJECT}")},
screened AS (
  SELECT topic, partition, "offset", 'not_an_object' AS reason, value
  FROM (FROM policy_messages UNION ALL FROM claim_messages) WHERE NOT ({_OBJECT})
  UNION ALL
  SELECT topic, partition, "offset",
         CASE WHEN '' IN (id, Age, Previously_Insured, Vehicle_Age, Vehicle_Damage, Annual_Premium) THEN 'incomplete'
              WHEN {_unconvertible({"id": "BIGINT", "Age": "INTEGER", "Driving_License": "INTEGER", "Region_Code": "DOUBLE",
                                    "Previously_Insured": "INTEGER", "Annual_Premium": "DECIMAL(12,2)",
                                    "Policy_Sales_Channel": "DOUBLE", "Vintage": "INTEGER", "Response": "INTEGER"})}
              THEN 'bad_number' END, value
  FROM landed_policies
  UNION ALL
  SELECT topic, partition, "offset",
         CASE WHEN len(list_filter(json_keys(value), lambda k: k NOT IN {tuple(CLAIM_FIELDS)})) > 0 THEN 'unknown_key'
              WHEN '' IN {"(" + ", ".join(CLAIM_FIELDS) + ")"} THEN 'incomplete'
              WHEN {_unconvertible({"customer_id": "BIGINT", "claim_amount": "DECIMAL(12,2)"})} THEN 'bad_number' END, value
  FROM landed_claims)
SELECT * FROM screened WHERE reason IS NOT NULL"""

SQL = {
    "screen_topics": SCREEN_TOPICS_SQL,
    "claims_after_policy_change": CLAIMS_AFTER_POLICY_CHANGE_SQL,
    "claim_reporting_delays": CLAIM_REPORTING_DELAYS_SQL,
    "claim_reserves": CLAIM_RESERVES_SQL,
    "claim_bursts": CLAIM_BURSTS_SQL,
    "late_claim_arrivals": LATE_CLAIM_ARRIVALS_SQL,
    "stream_claim_totals": STREAM_CLAIM_TOTALS_SQL,
    "stream_dedup_claims": STREAM_DEDUP_CLAIMS_SQL,
    "stream_claims_daily_windows": STREAM_CLAIMS_DAILY_WINDOWS_SQL,
    "stream_orphan_claims": STREAM_ORPHAN_CLAIMS_SQL,
    "message_redeliveries": MESSAGE_REDELIVERIES_SQL,
    "stream_policy_scoring": STREAM_POLICY_SCORING_SQL,
    "claims_with_policy_at_arrival": CLAIMS_WITH_POLICY_AT_ARRIVAL_SQL,
}
