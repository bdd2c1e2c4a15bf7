"""Reference SQL (DuckDB dialect) for the serving-table loads."""

from claimwise.plans.claim_sql import CLAIM_CLEAN
from claimwise.plans.policy_sql import RATED
from claimwise.plans.topic_sql import TOPIC_RATED

LOAD_PREMIUM_SQL = "WITH " + RATED + """
SELECT id, Base_Premium, Final_Premium, Premium_Status FROM premium_served
UNION ALL
SELECT id, Base_Premium, Final_Premium, Premium_Status FROM rated WHERE id NOT IN (SELECT id FROM premium_served)"""

LOAD_RISK_SQL = "WITH " + RATED + """
SELECT id, Risk_Score, Risk_Level FROM risk_served
UNION ALL
SELECT id, Risk_Score, Risk_Level FROM rated WHERE id NOT IN (SELECT id FROM risk_served)"""

LOAD_CLAIMS_SQL = "WITH " + CLAIM_CLEAN + """
SELECT customer_id, Total_Claim_Amount FROM claim_totals_served
UNION ALL
SELECT customer_id, Total_Claim_Amount FROM claim_totals
WHERE customer_id NOT IN (SELECT customer_id FROM claim_totals_served)"""

LOAD_PREMIUM_FROM_TOPIC_SQL = "WITH " + TOPIC_RATED + """
SELECT id, Base_Premium, Final_Premium, Premium_Status FROM premium_served
UNION ALL
SELECT id, Base_Premium, Final_Premium, Premium_Status FROM rated WHERE id NOT IN (SELECT id FROM premium_served)"""

_LOAD_COUNTS = """
SELECT 'premium' AS target_table, (SELECT count(*) FROM rated) AS offered,
       (SELECT count(*) FROM rated WHERE id NOT IN (SELECT id FROM premium_served)) AS inserted
UNION ALL
SELECT 'claims', (SELECT count(*) FROM claim_totals),
       (SELECT count(*) FROM claim_totals WHERE customer_id NOT IN (SELECT customer_id FROM claim_totals_served))
UNION ALL
SELECT 'risk', (SELECT count(*) FROM rated),
       (SELECT count(*) FROM rated WHERE id NOT IN (SELECT id FROM risk_served))"""

LOAD_ALL_TABLES_SQL = "WITH " + RATED + "," + CLAIM_CLEAN + _LOAD_COUNTS

TRANSFER_COUNTS_SQL = "WITH " + RATED + "," + CLAIM_CLEAN + """, loads AS (""" + _LOAD_COUNTS + """)
SELECT 'policies_published' AS transfer, (SELECT count(*) FROM policy_rows) AS row_count
UNION ALL SELECT 'claims_published', (SELECT count(*) FROM claims_stacked)
UNION ALL SELECT 'policies_landed', (SELECT count(*) FROM policy_messages)
UNION ALL SELECT 'claims_landed', (SELECT count(*) FROM claim_messages)
UNION ALL SELECT target_table || '_offered', offered FROM loads
UNION ALL SELECT target_table || '_inserted', inserted FROM loads"""

SYNC_SERVING_TABLES_SQL = "WITH " + RATED + "," + CLAIM_CLEAN + """
SELECT 'premium' AS target_table, r.id, CASE WHEN s.id IS NULL THEN 'added' ELSE 'corrected' END AS change
FROM rated r LEFT JOIN premium_served s USING (id)
WHERE s.id IS NULL OR r.Base_Premium IS DISTINCT FROM s.Base_Premium
   OR r.Final_Premium IS DISTINCT FROM s.Final_Premium OR r.Premium_Status IS DISTINCT FROM s.Premium_Status
UNION ALL
SELECT 'claims', t.customer_id, CASE WHEN s.customer_id IS NULL THEN 'added' ELSE 'corrected' END
FROM claim_totals t LEFT JOIN claim_totals_served s USING (customer_id)
WHERE s.customer_id IS NULL OR t.Total_Claim_Amount IS DISTINCT FROM s.Total_Claim_Amount
UNION ALL
SELECT 'risk', r.id, CASE WHEN s.id IS NULL THEN 'added' ELSE 'corrected' END
FROM rated r LEFT JOIN risk_served s USING (id)
WHERE s.id IS NULL OR r.Risk_Score IS DISTINCT FROM s.Risk_Score OR r.Risk_Level IS DISTINCT FROM s.Risk_Level"""

SQL = {
    "sync_serving_tables": SYNC_SERVING_TABLES_SQL,
    "load_premium": LOAD_PREMIUM_SQL,
    "load_risk": LOAD_RISK_SQL,
    "load_claims": LOAD_CLAIMS_SQL,
    "load_premium_from_topic": LOAD_PREMIUM_FROM_TOPIC_SQL,
    "load_all_tables": LOAD_ALL_TABLES_SQL,
    "end_to_end_refresh": LOAD_ALL_TABLES_SQL,
    "transfer_counts": TRANSFER_COUNTS_SQL,
}
