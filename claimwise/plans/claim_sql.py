"""Reference SQL (DuckDB dialect) stating what the claims queries return."""

from claimwise.plans.policy_sql import RATED

_BRANCH_SELECT = "SELECT {src}claim_id, customer_id, claim_amount, claim_date, claim_status, branch FROM claims_{b}"


def _stack(with_source: bool) -> str:
    parts = [_BRANCH_SELECT.format(src=f"'claims_{b}' AS source_table, " if with_source else "", b=b)
             for b in ("chennai", "bangalore", "hyderabad", "mumbai")]
    return " UNION ALL ".join(parts)


CLAIM_PRESENT = """claim_id IS NOT NULL AND claim_id <> '' AND customer_id IS NOT NULL
    AND claim_amount IS NOT NULL AND NOT isnan(claim_amount) AND claim_date IS NOT NULL AND claim_date <> ''
    AND claim_status IS NOT NULL AND claim_status <> '' AND branch IS NOT NULL AND branch <> ''"""

CLAIM_CLEAN = f"""
claims_stacked AS ({_stack(False)}),
claims_tagged AS ({_stack(True)}),
claims_complete AS (SELECT * FROM claims_stacked WHERE {CLAIM_PRESENT}),
claims_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
           ORDER BY customer_id, claim_amount, claim_date, claim_status, branch) AS rn
  FROM claims_complete
),
claim_clean AS (
  SELECT claim_id, customer_id, CAST(claim_amount AS DECIMAL(12,2)) AS claim_amount, claim_date, claim_status,
         branch
  FROM claims_ranked WHERE rn = 1
),
policy_ids AS (SELECT DISTINCT id FROM policy_rows WHERE id IS NOT NULL),
claim_valid AS (SELECT * FROM claim_clean WHERE customer_id IN (SELECT id FROM policy_ids)),
claim_totals AS (
  SELECT customer_id, CAST(sum(claim_amount) AS DECIMAL(12,2)) AS Total_Claim_Amount, count(*) AS claim_count
  FROM claim_valid GROUP BY customer_id
)"""

CLEAN_CLAIMS_SQL = "WITH " + CLAIM_CLEAN + " SELECT * FROM claim_clean"
CLAIMS_DROP_NULLS_SQL = "WITH " + CLAIM_CLEAN + " SELECT * FROM claims_complete"
VALID_CLAIMS_SQL = "WITH " + CLAIM_CLEAN + " SELECT * FROM claim_valid"
ORPHAN_CLAIMS_SQL = ("WITH " + CLAIM_CLEAN +
                     " SELECT * FROM claim_clean WHERE customer_id NOT IN (SELECT id FROM policy_ids)")
CLAIMS_JOB_SQL = "WITH " + CLAIM_CLEAN + " SELECT customer_id, Total_Claim_Amount FROM claim_totals"

DROPPED_CLAIM_ROWS_SQL = "WITH " + CLAIM_CLEAN + f""",
tagged_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
           ORDER BY customer_id, claim_amount, claim_date, claim_status, branch, source_table) AS rn
  FROM claims_tagged WHERE {CLAIM_PRESENT}
)
SELECT *, 'incomplete' AS reason FROM claims_tagged WHERE NOT ({CLAIM_PRESENT})
UNION ALL
SELECT source_table, claim_id, customer_id, claim_amount, claim_date, claim_status, branch, 'duplicate_claim_id'
FROM tagged_ranked WHERE rn > 1
UNION ALL
SELECT source_table, claim_id, customer_id, claim_amount, claim_date, claim_status, branch, 'unknown_customer'
FROM tagged_ranked WHERE rn = 1 AND customer_id NOT IN (SELECT id FROM policy_ids)"""

DUPLICATE_CLAIM_IDS_SQL = "WITH " + CLAIM_CLEAN + """
SELECT claim_id, count(*) AS row_count, CAST(count(DISTINCT source_table) AS INTEGER) AS table_count,
       count(DISTINCT claim_amount) AS amount_count
FROM claims_tagged WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) >= 2"""

CROSS_BRANCH_REFILINGS_SQL = "WITH " + CLAIM_CLEAN + """
SELECT claim_id, list_sort(list(DISTINCT source_table)) AS source_tables,
       coalesce(min(claim_amount) <> max(claim_amount), false) AS amount_conflict
FROM claims_tagged WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(DISTINCT source_table) >= 2"""

BRANCH_QUALITY_REPORT_SQL = "WITH " + CLAIM_CLEAN + f"""
, per_table AS (
  SELECT source_table AS table_name, count(*) AS row_count,
         count(*) FILTER (WHERE NOT ({CLAIM_PRESENT})) AS incomplete_rows,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM policy_ids))
           AS unknown_customer_rows
  FROM claims_tagged GROUP BY source_table
), distinct_rows AS (
  SELECT source_table AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM claims_tagged) GROUP BY 1
)
SELECT p.table_name, p.row_count, p.incomplete_rows, p.row_count - d.n AS repeated_rows, p.unknown_customer_rows
FROM per_table p JOIN distinct_rows d USING (table_name)"""

CLAIMS_BY_BRANCH_SQL = "WITH " + CLAIM_CLEAN + """
SELECT branch, count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount,
       count(DISTINCT customer_id) AS customer_count
FROM claim_valid GROUP BY branch"""

CLAIMS_BY_STATUS_SQL = "WITH " + CLAIM_CLEAN + """
SELECT claim_status, count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount
FROM claim_valid GROUP BY claim_status"""

CLAIMS_BY_MONTH_SQL = "WITH " + CLAIM_CLEAN + """
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN try_strptime(claim_date, '%Y-%m-%d') END) AS DATE) AS claim_month,
       count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_amount
FROM claim_valid GROUP BY 1"""

CLAIM_STATUS_BY_CUSTOMER_SQL = "WITH " + CLAIM_CLEAN + """
SELECT customer_id,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'Approved'), 0) AS DECIMAL(22,2)) AS approved_amount,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'Pending'), 0) AS DECIMAL(22,2)) AS pending_amount,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'Rejected'), 0) AS DECIMAL(22,2)) AS rejected_amount,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status NOT IN ('Approved', 'Pending', 'Rejected')), 0)
            AS DECIMAL(22,2)) AS other_amount,
       count(*) AS claim_count
FROM claim_valid GROUP BY customer_id"""

TOP_CLAIMANTS_SQL = "WITH " + CLAIM_CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY Total_Claim_Amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, Total_Claim_Amount
FROM claim_totals ORDER BY Total_Claim_Amount DESC, customer_id LIMIT 100"""

_BOTH = "WITH " + RATED + "," + CLAIM_CLEAN

CLAIMANTS_WITHOUT_RATING_SQL = _BOTH + """
SELECT customer_id, Total_Claim_Amount FROM claim_totals WHERE customer_id NOT IN (SELECT id FROM policy_clean)"""

POLICY_OVERVIEW_SQL = _BOTH + """
SELECT r.id, r.Final_Premium, r.Premium_Status, r.Risk_Score, r.Risk_Level, t.Total_Claim_Amount,
       coalesce(t.claim_count, 0) AS claim_count
FROM rated r LEFT JOIN claim_totals t ON t.customer_id = r.id"""

LOSS_RATIO_BY_RISK_LEVEL_SQL = _BOTH + """
, overview AS (
  SELECT r.Risk_Level, r.Final_Premium, t.Total_Claim_Amount FROM rated r LEFT JOIN claim_totals t ON t.customer_id = r.id
), agg AS (
  SELECT Risk_Level, count(*) AS policy_count, CAST(sum(Final_Premium) AS DECIMAL(22,2)) AS premium_total,
         CAST(sum(coalesce(Total_Claim_Amount, 0)) AS DECIMAL(22,2)) AS claims_total
  FROM overview GROUP BY Risk_Level
)
SELECT *, CASE WHEN premium_total <> 0 THEN CAST(claims_total AS DOUBLE) / CAST(premium_total AS DOUBLE) END
       AS loss_ratio
FROM agg"""

CLAIMS_WITH_RISK_SQL = _BOTH + """
SELECT v.claim_id, v.customer_id, v.claim_amount, v.claim_status, v.branch, r.Risk_Level, r.Premium_Status
FROM claim_valid v LEFT JOIN rated r ON r.id = v.customer_id"""

SERVED_PREMIUM_DRIFT_SQL = "WITH " + RATED + """
SELECT s.id, s.Base_Premium AS stored_base, r.Base_Premium AS current_base, s.Final_Premium AS stored_final,
       r.Final_Premium AS current_final, s.Premium_Status AS stored_status, r.Premium_Status AS current_status
FROM premium_served s JOIN rated r USING (id)
WHERE s.Base_Premium IS DISTINCT FROM r.Base_Premium OR s.Final_Premium IS DISTINCT FROM r.Final_Premium
   OR s.Premium_Status IS DISTINCT FROM r.Premium_Status"""

SERVED_RISK_DRIFT_SQL = "WITH " + RATED + """
SELECT s.id, s.Risk_Score AS stored_score, r.Risk_Score AS current_score, s.Risk_Level AS stored_level,
       r.Risk_Level AS current_level
FROM risk_served s JOIN rated r USING (id)
WHERE s.Risk_Score IS DISTINCT FROM r.Risk_Score OR s.Risk_Level IS DISTINCT FROM r.Risk_Level"""

SERVED_CLAIMS_DRIFT_SQL = "WITH " + CLAIM_CLEAN + """
SELECT s.customer_id, s.Total_Claim_Amount AS stored_total, t.Total_Claim_Amount AS current_total,
       CAST(t.Total_Claim_Amount - s.Total_Claim_Amount AS DECIMAL(13,2)) AS difference
FROM claim_totals_served s JOIN claim_totals t USING (customer_id)
WHERE s.Total_Claim_Amount IS DISTINCT FROM t.Total_Claim_Amount"""

STAGE_COUNTS_SQL = _BOTH + """
SELECT 'policies_cleaned' AS stage, (SELECT count(*) FROM policy_clean) AS row_count
UNION ALL SELECT 'premium_rows', (SELECT count(*) FROM rated)
UNION ALL SELECT 'risk_rows', (SELECT count(*) FROM rated)
UNION ALL SELECT 'claims_cleaned', (SELECT count(*) FROM claim_clean)
UNION ALL SELECT 'claims_valid', (SELECT count(*) FROM claim_valid)
UNION ALL SELECT 'claim_customers', (SELECT count(*) FROM claim_totals)"""

CLAIMS_BY_REGION_AND_RISK_SQL = _BOTH + """
SELECT p.Region_Code, r.Risk_Level, sum(t.claim_count) AS claim_count,
       CAST(sum(t.Total_Claim_Amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS customer_count
FROM claim_totals t JOIN policy_clean p ON p.id = t.customer_id JOIN rated r ON r.id = t.customer_id
GROUP BY 1, 2"""

LOSS_RATIO_BY_CHANNEL_SQL = _BOTH + """
, agg AS (
  SELECT p.Policy_Sales_Channel, count(*) AS policy_count, CAST(sum(r.Final_Premium) AS DECIMAL(22,2)) AS premium_total,
         CAST(sum(coalesce(t.Total_Claim_Amount, 0)) AS DECIMAL(22,2)) AS claims_total
  FROM rated r JOIN policy_clean p USING (id) LEFT JOIN claim_totals t ON t.customer_id = r.id
  GROUP BY 1
)
SELECT *, CASE WHEN premium_total <> 0 THEN CAST(claims_total AS DOUBLE) / CAST(premium_total AS DOUBLE) END
       AS loss_ratio
FROM agg"""

REFILING_AMOUNT_GAPS_SQL = "WITH " + CLAIM_CLEAN + """
, amounts AS (
  SELECT claim_id, source_table,
         CASE WHEN NOT isnan(claim_amount) THEN CAST(claim_amount AS DECIMAL(12,2)) END AS amount
  FROM claims_tagged WHERE claim_id IS NOT NULL
), grouped AS (
  SELECT claim_id, CAST(count(DISTINCT source_table) AS INTEGER) AS table_count, count(*) AS row_count,
         min(amount) AS min_amount, max(amount) AS max_amount
  FROM amounts GROUP BY claim_id
)
SELECT claim_id, table_count, row_count, min_amount, max_amount,
       CAST(max_amount - min_amount AS DECIMAL(13,2)) AS amount_gap
FROM grouped WHERE table_count >= 2 AND min_amount < max_amount"""



def calendar_date(text: str) -> str:
    """The date that a text names in one of three layouts, else null."""
    layouts = [("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
               ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")]
    cases = " ".join(f"WHEN regexp_full_match({text}, '{shape}') THEN try_strptime({text}, '{layout}')"
                     for shape, layout in layouts)
    return f"CAST(CASE {cases} END AS DATE)"


POSSIBLE_DOUBLE_CLAIMS_SQL = "WITH " + CLAIM_CLEAN + f"""
SELECT customer_id, day AS claim_date, claim_amount, list(claim_id ORDER BY encode(claim_id)) AS claim_ids,
       CAST(claim_amount * (count(*) - 1) AS DECIMAL(22,2)) AS excess_amount
FROM (SELECT *, {calendar_date('claim_date')} AS day FROM claim_valid) WHERE day IS NOT NULL
GROUP BY customer_id, day, claim_amount HAVING count(*) > 1"""

STANDARD_CLAIMS_SQL = "WITH " + CLAIM_CLEAN + f""",
standard AS (
  SELECT upper(trim(claim_id, ' ')) AS claim_id, customer_id, CAST(claim_amount AS DECIMAL(12,2)) AS claim_amount,
         {calendar_date('claim_date')} AS claim_date,
         CASE WHEN ltrim(claim_status, ' ') ILIKE 'approved%' THEN 'Approved'
              WHEN ltrim(claim_status, ' ') ILIKE 'pending%' THEN 'Pending'
              WHEN ltrim(claim_status, ' ') ILIKE 'rejected%' THEN 'Rejected' ELSE 'Other' END AS claim_status,
         upper(source_table[8:8]) || source_table[9:] AS branch
  FROM claims_tagged WHERE {CLAIM_PRESENT}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY claim_date NULLS LAST, customer_id, claim_amount,
                               claim_status, branch) AS place
  FROM standard WHERE claim_id <> '')
SELECT claim_id, customer_id, claim_amount, claim_date, claim_status, branch FROM ranked WHERE place = 1"""

# Exact counts; the query estimates them.
ACTIVE_CLAIMANTS_EXACT_SQL = "WITH " + CLAIM_CLEAN + f""",
dated AS (SELECT DISTINCT customer_id, {calendar_date('claim_date')} AS day FROM claim_valid),
days AS (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL)
SELECT days.day AS claim_date, w.n AS window_days, count(DISTINCT customer_id) AS distinct_customers
FROM days, (VALUES (7), (30), (365)) w(n), dated
WHERE dated.day BETWEEN days.day - CAST(w.n - 1 AS INTEGER) AND days.day GROUP BY 1, 2"""

SQL = {
    "possible_double_claims": POSSIBLE_DOUBLE_CLAIMS_SQL,
    "standard_claims": STANDARD_CLAIMS_SQL,
    "refiling_amount_gaps": REFILING_AMOUNT_GAPS_SQL,
    "claims_by_region_and_risk": CLAIMS_BY_REGION_AND_RISK_SQL,
    "loss_ratio_by_channel": LOSS_RATIO_BY_CHANNEL_SQL,
    "clean_claims": CLEAN_CLAIMS_SQL,
    "claims_drop_nulls": CLAIMS_DROP_NULLS_SQL,
    "valid_claims": VALID_CLAIMS_SQL,
    "orphan_claims": ORPHAN_CLAIMS_SQL,
    "claims_job": CLAIMS_JOB_SQL,
    "dropped_claim_rows": DROPPED_CLAIM_ROWS_SQL,
    "duplicate_claim_ids": DUPLICATE_CLAIM_IDS_SQL,
    "cross_branch_refilings": CROSS_BRANCH_REFILINGS_SQL,
    "branch_quality_report": BRANCH_QUALITY_REPORT_SQL,
    "claims_by_branch": CLAIMS_BY_BRANCH_SQL,
    "claims_by_status": CLAIMS_BY_STATUS_SQL,
    "claims_by_month": CLAIMS_BY_MONTH_SQL,
    "claim_status_by_customer": CLAIM_STATUS_BY_CUSTOMER_SQL,
    "top_claimants": TOP_CLAIMANTS_SQL,
    "claimants_without_rating": CLAIMANTS_WITHOUT_RATING_SQL,
    "policy_overview": POLICY_OVERVIEW_SQL,
    "loss_ratio_by_risk_level": LOSS_RATIO_BY_RISK_LEVEL_SQL,
    "claims_with_risk": CLAIMS_WITH_RISK_SQL,
    "served_premium_drift": SERVED_PREMIUM_DRIFT_SQL,
    "served_risk_drift": SERVED_RISK_DRIFT_SQL,
    "served_claims_drift": SERVED_CLAIMS_DRIFT_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
}
