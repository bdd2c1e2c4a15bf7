"""Reference SQL (DuckDB dialect) stating what the policy queries return.

Each constant reads the tables as views named after them (policy_rows, ...).
Tests run these on DuckDB and compare with the Spark queries.
"""

POLICY_COMPLETE = """
policy_complete AS (
  SELECT * FROM policy_rows
  WHERE id IS NOT NULL AND Age IS NOT NULL AND Previously_Insured IS NOT NULL
    AND Vehicle_Age IS NOT NULL AND Vehicle_Age <> '' AND Vehicle_Damage IS NOT NULL AND Vehicle_Damage <> ''
    AND Annual_Premium IS NOT NULL AND NOT isnan(Annual_Premium)
)"""

POLICY_ORDER_SQL = """Age NULLS FIRST, Previously_Insured NULLS FIRST, Vehicle_Age NULLS FIRST,
    Vehicle_Damage NULLS FIRST, Annual_Premium NULLS FIRST, Gender NULLS FIRST, Driving_License NULLS FIRST,
    Region_Code NULLS FIRST, Policy_Sales_Channel NULLS FIRST, Vintage NULLS FIRST, Response NULLS FIRST"""

POLICY_CLEAN = POLICY_COMPLETE + f""",
policy_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {POLICY_ORDER_SQL}) AS rn FROM policy_complete
),
policy_clean AS (
  SELECT id, Gender, Age, Driving_License, Region_Code, Previously_Insured, Vehicle_Age, Vehicle_Damage,
         CAST(Annual_Premium AS DECIMAL(12,2)) AS Annual_Premium, Policy_Sales_Channel, Vintage, Response
  FROM policy_ranked WHERE rn = 1
)"""

RATED = POLICY_CLEAN + """,
policy_rates AS (
  SELECT *, CAST((CASE WHEN Age > 60 THEN 0.15 ELSE 0 END)
               + (CASE WHEN Vehicle_Age = '> 2 Years' THEN 0.10 ELSE 0 END)
               + (CASE WHEN Vehicle_Damage = 'Yes' THEN 0.08 ELSE 0 END)
               + (CASE WHEN Previously_Insured = 0 THEN 0.05 ELSE 0 END) AS DECIMAL(3,2)) AS rate,
         CAST((CASE WHEN Age > 60 THEN 30 ELSE 0 END)
            + (CASE WHEN Vehicle_Age = '> 2 Years' THEN 20 ELSE 0 END)
            + (CASE WHEN Vehicle_Damage = 'Yes' THEN 25 ELSE 0 END)
            + (CASE WHEN Previously_Insured = 0 THEN 15 ELSE 0 END)
            + (CASE WHEN Annual_Premium > 50000 THEN 10 ELSE 0 END) AS INTEGER) AS Risk_Score
  FROM policy_clean
),
rated AS (
  SELECT id, Annual_Premium AS Base_Premium,
         CAST(ROUND(Annual_Premium * (1 + rate), 2) AS DECIMAL(12,2)) AS Final_Premium,
         CASE WHEN CAST(ROUND(Annual_Premium * (1 + rate), 2) AS DECIMAL(12,2)) > 60000
              THEN 'High' ELSE 'Normal' END AS Premium_Status,
         Risk_Score,
         CASE WHEN Risk_Score <= 30 THEN 'Low' WHEN Risk_Score <= 60 THEN 'Medium' ELSE 'High' END AS Risk_Level,
         rate
  FROM policy_rates
)"""

CLEAN_POLICIES_SQL = "WITH " + POLICY_CLEAN + " SELECT * FROM policy_clean"

POLICY_DROP_NULLS_SQL = "WITH " + POLICY_COMPLETE + " SELECT * FROM policy_complete"

POLICY_DISTINCT_IDS_SQL = "SELECT DISTINCT id FROM policy_rows WHERE id IS NOT NULL"

DROPPED_POLICY_ROWS_SQL = "WITH " + POLICY_COMPLETE + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {POLICY_ORDER_SQL}) AS rn FROM policy_complete)
SELECT id, Gender, Age, Driving_License, Region_Code, Previously_Insured, Vehicle_Age, Vehicle_Damage,
       Annual_Premium, Policy_Sales_Channel, Vintage, Response, 'duplicate_id' AS reason
FROM ranked WHERE rn > 1
UNION ALL
SELECT *, 'incomplete' AS reason FROM policy_rows
WHERE id IS NULL OR Age IS NULL OR Previously_Insured IS NULL OR Vehicle_Age IS NULL OR Vehicle_Age = ''
   OR Vehicle_Damage IS NULL OR Vehicle_Damage = '' OR Annual_Premium IS NULL OR isnan(Annual_Premium)"""

PREMIUM_JOB_SQL = "WITH " + RATED + " SELECT id, Base_Premium, Final_Premium, Premium_Status FROM rated"

RISK_JOB_SQL = "WITH " + RATED + " SELECT id, Risk_Score, Risk_Level FROM rated"

RATING_JOB_SQL = ("WITH " + RATED + " SELECT id, Base_Premium, Final_Premium, Premium_Status, Risk_Score, "
                  "Risk_Level FROM rated")

PREMIUM_ADJUSTMENT_SQL = "WITH " + RATED + " SELECT id, rate AS Adjustment_Percentage FROM rated"

PREMIUM_PREVIEW_SQL = ("WITH " + RATED + " SELECT id, Base_Premium, Final_Premium, Premium_Status FROM rated "
                       "ORDER BY id LIMIT 10")

TOP_PREMIUMS_SQL = "WITH " + RATED + """
SELECT CAST(row_number() OVER (ORDER BY Final_Premium DESC, id) AS INTEGER) AS rank,
       id, Base_Premium, Final_Premium, Premium_Status
FROM rated ORDER BY Final_Premium DESC, id LIMIT 100"""

RISK_PREMIUM_CROSSTAB_SQL = "WITH " + RATED + """
SELECT Risk_Level, Premium_Status, count(*) AS policy_count FROM rated GROUP BY 1, 2"""

RISK_LEVEL_BY_REGION_SQL = "WITH " + RATED + """
SELECT p.Region_Code, r.Risk_Level, count(*) AS policy_count, avg(CAST(r.Risk_Score AS DOUBLE)) AS avg_risk_score
FROM policy_clean p JOIN rated r USING (id) GROUP BY 1, 2"""

PREMIUM_BY_VEHICLE_AGE_SQL = "WITH " + RATED + """
SELECT p.Vehicle_Age, count(*) AS policy_count, CAST(avg(r.Final_Premium) AS DOUBLE) AS avg_final_premium,
       max(r.Final_Premium) AS max_final_premium, count(*) FILTER (WHERE r.Premium_Status = 'High') AS high_count
FROM policy_clean p JOIN rated r USING (id) GROUP BY 1"""

NONSTANDARD_POLICY_VALUES_SQL = """
SELECT 'Vehicle_Age' AS column_name, Vehicle_Age AS value, count(*) AS row_count FROM policy_rows
WHERE Vehicle_Age IS NOT NULL AND Vehicle_Age NOT IN ('< 1 Year', '1-2 Year', '> 2 Years') GROUP BY 2
UNION ALL
SELECT 'Vehicle_Damage', Vehicle_Damage, count(*) FROM policy_rows
WHERE Vehicle_Damage IS NOT NULL AND Vehicle_Damage NOT IN ('Yes', 'No') GROUP BY 2"""


def _profile(column: str, is_double: bool) -> str:
    missing = f"({column} IS NULL OR isnan({column}))" if is_double else f"{column} IS NULL"
    return (f"SELECT '{column}' AS column_name, count(*) FILTER (WHERE {missing}) AS null_count, "
            f"count(DISTINCT CASE WHEN NOT {missing} THEN {column} END) AS distinct_count, count(*) AS row_count "
            f"FROM policy_rows")


_DOUBLES = {"Region_Code", "Annual_Premium", "Policy_Sales_Channel"}
_COLUMNS = ["id", "Gender", "Age", "Driving_License", "Region_Code", "Previously_Insured", "Vehicle_Age",
            "Vehicle_Damage", "Annual_Premium", "Policy_Sales_Channel", "Vintage", "Response"]

POLICY_QUALITY_REPORT_SQL = (
    "WITH profile AS (" + " UNION ALL ".join(_profile(c, c in _DOUBLES) for c in _COLUMNS) + "), "
    "repeats AS (SELECT count(*) AS repeated_ids FROM (SELECT id FROM policy_rows WHERE id IS NOT NULL "
    "GROUP BY id HAVING count(*) > 1)) "
    "SELECT column_name, null_count, distinct_count, row_count, repeated_ids FROM profile, repeats")

REQUIRED_POLICY_NAMES = "(VALUES ('id'), ('Age'), ('Previously_Insured'), ('Vehicle_Age'), ('Vehicle_Damage'), ('Annual_Premium'))"
REQUIRED_CLAIM_NAMES = "(VALUES ('claim_id'), ('customer_id'), ('claim_amount'), ('claim_date'), ('claim_status'), ('branch'))"


def _missing_names(table: str, names: str) -> str:
    return (f"SELECT '{table}' AS table_name, r.name AS missing_column FROM {names} AS r(name) "
            f"WHERE r.name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = '{table}')")


REQUIRE_COLUMNS_SQL = " UNION ALL ".join(
    [_missing_names("policy_rows", REQUIRED_POLICY_NAMES)]
    + [_missing_names(f"claims_{b}", REQUIRED_CLAIM_NAMES) for b in ("chennai", "bangalore", "hyderabad", "mumbai")])

PREMIUM_SUMMARY_SQL = "WITH " + RATED + """,
priced AS (SELECT p.Region_Code, p.Vehicle_Age, p.Policy_Sales_Channel, r.Final_Premium, r.Premium_Status
           FROM policy_clean p JOIN rated r USING (id))
SELECT concat_ws(',', CASE WHEN grouping(Region_Code) = 0 THEN 'Region_Code' END,
                 CASE WHEN grouping(Vehicle_Age) = 0 THEN 'Vehicle_Age' END,
                 CASE WHEN grouping(Policy_Sales_Channel) = 0 THEN 'Policy_Sales_Channel' END) AS grouped_by,
       Region_Code, Vehicle_Age, Policy_Sales_Channel, count(*) AS policy_count,
       CAST(sum(Final_Premium) AS DECIMAL(22,2)) AS premium_total,
       count(*) FILTER (WHERE Premium_Status = 'High') AS high_count
FROM priced GROUP BY CUBE (Region_Code, Vehicle_Age, Policy_Sales_Channel)"""

SQL = {
    "premium_summary": PREMIUM_SUMMARY_SQL,
    "clean_policies": CLEAN_POLICIES_SQL,
    "policy_drop_nulls": POLICY_DROP_NULLS_SQL,
    "policy_distinct_ids": POLICY_DISTINCT_IDS_SQL,
    "dropped_policy_rows": DROPPED_POLICY_ROWS_SQL,
    "premium_job": PREMIUM_JOB_SQL,
    "risk_job": RISK_JOB_SQL,
    "rating_job": RATING_JOB_SQL,
    "premium_adjustment": PREMIUM_ADJUSTMENT_SQL,
    "premium_preview": PREMIUM_PREVIEW_SQL,
    "top_premiums": TOP_PREMIUMS_SQL,
    "risk_premium_crosstab": RISK_PREMIUM_CROSSTAB_SQL,
    "risk_level_by_region": RISK_LEVEL_BY_REGION_SQL,
    "premium_by_vehicle_age": PREMIUM_BY_VEHICLE_AGE_SQL,
    "nonstandard_policy_values": NONSTANDARD_POLICY_VALUES_SQL,
    "policy_quality_report": POLICY_QUALITY_REPORT_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
}
