"""Column names, types, keys and rule constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Policy export columns, in export order.
POLICY_COLUMNS = [
    "id", "Gender", "Age", "Driving_License", "Region_Code", "Previously_Insured",
    "Vehicle_Age", "Vehicle_Damage", "Annual_Premium", "Policy_Sales_Channel",
    "Vintage", "Response",
]

# A policy row is usable only when all of these are present.
POLICY_REQUIRED = [
    "id", "Age", "Previously_Insured", "Vehicle_Age", "Vehicle_Damage", "Annual_Premium",
]

# Deterministic choice among copies of one policy id: the first row in this order.
POLICY_ORDER = [
    "Age", "Previously_Insured", "Vehicle_Age", "Vehicle_Damage", "Annual_Premium",
    "Gender", "Driving_License", "Region_Code", "Policy_Sales_Channel", "Vintage", "Response",
]

POLICY_TYPES = {
    "id": T.LongType(),
    "Gender": T.StringType(),
    "Age": T.IntegerType(),
    "Driving_License": T.IntegerType(),
    "Region_Code": T.DoubleType(),
    "Previously_Insured": T.IntegerType(),
    "Vehicle_Age": T.StringType(),
    "Vehicle_Damage": T.StringType(),
    "Annual_Premium": T.DoubleType(),
    "Policy_Sales_Channel": T.DoubleType(),
    "Vintage": T.IntegerType(),
    "Response": T.IntegerType(),
}

# Claim columns, in landing order; all six are required.
CLAIM_COLUMNS = ["claim_id", "customer_id", "claim_amount", "claim_date", "claim_status", "branch"]
CLAIM_REQUIRED = list(CLAIM_COLUMNS)
# Deterministic choice among copies of one claim id.
CLAIM_ORDER = ["customer_id", "claim_amount", "claim_date", "claim_status", "branch"]

CLAIM_TYPES = {
    "claim_id": T.StringType(),
    "customer_id": T.LongType(),
    "claim_amount": T.DoubleType(),
    "claim_date": T.StringType(),
    "claim_status": T.StringType(),
    "branch": T.StringType(),
}

# Branch claim exports, in the order the claims job reads them.
BRANCHES = ["chennai", "bangalore", "hyderabad", "mumbai"]
BRANCH_TABLES = [f"claims_{b}" for b in BRANCHES]

# Money as served: DECIMAL(12,2).
MONEY = T.DecimalType(12, 2)

# Output columns of the three results and their serving types.
PREMIUM_OUTPUT = ["id", "Base_Premium", "Final_Premium", "Premium_Status"]
RISK_OUTPUT = ["id", "Risk_Score", "Risk_Level"]
CLAIMS_OUTPUT = ["customer_id", "Total_Claim_Amount"]

PREMIUM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("Base_Premium", MONEY),
    T.StructField("Final_Premium", MONEY),
    T.StructField("Premium_Status", T.StringType()),
])
RISK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("Risk_Score", T.IntegerType()),
    T.StructField("Risk_Level", T.StringType()),
])
CLAIMS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("Total_Claim_Amount", MONEY),
])

# Message topics and the columns a topic reader sees.
POLICY_TOPIC = "insurance-policy"
CLAIMS_TOPIC = "insurance-claims"
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema, as raw rows are landed."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
