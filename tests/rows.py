"""Small made-up tables for edge-case tests (all values invented for the tests)."""

from __future__ import annotations

from pyspark.sql import types as T

POLICY_DDL = ("id bigint, Gender string, Age int, Driving_License int, Region_Code double, "
              "Previously_Insured int, Vehicle_Age string, Vehicle_Damage string, Annual_Premium double, "
              "Policy_Sales_Channel double, Vintage int, Response int")
CLAIM_DDL = ("claim_id string, customer_id bigint, claim_amount double, claim_date string, "
             "claim_status string, branch string")


def policy(i, age, insured, vehicle_age, damage, premium):
    return (i, None, age, None, None, insured, vehicle_age, damage, premium, None, None, None)


# Made-up policies pinning thresholds, rounding, duplicates and nulls.
EDGE_POLICIES = [
    policy(1, 30, 1, "1-2 Year", "No", 10000.00),
    policy(2, 60, 1, "1-2 Year", "No", 50000.00),
    policy(3, 61, 1, "1-2 Year", "No", 10000.00),
    policy(4, 30, 0, "> 2 Years", "No", 10000.00),
    policy(5, 30, 0, "> 2 Years", "Yes", 10000.00),
    policy(6, 61, 1, "1-2 Year", "Yes", 50000.01),
    policy(7, 61, 0, "> 2 Years", "Yes", 60000.00),
    policy(8, 30, 1, "1-2 Year", "No", 60000.00),
    policy(9, 30, 1, "1-2 Year", "No", 60000.01),
    policy(10, 30, 1, "> 2 years", "yes", 10000.00),
    policy(11, 30, 0, "1-2 Year", "No", 57142.86),
    policy(12, None, 1, "1-2 Year", "No", 10000.00),
    policy(13, 30, 1, "1-2 Year", "No", 100.00),
    policy(13, 30, 1, "1-2 Year", "No", 100.00),
    policy(14, 30, 1, "1-2 Year", "No", -100.00),
    policy(15, 61, 1, "1-2 Year", "No", 49000.00),
    policy(16, None, 1, "1-2 Year", "No", 100.00),
    policy(16, 30, 1, "1-2 Year", "No", 200.00),
    policy(17, 54, 0, "> 2 Years", "No", 8278.90),
    policy(18, 30, 1, "", "No", 100.00),
    policy(19, 30, 1, "1-2 Year", "No", float("nan")),
]

# id: (Final_Premium, Premium_Status, Risk_Score, Risk_Level), worked out by hand.
EXPECTED_RATING = {
    1: ("10000.00", "Normal", 0, "Low"), 2: ("50000.00", "Normal", 0, "Low"),
    3: ("11500.00", "Normal", 30, "Low"), 4: ("11500.00", "Normal", 35, "Medium"),
    5: ("12300.00", "Normal", 60, "Medium"), 6: ("61500.01", "High", 65, "High"),
    7: ("82800.00", "High", 100, "High"), 8: ("60000.00", "Normal", 10, "Low"),
    9: ("60000.01", "High", 10, "Low"), 10: ("10000.00", "Normal", 0, "Low"),
    11: ("60000.00", "Normal", 25, "Low"), 13: ("100.00", "Normal", 0, "Low"),
    14: ("-100.00", "Normal", 0, "Low"), 15: ("56350.00", "Normal", 30, "Low"),
    16: ("200.00", "Normal", 0, "Low"), 17: ("9520.74", "Normal", 35, "Medium"),
}

# Made-up claims against EDGE_POLICIES, one list per branch table.
EDGE_CLAIMS = {
    "claims_chennai": [("C1", 1, 100.10, "2024-01-05", "Approved", "Chennai"),
                       ("C4", 12, 75.00, "2024-01-08", "Pending", "Chennai"),
                       ("C8", 3, 30.00, "not-a-date", "Approved", "Chennai"),
                       ("C9", 3, -30.00, "2024-01-12", "Approved", "Chennai")],
    "claims_bangalore": [("C2", 1, 200.20, "2024-01-06", "Rejected", "Bangalore"),
                         ("C7", 13, 40.00, "2024-01-11", "Approved", "Bangalore")],
    "claims_hyderabad": [("C3", 999, 50.00, "2024-01-07", "Approved", "Hyderabad"),
                         ("C10", None, 5.00, "2024-01-13", "Approved", "Hyderabad")],
    "claims_mumbai": [("C1", 1, 100.10, "2024-01-05", "Approved", "Mumbai"),
                      ("C5", 2, None, "2024-01-09", "Approved", "Mumbai"),
                      ("C6", 2, 10.00, "2024-01-10", None, "Mumbai")],
}

EXPECTED_TOTALS = {1: "300.30", 3: "0.00", 12: "75.00", 13: "40.00"}


def write_tables(spark, folder: str, policies=EDGE_POLICIES, claims=EDGE_CLAIMS) -> None:
    """Write the made-up tables as `<folder>/<name>.parquet`; Mumbai's columns in another order."""
    frame = policies if hasattr(policies, "write") else spark.createDataFrame(policies, POLICY_DDL)
    frame.write.parquet(f"{folder}/policy_rows.parquet")
    for name, rows in claims.items():
        df = spark.createDataFrame(rows, CLAIM_DDL)
        if name == "claims_mumbai":
            df = df.select("customer_id", "claim_id", "branch", "claim_date", "claim_amount", "claim_status")
        df.write.parquet(f"{folder}/{name}.parquet")
    served = T.StructType([T.StructField("id", T.LongType()), T.StructField("Base_Premium", T.DecimalType(12, 2)),
                           T.StructField("Final_Premium", T.DecimalType(12, 2)),
                           T.StructField("Premium_Status", T.StringType())])
    spark.createDataFrame([], served).write.parquet(f"{folder}/premium_served.parquet")
