"""Integrity checks for the orders schema: customers, orders, order lines and parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.operators.audit import audit
from tablemend.operators.checks import Condition, ForeignKey, Parent, Unique
from tablemend.plans.auditing.reports import in_check_order
from tablemend.sources.folders import load_dataset

ORDER_TABLES = ("customer", "orders", "lineitem", "part")

ORDER_CHECKS = (
    Unique("duplicate_keys", "lineitem", ("l_orderkey", "l_linenumber")),
    Condition(
        "time_order",
        "lineitem",
        "o_orderdate <= l_shipdate",
        parents=(
            Parent(
                "orders", via="l_orderkey", key="o_orderkey", columns=("o_orderdate",)
            ),
        ),
    ),
    ForeignKey("order_customer_fk", "orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("line_order_fk", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("line_part_fk", "lineitem", "l_partkey", "part", "p_partkey"),
    Condition("year_range", "orders", "year(o_orderdate) BETWEEN 1800 AND 2024"),
    Condition(
        "price_bounds",
        "lineitem",
        "l_extendedprice BETWEEN p_retailprice AND o_totalprice",
        parents=(
            Parent(
                "orders", via="l_orderkey", key="o_orderkey", columns=("o_totalprice",)
            ),
            Parent(
                "part", via="l_partkey", key="p_partkey", columns=("p_retailprice",)
            ),
        ),
    ),
)


def audit_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of seven checks on customers, orders, order lines and parts."""
    return in_check_order(
        audit(load_dataset(spark, data_dir, ORDER_TABLES), ORDER_CHECKS)
    )
