"""Read order records from a normalised warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table


def read_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one order record per line item. Unmatched foreign keys and NaNs produce nulls.

    Customers and orders are joined first, before the much larger line item table. No join
    shares its key with the next step, so adaptive query execution can split a partition
    skewed by a single order, customer or part.

    Join partitions are sized for key-only rows, but the name columns make each row several times
    larger. The output is therefore rebalanced by its full size before a later step buffers it.
    """

    def left_join(
        df: DataFrame, foreign_key: str, lookup: DataFrame, key: str
    ) -> DataFrame:
        return df.join(lookup, F.col(foreign_key) == F.col(key), "left")

    lineitem, orders, customer, nation, region, part = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation", "region", "part")
    )
    nation = left_join(nation, "n_regionkey", region, "r_regionkey")
    customer = left_join(customer, "c_nationkey", nation, "n_nationkey")
    orders = left_join(orders, "o_custkey", customer, "c_custkey")
    lineitem = left_join(lineitem, "l_orderkey", orders, "o_orderkey")
    records = left_join(lineitem, "l_partkey", part, "p_partkey").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("c_name").alias("customer_id"),
        F.col("p_name").alias("product"),
        F.col("r_name").alias("region"),
        F.nanvl("l_quantity", F.lit(None)).alias("quantity"),
        F.nanvl("p_retailprice", F.lit(None)).alias("unit_price"),
    )
    return records.hint("rebalance", "order_id")
