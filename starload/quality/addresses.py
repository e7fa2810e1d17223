"""Find related or duplicate customer accounts by shared current or historical addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trim

from starload.functions.text import lower_ascii
from starload.operators.components import connected_components
from starload.operators.lookup import lookup_join
from starload.runtime import materialize
from starload.sources.inputs import read_input


def cluster_customers_by_address(dim_customer: DataFrame) -> DataFrame:
    """Assign every customer to a cluster using connected components over shared addresses.

    Addresses match on zip code and street address, ignoring leading and trailing spaces and ASCII
    case. Customers are linked to the lowest customer number at an address rather than pairwise,
    so a heavily shared address such as a mail drop adds only one edge per customer.
    """
    address_keys = ["customer_zip_code", "street"]
    addresses = dim_customer.select(
        "customer_number",
        "customer_zip_code",
        lower_ascii(trim("customer_street_address")).alias("street"),
    ).filter("customer_zip_code IS NOT NULL AND street <> ''")
    shared_addresses = materialize(
        addresses.groupBy(*address_keys)
        .agg(
            F.min("customer_number").alias("first"),
            F.max("customer_number").alias("last"),
        )
        .filter("first < last")
        .drop("last")
    )
    edges = lookup_join(addresses, shared_addresses, address_keys).select(
        "customer_number", "first"
    )
    clusters = connected_components(
        dim_customer.select("customer_number").distinct(), edges
    )
    return clusters.toDF("customer_number", "cluster_id", "cluster_size")


def customer_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts that have ever shared an address, directly or transitively."""
    return cluster_customers_by_address(read_input(spark, data_dir, "dim_customer"))
