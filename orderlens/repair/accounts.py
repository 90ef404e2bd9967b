"""Entity resolution for customer accounts that belong to the same firm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import total
from orderlens.functions.text import fold_ascii
from orderlens.operators.components import connected_components
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.sales.summary import revenue_per_customer
from orderlens.workspace import materialize

# Shorter numbers are placeholders or extensions that unrelated customers share.
MIN_PHONE_DIGITS = 8


def merge_customer_accounts(crm_accounts: DataFrame, clean: DataFrame) -> DataFrame:
    """Map each customer to a firm, with the firm's account count and clean revenue.

    A firm is a connected component of customers linked by a shared email or phone number in any
    version of their accounts. Its ID is the smallest customer ID in the component.
    """
    components = connected_components(_build_shared_contact_edges(crm_accounts))
    customers = materialize(
        crm_accounts.select("customer_id")
        .distinct()
        .join(components.toDF("customer_id", "firm_id"), "customer_id", "left")
        .join(revenue_per_customer(clean), "customer_id", "left")
        .withColumn("firm_id", F.coalesce("firm_id", "customer_id"))
    )
    firms = summarize_groups(customers, ["firm_id"], firm_revenue=total("revenue"))
    return join_groups(customers, firms, ["firm_id"], spread_by="customer_id").select(
        "customer_id", "firm_id", F.col(GROUP_ROWS).alias("accounts"), "firm_revenue"
    )


def _build_shared_contact_edges(crm_accounts: DataFrame) -> DataFrame:
    """Link each customer to the smallest ID sharing a contact (a star graph, not all pairs)."""
    email = fold_ascii("email")
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    # Emails contain an @ and phone numbers do not, so they can share a column without collisions.
    contact_values = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = crm_accounts.select(
        "record_id",
        F.col("customer_id").alias("node"),
        F.explode(contact_values).alias("contact"),
    ).dropna()
    contact_groups = summarize_groups(contacts, ["contact"], neighbour=F.min("node"))
    shared_contacts = contact_groups.filter(F.col(GROUP_ROWS) > 1)
    return join_groups(
        contacts, shared_contacts, ["contact"], "inner", spread_by="record_id"
    )
