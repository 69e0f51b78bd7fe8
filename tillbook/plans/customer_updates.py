"""Merging inserts, updates and deletes into the stored customer dimension."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.dedup import first_per_key
from tillbook.session import run_concurrently
from tillbook.sources.merge_table import MergeTable, with_action

# These columns are null for rows that have never been updated, and null sorts before any update.
_IS_NEWER = (
    "struct(new.changed_at, new.update_id) > struct(old.changed_at, old.update_id)"
)


class CustomerDimension:
    """Stores customers in `<path>/customers` and updates with no customer id in `<path>/quarantine`.

    Each row records the update that produced it, and closed accounts are soft-deleted. A late-arriving
    update can therefore be distinguished from a newer one and cannot restore a closed account: the
    result does not depend on how updates are ordered, batched or replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.accounts = MergeTable(
            spark, f"{path}/customers", schemas.CUSTOMER_UPDATES, key=["customer_id"]
        )
        self.quarantine = MergeTable(
            spark, f"{path}/quarantine", schemas.CUSTOMER_UPDATES, key=["update_id"]
        )

    def start_from(self, customers: DataFrame) -> None:
        """Initialize the dimension from an extract, unless it is already initialized."""
        if not self.accounts.version:
            initial_rows = customers.selectExpr(
                "*",
                "bigint(null) as update_id",
                "cast(null as timestamp_ntz) as changed_at",
                "false as is_deleted",
            )
            self.accounts.merge("extract", with_action(initial_rows, "insert"))

    def apply(self, updates: DataFrame, batch: str) -> None:
        """Upsert a batch. Each customer's latest update replaces the whole row; the highest `update_id` breaks ties."""
        valid_updates = updates.filter("customer_id is not null")
        latest_updates = first_per_key(
            valid_updates, ["customer_id"], "changed_at desc, update_id desc"
        )
        invalid_updates = updates.filter("customer_id is null").distinct()
        run_concurrently(
            updates.sparkSession,
            [
                lambda: self.accounts.merge(
                    batch,
                    self.accounts.plan_upsert(latest_updates, replace_if=_IS_NEWER),
                ),
                lambda: self.quarantine.merge(
                    batch,
                    self.quarantine.plan_upsert(invalid_updates, replace_if="false"),
                ),
            ],
        )

    def current(self) -> DataFrame:
        """Return the active accounts, each with the id of its last update, if any."""
        active_accounts = self.accounts.read().filter("not is_deleted")
        return active_accounts.selectExpr(
            *schemas.CUSTOMERS.names, "update_id as last_update_id"
        )
