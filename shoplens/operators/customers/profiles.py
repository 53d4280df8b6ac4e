"""Build current customer profiles from sign-ups and a change log of partial updates.

A profile state records when each field was set. Merging is last-write-wins per field, which is
commutative and associative, so a full rebuild and a nightly incremental merge use the same code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import sums

PROFILE_FIELDS = ("tier", "country", "opted_in")


def _changes_to_states(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each change record into a standalone profile state."""

    def with_version(field: str) -> Column:
        versioned_value = F.struct(
            "changed_at", "update_id", F.col(field).alias("value")
        )
        return F.when(F.isnotnull(field), versioned_value).alias(field)

    return changes.select(
        "customer_id",
        F.isnull("update_id").alias("signed_up"),
        "closed",
        *map(with_version, PROFILE_FIELDS),
        F.isnotnull("update_id").cast("long").alias("updates"),
        F.col("changed_at").alias("last_changed_at"),
        *extra_cols,
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per customer, keeping the latest value of each field.

    A closed account remains as a tombstone without personal fields, so updates cannot reopen it.
    """
    is_closed = F.bool_or("closed")
    return states.groupBy("customer_id").agg(
        F.bool_or("signed_up").alias("signed_up"),
        is_closed.alias("closed"),
        *[F.when(~is_closed, F.max(field)).alias(field) for field in PROFILE_FIELDS],
        *sums("updates"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def sign_up_states(customers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each account's sign-up state. Timestamps are null, so any update takes precedence."""
    require_columns(customers, "customer_id", *PROFILE_FIELDS)
    sign_up_defaults = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("long"),
        "closed": F.lit(False),
    }
    return _changes_to_states(customers.withColumns(sign_up_defaults), *extra_cols)


def update_states(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate updates and convert each to a profile state, passing through ``extra_cols``."""
    columns = ("update_id", "customer_id", "changed_at", "closed", *PROFILE_FIELDS)
    require_columns(updates, *columns)
    return _changes_to_states(
        updates.select(*columns, *extra_cols).distinct(), *extra_cols
    )


def open_profiles(states: DataFrame) -> DataFrame:
    """Return the current field values of all open accounts."""
    return states.filter(~F.col("closed")).select(
        "customer_id",
        *[F.col(field)["value"].alias(field) for field in PROFILE_FIELDS],
        "updates",
        "last_changed_at",
    )


def current_profiles(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the full change log and return the profiles of all open accounts."""
    return open_profiles(
        merge_states(sign_up_states(customers).union(update_states(updates)))
    )
