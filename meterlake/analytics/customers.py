"""Account reports, record linkage across customer sites, and meter ownership history."""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.dashboard import STALE_DAYS
from meterlake.functions.fields import null_if_empty, split_all
from meterlake.functions.times import date_of, timestamp_literal, lookback
from meterlake.ingest.register import get_register_entries
from meterlake.operators.components import connected_components
from meterlake.operators.keyed import first_per_key
from meterlake.operators.ordered import (
    SliceSpec,
    collapse_consecutive_runs,
    with_lookback,
    with_exclusive_running_total,
)
from meterlake.operators.projection import with_native_names
from meterlake.operators.skew import join_dimension, skew_join
from meterlake.schemas import READING_KEY
from meterlake.storage import materialize

OWNER_ATTRIBUTES = ("record_name", "category", "email", "full_name")


def explode_account_sensors(accounts: DataFrame) -> DataFrame:
    """Explode ``sensors`` into one row per well-formed ``meter_id`` and ``sensor_type`` pair, keeping duplicates."""
    exploded = accounts.select(
        "*", F.explode(split_all(F.col("sensors"), "|")).alias("piece")
    ).drop("sensors")
    pair = split_all(F.col("piece"), ";")
    valid_pairs = exploded.filter(F.col("piece").rlike(r"^[^;]+;[^;]+\z"))
    return valid_pairs.withColumns(
        {"meter_id": F.get(pair, 0), "sensor_type": F.get(pair, 1)}
    ).drop("piece")


def client_stale_alerts(
    accounts: DataFrame, readings: DataFrame, as_of: datetime, days: int = STALE_DAYS
) -> DataFrame:
    """Return confirmed clients with meters whose last reading is more than ``days`` old, listing those meters."""
    clients = accounts.filter(
        (F.col("account_role") == "Client") & F.col("confirmed_email")
    )
    client_meters = (
        explode_account_sensors(clients)
        .select("account_id", "email", "meter_id")
        .distinct()
    )
    stale = materialize(
        with_native_names(readings)
        .groupBy("meter_id")
        .agg(F.max("datetime").alias("last_reading"))
        .filter(F.col("last_reading") < timestamp_literal(lookback(as_of, days)))
    )
    # An account's stale ids are a subset of its delimited sensor list, so group size is bounded by one input row.
    stale_ids = F.sort_array(
        F.collect_list(F.when(F.col("last_reading").isNotNull(), F.col("meter_id")))
    )
    return (
        join_dimension(client_meters, stale, ["meter_id"], "left")
        .groupBy("account_id", "email")
        .agg(
            F.count("*").alias("meter_count"),
            F.count("last_reading").alias("stale_count"),
            F.array_join(stale_ids, ",").alias("stale_meters"),
        )
        .filter(F.col("stale_count") > 0)
    )


def account_sensor_drift(accounts: DataFrame, wide: DataFrame) -> DataFrame:
    """Find sensors that a business has but its account lacks (``missing``), or the reverse (``obsolete``)."""
    business_accounts = accounts.filter(F.col("business") != "")
    sensors = with_native_names(wide).select(
        F.col("record_name").alias("business"), "meter_id", "sensor_type"
    )
    current_sensors = materialize(sensors.distinct())
    key_cols = ["account_id", "meter_id", "sensor_type"]
    expected = skew_join(
        business_accounts.select("account_id", "business"),
        current_sensors,
        ["business"],
    )
    combined = expected.select(*key_cols, F.lit(False).alias("listed")).union(
        explode_account_sensors(business_accounts).select(
            *key_cols, F.lit(True).alias("listed")
        )
    )
    return (
        combined.groupBy(*key_cols)
        .agg(
            F.bool_or("listed").alias("on_account"),
            F.bool_or(~F.col("listed")).alias("current"),
        )
        .filter(F.col("on_account") != F.col("current"))
        .select(
            *key_cols,
            F.when(F.col("current"), "missing").otherwise("obsolete").alias("drift"),
        )
    )


def _normalise_text(text: Column) -> Column:
    return null_if_empty(
        F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
    )


def link_customer_sites(meters: DataFrame) -> DataFrame:
    """Group sites that share a contact email or an address, directly or transitively.

    Each site is linked only to the lowest-numbered site with the same contact, so a widely shared email
    produces one edge per site instead of one per pair.
    """
    entries = get_register_entries(
        meters, "record_number", "email", "postal_code", "street_address"
    )
    entries = entries.dropna(subset=["record_number"])
    email, postal_code, street = (
        _normalise_text(F.col(name))
        for name in ("email", "postal_code", "street_address")
    )
    contact_keys = F.array(F.array(email), F.array(postal_code, street))
    contacts = materialize(
        entries.select("record_number", F.explode(contact_keys).alias("contact"))
        .filter(F.forall("contact", lambda part: part.isNotNull()))
        .distinct()
    )
    anchors = contacts.groupBy("contact").agg(F.min("record_number").alias("anchor"))
    components = connected_components(
        join_dimension(contacts, anchors, ["contact"]), "record_number", "anchor"
    )
    sites = (
        entries.groupBy("record_number")
        .agg(F.count("*").alias("meters"))
        .join(
            components.withColumnRenamed("node", "record_number"),
            "record_number",
            "left",
        )
        .withColumn("group_id", F.coalesce("component", "record_number"))
    )
    groups = sites.groupBy("group_id").agg(
        F.count("*").alias("site_count"), F.sum("meters").alias("meter_count")
    )
    return join_dimension(
        sites.select("record_number", "group_id"), groups, ["group_id"]
    )


def _get_change_candidates(wide: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return rows that may start a version. A day with a single state (the usual case) yields only its first row."""
    df = with_native_names(wide).select(
        *READING_KEY, *attributes, date_of(F.col("datetime")).alias("day")
    )
    key_cols = ["meter_id", "day"]
    first_per_state = materialize(
        df.groupBy(*key_cols, *attributes).agg(F.min("datetime").alias("datetime"))
    )
    multi_state_days = (
        first_per_state.groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*key_cols)
    )
    return first_per_state.unionByName(
        join_dimension(df, multi_state_days, key_cols, "left_semi")
    ).drop("day")


def meter_attribute_history(
    wide: DataFrame, attributes: Sequence[str] = OWNER_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history of each meter's attributes from the wide table, with validity periods.

    When rows with the same meter and timestamp conflict, the attribute values that sort first are used.
    """
    states = materialize(
        first_per_key(_get_change_candidates(wide, attributes), READING_KEY, attributes)
    )
    state_slices = SliceSpec.measure(states, ["meter_id"], F.unix_micros("datetime"))
    runs = materialize(
        collapse_consecutive_runs(
            states, state_slices, "datetime", attributes
        ).withColumnRenamed("run_start", "valid_from")
    )

    # A meter that alternates between two states has one version per reading, so the versions are sliced too.
    run_slices = SliceSpec.measure(runs, ["meter_id"], F.unix_micros("valid_from"))
    numbered = with_exclusive_running_total(
        runs, run_slices, ["valid_from"], F.lit(1), "earlier"
    )
    history = with_lookback(
        numbered,
        run_slices,
        [F.desc("valid_from")],
        1,
        lambda window: {"valid_to": F.lag("valid_from").over(window)},
    )
    version = (F.col("earlier") + 1).cast("int")
    return history.select(
        "meter_id", version.alias("version"), *attributes, "valid_from", "valid_to"
    )
