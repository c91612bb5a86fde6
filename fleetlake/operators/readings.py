"""Payload readings outside the table models: battery, charging flag, licence date.

Each report shows the raw text next to its typed value, using the same casts a
model would apply to a column of that type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.casts import cast_boolean, cast_date, cast_integer, parse_timestamp
from fleetlake.operators.activity import event_date, has_vehicle_id


def _vehicle_envelopes(envelopes: DataFrame, field: str) -> DataFrame:
    return envelopes.filter((F.col("on") == "vehicle") & F.col(f"data.{field}").isNotNull())


def battery_readings(envelopes: DataFrame) -> DataFrame:
    """Vehicle envelopes with a battery value: the text and its 32-bit integer value."""
    e = _vehicle_envelopes(envelopes, "battery")
    return e.select(F.col("data.id").alias("data_id"), parse_timestamp(F.col("at")).alias("at"),
                    F.col("data.battery").alias("battery_text"),
                    cast_integer(F.col("data.battery")).alias("battery"))


def charging_flags(envelopes: DataFrame) -> DataFrame:
    """Vehicle envelopes with a charging value: the text and its boolean value."""
    e = _vehicle_envelopes(envelopes, "charging")
    return e.select(F.col("data.id").alias("data_id"), parse_timestamp(F.col("at")).alias("at"),
                    F.col("data.charging").alias("charging_text"),
                    cast_boolean(F.col("data.charging")).alias("charging"))


def license_dates(envelopes: DataFrame) -> DataFrame:
    """Vehicle envelopes with a licence date: the text and the date it names."""
    e = _vehicle_envelopes(envelopes, "licensed_on")
    return e.select(F.col("data.id").alias("data_id"), F.col("event"),
                    F.col("data.licensed_on").alias("licensed_text"),
                    cast_date(F.col("data.licensed_on")).alias("licensed_on"))


def battery_daily_summary(readings: DataFrame) -> DataFrame:
    """Per vehicle and UTC date: readings, lowest, highest and mean battery level."""
    r = readings.filter(F.col("battery").isNotNull() & F.col("at").isNotNull() & has_vehicle_id())
    return (r.groupBy("data_id", event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("battery").alias("min_battery"),
                 F.max("battery").alias("max_battery"), F.avg("battery").alias("avg_battery")))
