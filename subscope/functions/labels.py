"""Business label rules: experiment arms, plans, providers, usage buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Experiment codes of the device list and the test group each one stands for.
ARM_BY_CODE = {
    "71830412": "A5",
    "71830415": "A4",
    "71830420": "J4",
    "71830433": "J5",
}

# Minimum ad minutes in a single viewing row for a device to count as exposed
# to its arm's ad load.
EXPOSURE_THRESHOLD = {"A5": 5.0, "J5": 5.0, "A4": 4.0, "J4": 4.0}

# Daily-usage buckets: (label, inclusive upper bound); first match wins, the
# last bucket is open-ended.
USAGE_BUCKETS = [("<10", None), ("10-30", 30.0), ("30-60", 60.0), ("60-100", 100.0)]


def arm_of_code(icc: Column) -> Column:
    """Test group of a trimmed experiment code; null for unknown codes."""
    mapping = F.create_map(*[F.lit(x) for kv in ARM_BY_CODE.items() for x in kv])
    return F.element_at(mapping, icc)


def exposure_threshold(arm: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in EXPOSURE_THRESHOLD.items() for x in kv])
    return F.element_at(mapping, arm)


def usage_bucket(minutes_per_day: Column) -> Column:
    """'<10', '10-30', '30-60', '60-100' or '100+'; edges fall in the lower bucket."""
    return (
        F.when(minutes_per_day < 10, "<10")
        .when(minutes_per_day <= 30, "10-30")
        .when(minutes_per_day <= 60, "30-60")
        .when(minutes_per_day <= 100, "60-100")
        .otherwise("100+")
    )


def plan_of_product(product: Column) -> Column:
    """Plan family of a product name, ignoring case and outer blanks."""
    p = F.lower(F.trim(product))
    return (
        F.when(p.contains("limited-ads"), "Limited Ads")
        .when(p.contains("commercial-free"), "Commercial Free")
        .otherwise("Other")
    )


GIFT_CAMPAIGNS = ["19", "20"]


def provider_label(source: Column, campaign: Column, payment_provider: Column) -> Column:
    """Billing provider: 'Null' without source, 'GIFT' for gift campaigns,
    the payment provider for in-app or TV-box billing, else 'WEB'."""
    return (
        F.when(source.isNull(), "Null")
        .when(campaign.isin(*GIFT_CAMPAIGNS), "GIFT")
        .when((source == "IAP") | (payment_provider == "tv_box"), payment_provider)
        .otherwise("WEB")
    )


def paid_or_free(paid_ind: Column, campaign: Column) -> Column:
    return F.when((paid_ind == 1) | campaign.isin(*GIFT_CAMPAIGNS), "Paid").otherwise("Free")


def segment_of(cord_status: Column) -> Column:
    """Survey segment key: trimmed, lower-cased cord status."""
    return F.lower(F.trim(cord_status))


# Canonical survey answers for the cord-status question.
CORD_STATUSES = ["Cord Cutter", "Cord Shaver", "Cord Never", "Traditional"]


def canonical_cord_status(cord_status: Column) -> Column:
    key = F.lower(F.trim(cord_status))
    mapping = F.create_map(*[F.lit(x) for s in CORD_STATUSES for x in (s.lower(), s)])
    return F.element_at(mapping, key)
