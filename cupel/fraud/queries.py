"""Fraud review queries over a snapshot's silver table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.fraud import signals
from cupel.fraud.addresses import address_profiles
from cupel.fraud.sampling import stratified_sample
from cupel.schema import CATEGORY, REGION
from cupel.sources.snapshot import read_silver


def address_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each address: sent and received totals, counterparties, first and last activity, and mean sent risk."""
    return address_profiles(read_silver(spark, sf_dir))


def sender_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find senders with five or more transactions in ten minutes, which may indicate automation or a stolen key."""
    return signals.bursts(read_silver(spark, sf_dir))


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions above ten times the sender's median amount, for senders with at least ten transactions."""
    return signals.find_amount_outliers(read_silver(spark, sf_dir))


def pass_through_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pass-through transfers, where an address forwards 80% to 100% of an incoming transfer within an hour."""
    return signals.find_pass_throughs(read_silver(spark, sf_dir))


def review_sample(spark: SparkSession, sf_dir: str, seed: int = 7) -> DataFrame:
    """Sample up to 20 rows per region and risk category, so that manual review also covers small segments."""
    return stratified_sample(
        read_silver(spark, sf_dir), [REGION, CATEGORY], size=20, seed=seed
    )
