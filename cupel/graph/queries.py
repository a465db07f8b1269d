"""Graph analyses of a snapshot's silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.fraud.signals import is_transfer
from cupel.graph.communities import find_trading_communities
from cupel.graph.components import find_connected_components
from cupel.graph.links import build_payment_edges
from cupel.graph.rank import page_rank
from cupel.graph.spread import earliest_exposure, hops_from_suspects
from cupel.graph.triangles import find_three_cycles
from cupel.reports.measures import is_high_risk
from cupel.schema import AMOUNT
from cupel.sources.snapshot import read_silver


def transfer_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find three-address transfer cycles and the maximum amount that could have flowed around each."""
    transfers = build_payment_edges(
        read_silver(spark, sf_dir).filter(is_transfer()), AMOUNT
    )
    return find_three_cycles(
        transfers.groupBy("source", "target").agg(F.sum(AMOUNT).alias("amount"))
    )


def risky_address_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find suspected fraud rings: the connected components of the high-risk transfer graph."""
    return find_connected_components(
        build_payment_edges(
            read_silver(spark, sf_dir).filter(is_transfer() & is_high_risk())
        )
    )


def risk_exposure_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum number of transfer hops to each address from a sender with mostly high-risk transactions."""
    return hops_from_suspects(read_silver(spark, sf_dir))


def risky_funds_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest time each address could have held funds from a high-risk transfer."""
    return earliest_exposure(read_silver(spark, sf_dir))


def address_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each address's amount-weighted PageRank, which highlights where funds accumulate."""
    return page_rank(
        build_payment_edges(read_silver(spark, sf_dir), col(AMOUNT).alias("weight"))
    )


def address_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every address to a community of frequent trading partners, with its size, volume and mean risk."""
    return find_trading_communities(read_silver(spark, sf_dir))
