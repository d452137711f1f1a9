"""Generate a defect-free synthetic loan portfolio of any size."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.codes import LOAN_TYPES, RATINGS, REGIONS, SECTORS, STATUSES
from loanlens.functions.draws import SeededRandom

# Distribution parameters for the synthetic portfolio. Ranges are inclusive.
BOOKING_CURRENCIES = ("USD", "GBP", "EUR", "SGD", "INR")
CUSTOMER_NUMBERS = (1000, 9999)
AGE_DAYS = (30, 730)
TERM_DAYS = (365, 3650)
LGD_RANGE = (0.2, 0.8)
EXPOSURE_FACTORS = (0.8, 1.2)
LOG_AMOUNT_MEAN = 12.0
LOG_AMOUNT_STDDEV = 1.5
# Mean probability of default for the best rating (doubles with each notch) and its relative standard deviation.
BEST_RATING_PD = 0.001
PD_STDDEV = 0.2

_ROWS_PER_TASK = 2_000_000


def generate_loans(
    spark: SparkSession, size: int, as_of: date, seed: int = 42
) -> DataFrame:
    """Generate ``size`` loans with load date ``as_of`` and ``row_id`` starting at 1.

    Each row is deterministic given its row id, the seed and the date, so tasks need no coordination and a
    smaller portfolio is a prefix of a larger one.
    """
    rng = SeededRandom(seed)
    num_partitions = max(spark.sparkContext.defaultParallelism, size // _ROWS_PER_TASK)
    base_df = (
        spark.range(1, size + 1, numPartitions=num_partitions)
        .toDF("row_id")
        .select(
            "row_id",
            F.lpad(F.hex(rng.bits("id")), 16, "0").alias("hex"),
            rng.integer("rating", 0, len(RATINGS) - 1).alias("notch"),
            _fast_round(
                F.exp(LOG_AMOUNT_MEAN + LOG_AMOUNT_STDDEV * rng.normal("amount")), 2
            ).alias("amount"),
            F.date_sub(F.lit(as_of), rng.integer("age", *AGE_DAYS)).alias("made_on"),
        )
    )
    pd_score = BEST_RATING_PD * F.pow(2.0, "notch") * (1 + PD_STDDEV * rng.normal("pd"))
    return base_df.select(
        "row_id",
        F.expr("concat(substr(hex, 1, 8), '-', substr(hex, 9, 3)) AS loan_id"),
        F.concat(
            F.lit("CUST"), rng.integer("customer", *CUSTOMER_NUMBERS).cast("string")
        ).alias("customer_id"),
        F.col("amount").alias("loan_amount"),
        rng.choice("product", LOAN_TYPES).alias("loan_type"),
        F.lit(list(RATINGS))[F.col("notch")].alias("risk_rating"),
        F.least(_fast_round(pd_score, 6), F.lit(1.0)).alias("pd_score"),
        _fast_round(rng.uniform("lgd", *LGD_RANGE), 4).alias("lgd_score"),
        _fast_round(
            F.col("amount") * rng.uniform("exposure", *EXPOSURE_FACTORS), 2
        ).alias("exposure_at_default"),
        rng.choice("region", REGIONS).alias("region"),
        F.col("made_on").cast("string").alias("origination_date"),
        F.date_add("made_on", rng.integer("term", *TERM_DAYS))
        .cast("string")
        .alias("maturity_date"),
        rng.choice("status", STATUSES).alias("status"),
        rng.choice("sector", SECTORS).alias("sector"),
        rng.choice("currency", BOOKING_CURRENCIES).alias("currency"),
        F.lit(f"{as_of.isoformat()} 00:00:00").alias("loaded_at"),
    )


def _fast_round(value: Column, scale: int) -> Column:
    """Round a random value. ``F.round`` would allocate a decimal per row to break ties that never occur here."""
    return F.rint(value * 10**scale) / 10**scale
