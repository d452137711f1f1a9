"""Queries that generate synthetic data sized to a data directory's current load, or inject defects into that load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.sampling import draw_sample
from loanlens.sources.tables import read_table
from loanlens.synthetic.defects import (
    NULLED_COLUMNS,
    evaluate_defect_detection,
    inject_duplicates,
    inject_negatives,
    inject_nulls,
    inject_out_of_range,
    inject_defects,
)
from loanlens.synthetic.portfolio import generate_loans


def gen_loans(
    spark: SparkSession, data_dir: str, seed: int = 42, as_of: date = date(2025, 6, 30)
) -> DataFrame:
    """Generate a defect-free, reproducible synthetic portfolio with the same row count as ``raw_loans``."""
    return generate_loans(
        spark, read_table(spark, data_dir, "raw_loans").count(), as_of, seed
    )


def gen_defective_loans(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a synthetic portfolio with all four defect types to simulate a real load."""
    return inject_defects(gen_loans(spark, data_dir, seed), seed).rows


def gen_exact_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Randomly sample exactly 6% of the loans and split them into three near-equal subsets."""
    loans_df = read_table(spark, data_dir, "raw_loans")
    sample = draw_sample(loans_df, seed=seed, share=0.06, parts=3)
    return loans_df.filter(sample.picked).select(
        "row_id", "loan_id", sample.part.alias("sample_part")
    )


def gen_inject_nulls(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Set one critical column to null in 6% of the loans, recording its name in ``nulled_column``."""
    defective_df, sample = inject_nulls(read_table(spark, data_dir, "raw_loans"), seed)
    return defective_df.withColumn(
        "nulled_column", F.get(F.lit(list(NULLED_COLUMNS)), sample.part - 1)
    )


def gen_inject_negatives(
    spark: SparkSession, data_dir: str, seed: int = 43
) -> DataFrame:
    """Negate ``loan_amount`` in 2% of the loans, flagging them as ``picked``."""
    defective_df, sample = inject_negatives(
        read_table(spark, data_dir, "raw_loans"), seed
    )
    return defective_df.withColumn("picked", sample.picked)


def gen_inject_duplicates(
    spark: SparkSession, data_dir: str, seed: int = 44
) -> DataFrame:
    """Copy the first row's ``loan_id`` to 30 loans, flagging them as ``picked``."""
    defective_df, sample = inject_duplicates(
        read_table(spark, data_dir, "raw_loans"), seed
    )
    return defective_df.withColumn("picked", sample.picked)


def gen_inject_out_of_range(
    spark: SparkSession, data_dir: str, seed: int = 45
) -> DataFrame:
    """Set ``pd_score`` above 1 in 1% of the loans, flagging them as ``picked``."""
    defective_df, sample = inject_out_of_range(
        read_table(spark, data_dir, "raw_loans"), seed
    )
    return defective_df.withColumn("picked", sample.picked)


def planted_defect_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into the valid loans and return the injected and detected counts for each check."""
    return evaluate_defect_detection(read_table(spark, data_dir, "raw_loans"))
