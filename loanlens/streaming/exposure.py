"""The sector concentration view, maintained incrementally from the change feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.changes.book import VERSION_ORDER, LoanBook
from loanlens.functions.numbers import AMOUNT, PD, exact_sum
from loanlens.portfolio.summaries import sector_concentration_of_cells
from loanlens.schemas import DOUBLE, STRING, LONG, build_schema
from loanlens.session import run_concurrently
from loanlens.sources.parts import NumberedParts
from loanlens.streaming.job import StreamJob

_GROUP_COLUMNS = ("sector", "region")
_ATTRIBUTES = (*_GROUP_COLUMNS, "status", "loan_amount", "pd_score")
_MEASURES = {"amount": AMOUNT, "pd": PD}

# Summing ten trillion values below this threshold cannot overflow a decimal.
_OUTSIZE_THRESHOLD = "1e25"

# Running totals. A value that overflows a sum, such as infinity, could never be retracted. Values that might overflow
# are stored in an `outsize` column instead, each in its own row, which is dropped once no loan has that value.
_TOTALS_SCHEMA = build_schema(
    sector=STRING,
    region=STRING,
    outsize_amount=DOUBLE,
    outsize_pd=DOUBLE,
    loans=LONG,
    amount_whole=DecimalType(38, 0),
    amount_fraction=DecimalType(38, 19),
    amount_count=LONG,
    pd_whole=DecimalType(38, 0),
    pd_fraction=DecimalType(38, 19),
    pd_count=LONG,
)
_TOTALS_KEY = _TOTALS_SCHEMA.names[:4]
_VIEW_SCHEMA = build_schema(
    sector=STRING,
    region=STRING,
    loan_count=LONG,
    total_exposure=DOUBLE,
    avg_pd=DOUBLE,
    concentration_tier=STRING,
)


class LiveSectorExposure(StreamJob):
    """Maintains active exposure per sector and region as loans are inserted, updated and deleted.

    The loan book is aggregated once at initialization. Each batch then retracts the old version of every changed
    loan from the totals and adds the new one. Sums use decimals, so rounding errors do not accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._book = LoanBook(spark, f"{folder}/book", _ATTRIBUTES)
        # Step 0 is the initial snapshot, and step n + 1 is the state after micro-batch n.
        self._totals = NumberedParts(spark, f"{folder}/totals", _TOTALS_SCHEMA, "step")
        self._view = NumberedParts(
            spark, f"{folder}/sector_exposure", _VIEW_SCHEMA, "step"
        )

    def open_with(self, loans_df: DataFrame) -> None:
        """Initialize the job from a loan snapshot. Call this before the first start; later calls are no-ops."""
        if self._view.last_number() is None:
            self._book.start(loans_df)
            self._totals.write(
                _compute_deltas(self._book.loans().withColumn("sign", F.lit(1))), 0
            )
            self._publish(0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self._book.is_started():
            raise RuntimeError(
                "give the job its opening position with open_with() before starting it"
            )
        return stream_df.filter("loan_id IS NOT NULL").select(
            "loan_id", "change_id", "change_type", "changed_at", *_ATTRIBUTES
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        # The totals depend on the book's state before this batch, so write them first and never recompute on replay.
        if not self._totals.has(step):
            combined_df = self._totals.read([step - 1]).unionByName(
                _compute_deltas(self._replacements(batch_df))
            )
            agg_exprs = (
                F.sum(name).alias(name)
                for name in _TOTALS_SCHEMA.names
                if name not in _TOTALS_KEY
            )
            self._totals.write(
                combined_df.groupBy(*_TOTALS_KEY).agg(*agg_exprs).filter("loans > 0"),
                step,
            )
        run_concurrently(
            self.spark,
            {
                "book": partial(self._book.merge, batch_df),
                "view": partial(self._publish, step),
            },
        )

    def result(self) -> DataFrame:
        return self._view.read_last()

    def _replacements(self, batch_df: DataFrame) -> DataFrame:
        """For each loan in the batch, return its stored version with ``sign`` -1 and its latest version with +1."""
        incoming_df = self._book.as_versions(batch_df)
        stored_df = self._book.versions_of(incoming_df)
        version_sql = (
            f"struct({', '.join([*VERSION_ORDER, 'is_deleted', *_ATTRIBUTES])})"
        )
        return (
            stored_df.selectExpr(
                "loan_id", f"{version_sql} AS old", f"{version_sql} AS new"
            )
            .union(incoming_df.selectExpr("loan_id", "NULL", version_sql))
            .groupBy("loan_id")
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .selectExpr("stack(2, -1, old, 1, new) AS (sign, version)")
            .select("sign", "version.*")
            .filter("NOT is_deleted")
        )

    def _publish(self, step: int) -> None:
        subtotals_df = self._totals.read([step]).select(
            *_GROUP_COLUMNS, "loans", *map(_as_subtotal, _MEASURES)
        )
        self._view.write(sector_concentration_of_cells(subtotals_df), step)


def _compute_deltas(signed_df: DataFrame) -> DataFrame:
    """Aggregate active loans into deltas for the running totals. Rows with ``sign`` -1 are subtracted."""
    derived_cols, agg_exprs = {}, []
    for name, measure in _MEASURES.items():
        is_outsize = f"abs({measure.column}) >= {_OUTSIZE_THRESHOLD}"
        total = exact_sum(measure)
        derived_cols[f"outsize_{name}"] = F.expr(
            f"IF({is_outsize}, {measure.column}, NULL)"
        )
        derived_cols[f"{name}_count"] = F.expr(f"IF({measure.column} IS NULL, 0, sign)")
        derived_cols[measure.column] = F.expr(
            f"IF({is_outsize}, NULL, sign * {measure.column})"
        )
        agg_exprs += [
            f"{total.whole} AS {name}_whole",
            f"{total.fraction} AS {name}_fraction",
        ]
        agg_exprs.append(f"sum({name}_count) AS {name}_count")
    active_df = signed_df.filter("status = 'ACTIVE'").withColumns(derived_cols)
    return (
        active_df.groupBy(*_TOTALS_KEY)
        .agg(F.sum("sign").alias("loans"), *map(F.expr, agg_exprs))
        .to(_TOTALS_SCHEMA)
    )


def _as_subtotal(name: str) -> Column:
    """Convert a measure's running totals to the struct layout of :meth:`loanlens.functions.numbers.Total.subtotal`."""
    outsize_whole = f"try_multiply(try_cast(outsize_{name} AS DECIMAL(38, 0)), loans)"
    subtotal_sql = f"""struct(
        IF(outsize_{name} IS NULL, {name}_whole, {outsize_whole}) AS whole,
        coalesce({name}_fraction, 0) AS fraction,
        coalesce(outsize_{name} * loans, DOUBLE({name}_whole) + DOUBLE({name}_fraction)) AS rough,
        {name}_count AS count)"""
    return F.expr(f"IF({name}_count > 0, {subtotal_sql}, NULL)").alias(name)
